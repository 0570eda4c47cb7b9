"""Finds e-mail and IP addresses, card and phone numbers in texts.

Plain patterns find data that stands alone in its usual form. They miss phone numbers without a
country code, addresses with letters beyond ASCII, and numbers that run into each other. So
high-recall generators propose every sequence of neighbouring digit groups, and every word with an
at sign, as overlapping candidates; gradient-boosted trees judge them by format and context, and
thresholds calibrated on held-out candidates select spans to add. What the patterns found always stays.

The trees learn from the corpus itself. What a pattern confirms is right, and so is a confirmed phone
number without its country code; other parts of confirmed data are wrong. So are numbers that can't be
of their kind: cards with a wrong checksum, addresses with parts above 255, and as phone numbers dates,
pieces of identifiers and plain digits that nothing announces. All other candidates have no label. The
trees are fitted to at most ``TRAINING_CANDIDATES`` labelled candidates, picked by hash over all
documents; the thresholds come from all others. With one class only, nothing is added.

Null texts count as empty. Repeated rows are searched each on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.session import materialize, run_folder

KINDS = ("email", "ip", "card", "phone")
MAILBOX = "".join(c for c in map(chr, range(128)) if re.match(r"[A-Za-z0-9._%+-]", c))
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from all others, too.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

RUN = re.compile(r"[+(]{0,2}[0-9](?:[ ().+-]{0,3}[0-9])+")
GROUP = re.compile(r"[+(]{0,2}[0-9]+\)?")
WORD_END = re.compile(r"[\s@<>]")
CUES = re.compile(r"(?:phone|tel|call|fax|mobile|card|visa|credit|ip|host|server|mail|contact)\W*$", re.I)

COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]*")
DATE = re.compile(r"(?:(?:19|20)[0-9]{2}([ .-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([ .-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])")
FOUR_FOURS = re.compile(r"(?<![0-9])[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])")
# Letters between a number and further digits: both are pieces of one identifier.
IDENTIFIER_BEFORE = re.compile(r"[0-9][A-Za-z]+$")
IDENTIFIER_AFTER = re.compile(r"[A-Za-z]+[0-9]")

TRAINING_CANDIDATES = 20_000
TREES, DEPTH = 10, 4
PRECISION = 0.99
FEATURES = ("kind", "n_digits", "n_groups", "first_group", "last_group", "longest_group", "plus", "luhn", "octets", "separators", "letter_before", "letter_after", "cue", "domain_dot")

SPAN = "struct<start: int, end: int, kind: int>"
CANDIDATE = f"struct<start: int, end: int, label: int, {', '.join(f'{f}: double' for f in FEATURES)}>"


def luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else int(d) * 2 for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def octets(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in text.split("."))


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 12 <= len(digits) <= 19 and luhn(digits)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, searched outwards from each at sign: text without white space isn't searched over and over."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1)
        done = at + 1
        if start < at and domain:
            done = domain.end()
            yield start, done
        at = text.find("@", done)


def at_words(text: str) -> Iterator[tuple[int, int]]:
    """Words around an at sign, of any characters but white space and angle brackets."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = max((m.end() for m in WORD_END.finditer(text, done, at)), default=done)
        end = m.start() if (m := WORD_END.search(text, at + 1)) else len(text)
        done = at + 1
        if start < at and end > at + 1:
            done = end
            yield start, end
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the plain patterns find."""
    found = [(*span, 0) for span in emails(text)]
    found += [(*m.span(), 1) for m in IP.finditer(text) if octets(m[0])]
    found += [(*m.span(), 2) for m in CARD.finditer(text) if is_card(m[0])]
    if "+" in text:
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def candidate(text: str, start: int, end: int, kind: int, groups: list[str]) -> dict:
    body = text[start:end]
    sizes = [len(digits_of(g)) for g in groups] or [0]
    values = (
        kind,
        sum(sizes),
        len(sizes),
        sizes[0],
        sizes[-1],
        max(sizes),
        body.startswith("+"),
        kind == 2 and luhn(digits_of(body)),
        kind == 1 and octets(body),
        # Phone numbers are written with all kinds of separators and brackets; their groups tell more.
        len(set(re.findall(r"[ .-]", body))) if kind != 3 else 0,
        text[start - 1 : start].isalpha(),
        text[end : end + 1].isalpha(),
        CUES.search(text, max(0, start - 20), start) is not None,
        kind == 0 and "." in body.rpartition("@")[2],
    )
    return {"start": start, "end": end, **{f: float(v) for f, v in zip(FEATURES, values, strict=True)}}


def run_candidates(text: str, start: int, end: int) -> Iterator[dict]:
    """Every sequence of neighbouring digit groups in a run that could be some kind of number."""
    groups = list(GROUP.finditer(text, start, end))
    fours = [FOUR_FOURS.match(text, g.start()) is not None for g in groups]
    for i, first in enumerate(groups):
        for j in range(i, len(groups)):
            a, b = first.start(), groups[j].end()
            body = text[a:b]
            own = [g[0] for g in groups[i : j + 1]]
            n = len(digits_of(body))
            if n > 19:
                break
            if re.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", body):
                yield candidate(text, a, b, 1, own)
            if n >= 12 and re.fullmatch(r"[0-9]+(?:[ -]?[0-9]+)*", body):
                yield candidate(text, a, b, 2, own)
            # Pieces of a number written like a card are no phone numbers, whatever its checksum.
            if 7 <= n <= 15 and not any(fours[max(j - 3, 0) : i + 1]):
                yield candidate(text, a, b, 3, own)


def word_candidates(text: str, start: int, end: int) -> Iterator[dict]:
    """A word with an at sign, and its part up to the first dot of the domain."""
    dot = text.find(".", text.rindex("@", start, end), end)
    for to in (end, dot) if dot > 0 else (end,):
        yield candidate(text, start, to, 0, re.findall("[0-9]+", text[start:to]))


def impossible(text: str, c: dict) -> bool:
    """Whether a number can't be of the candidate's kind."""
    start, end = c["start"], c["end"]
    if c["kind"] == 3:
        inside = IDENTIFIER_BEFORE.search(text, max(0, start - 12), start) or IDENTIFIER_AFTER.match(text, end, end + 12)
        return bool(inside or DATE.match(text, start) or text[start:end].isdigit() and not c["cue"])
    return c["kind"] == 2 and not c["luhn"] or c["kind"] == 1 and not c["octets"]


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """All candidates, labelled 1 where right, 0 where wrong, and -1 where neither is known."""
    found = []
    runs = [(m.span(), run_candidates(text, *m.span())) for m in RUN.finditer(text) if len(digits_of(m[0])) >= 7]
    for start, end in at_words(text):
        span = (start, start + len(text[start:end].rstrip(".,;:!?)\"'")))
        if "@" in text[slice(*span)]:
            runs.append((span, word_candidates(text, *span)))
    for (start, end), own in runs:
        inside = [k for k in known if k[0] < end and k[1] > start]
        for c in own:
            span = (c["start"], c["end"], int(c["kind"]))
            around = [k for k in inside if k[0] < span[1] and k[1] > span[0]]
            if not around:
                found.append({**c, "label": 0 if impossible(text, c) else -1})
            elif any(k[0] <= span[0] and span[1] <= k[1] for k in around):
                national = any(k[1:] == span[1:] and span[2] == 3 and COUNTRY_CODE.fullmatch(text, k[0], span[0]) for k in around)
                found.append({**c, "label": int(span in around or national)})
    return found


def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())])
    proposal = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.int32()), *[(f, pa.float64()) for f in FEATURES]])
    for texts in batches:
        known, proposed = [], []
        for t in texts:
            text = t.as_py() or ""
            spans = pattern_spans(text)
            known.append([dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans])
            proposed.append(candidates(text, spans))
        yield pa.StructArray.from_arrays([pa.array(known, pa.list_(span)), pa.array(proposed, pa.list_(proposal))], ["known", "proposed"])


def train(proposed: DataFrame) -> tuple[GBTClassificationModel | None, dict[int, float]]:
    """The trees, and per kind the lowest score that held-out candidates show to be precise enough."""
    labelled = proposed.where("label >= 0").withColumn("pick", F.xxhash64("row", "start", "end", "kind"))
    # A quarter is never trained on, so that a small corpus has candidates to test with, too.
    held = F.pmod("pick", F.lit(4)) == 0
    sample = materialize(labelled.where(~held).orderBy("pick").limit(TRAINING_CANDIDATES), run_folder(proposed.sparkSession, "labelled-candidates"))
    last, classes = sample.agg(F.max("pick"), F.countDistinct("label")).first()
    if classes < 2:
        return None, {}
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=5).fit(sample)
    tested = model.transform(labelled.where(held | (F.col("pick") > last))).select("kind", "label", F.floor(100 * vector_to_array("probability")[1]).alias("score"))
    bins = tested.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect()  # at most 404 rows
    thresholds = {}
    for kind in range(len(KINDS)):
        right = n = 0
        for row in sorted((b for b in bins if b["kind"] == kind), key=lambda b: -b["score"]):
            right, n = right + row["right"], n + row["n"]
            if right < PRECISION * n or row["score"] < 50:
                break
            thresholds[kind] = row["score"] / 100
    return model, thresholds


def without_overlaps(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Known spans and, best first, the selected ones that overlap nothing chosen before; of equal scores the leftmost, then shortest, as the trees know pieces to be wrong."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())])
    for known, added in batches:
        rows = []
        for k, a in zip(known.to_pylist(), added.to_pylist(), strict=True):
            chosen = list(k or [])
            for c in sorted(a or [], key=lambda c: (-round(c["score"], 2), c["start"], c["end"])):
                if all(c["end"] <= s["start"] or c["start"] >= s["end"] for s in chosen):
                    chosen.append({f: c[f] for f in ("start", "end", "kind")})
            rows.append(sorted(chosen, key=lambda s: (s["start"], s["kind"], s["end"])))
        yield pa.array(rows, pa.list_(span))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``known`` (the patterns' spans) and ``spans`` (all spans)."""
    spark = docs.sparkSession
    find = F.arrow_udf(search, f"struct<known: array<{SPAN}>, proposed: array<{CANDIDATE}>>")
    found = docs.select(F.col(doc_id), find(F.col(text)).alias("f")).select(doc_id, "f.*", F.monotonically_increasing_id().alias("row"))
    found = materialize(found, run_folder(spark, "personal-data"))
    proposed = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found.select("row", F.explode("proposed").alias("c")).select("row", "c.*"))
    model, thresholds = train(proposed)
    if model is None or not thresholds:
        return found.select(doc_id, "known", F.col("known").alias("spans"))
    enough = F.lit(False)
    for kind, least in thresholds.items():
        enough = enough | ((F.col("kind") == kind) & (F.col("score") >= least))
    scored = model.transform(proposed.where("label < 1")).withColumn("score", vector_to_array("probability")[1]).where(enough)
    added = scored.groupBy("row").agg(F.collect_set(F.struct("start", "end", F.col("kind").cast("int").alias("kind"), "score")).alias("added"))
    choose = F.arrow_udf(without_overlaps, f"array<{SPAN}>")
    return found.select(doc_id, "known", "row").join(added, "row", "left").select(doc_id, "known", choose("known", "added").alias("spans"))


def number_of(kind: int) -> Column:
    """How many spans of a kind the patterns found."""
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    counts = [number_of(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written("known").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))
