"""Finds documents that hold benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: numbers, names (capitals inside a sentence) and units after a
number become typed placeholders. Windows of ``WINDOW`` template words are hash-joined between
documents and questions. A question is found when ``SHARE`` of its windows are in the document,
counting only stretches whose slots are consistent: one name of the question always stands for one
name in the document, as when a question was given new parameters.

A capital that begins a sentence or line may be a name or not. Texts are therefore read twice, with
such words as they are and as names, and each reading is held against the same reading of the other
text. Windows found in either count.

Windows of documents are first held against a bitmap of the questions' window hashes, whose size is
fixed (2 MB) whatever the number of questions; the join decides. Questions with fewer words than a
window are found where their lines are whole lines of a document, word for word. Null texts count as empty. Rows that share a
document id are one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.batches import few_rows
from terrasift.session import materialize, run_folder

WINDOW = 5
SHARE = 0.8
BITMAP_BITS = 24

NUMBER = re.compile(r"[$€£+-]?\d[\d.,:/]*%?")
EDGES = ".,;:!?\"'()[]{}«»“”‘’"
# Units of measure, time and money that may follow a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t lb lbs oz pound pounds ton tons ml l liter liters litre litres "
    "s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years percent dollars dollar cents euros euro "
    "kmh mph hz khz mhz kb mb gb tb w kw v a c f degrees degree".split()
)
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = (np.uint64(xxhash.xxh64_intdigest(x)) for x in ("<number>", "<name>", "<unit>"))
IS_NUMBER, IS_UNIT, IS_CAPITAL, ENDS = (np.uint64(1 << k) for k in range(4))
FLAGS = np.uint64(15)
MIX = np.uint64(0x9E3779B97F4A7C15)

# Readings of a window, as bits: sentence starts as plain words, and as names.
PLAIN, NAMED = 1, 2
WINDOWS = "array<struct<hash: bigint, at: int, readings: int, slots: array<string>>>"


@lru_cache(1 << 17)
def word_code(word: str) -> int:
    """A hash of the bare word, with what the context needs to know in its last four bits."""
    bare = word.strip(EDGES)
    flags = bool(NUMBER.fullmatch(bare)) | (bare.lower() in UNITS) << 1 | bare[:1].isupper() << 2 | word.rstrip("\"')]»”’").endswith((".", "!", "?", ":")) << 3
    return xxhash.xxh64_intdigest(bare.lower()) & ~15 | flags


def template(words: list[str], starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Template hashes of the words, and which of them are slots, in both readings. ``starts``: words that begin a line."""
    codes = np.fromiter(map(word_code, words), dtype=np.uint64, count=len(words))
    has = lambda flag: codes & flag != 0
    after = lambda marks: np.concatenate([[False], marks[:-1]])
    number = has(IS_NUMBER)
    unit = has(IS_UNIT) & after(number)
    capital = has(IS_CAPITAL) & ~number & ~unit
    readings = []
    for name in (capital & ~after(has(ENDS)) & ~starts, capital):
        out = codes & ~FLAGS
        out[number], out[unit], out[name] = NUMBER_SLOT, UNIT_SLOT, NAME_SLOT
        readings.append((out, number | unit | name))
    return readings


def window_hashes(codes: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(codes) - WINDOW + 1, dtype=np.uint64)
    for k in range(WINDOW):
        hashes = (hashes ^ codes[k : k + len(hashes)]) * MIX
        hashes ^= hashes >> np.uint64(31)
    return hashes


def line_window(words: list[str], at: int) -> dict:
    """A whole line as one window without slots."""
    value = xxhash.xxh64_intdigest("line " + " ".join(w.strip(EDGES).lower() for w in words))
    return {"hash": value - (value >> 63 << 64), "at": at, "readings": PLAIN | NAMED, "slots": []}


def text_windows(text: str | None, wanted: np.ndarray | None = None) -> list[dict]:
    """The windows of a text's templates; with a bitmap, only those that may be wanted."""
    words: list[str] = []
    firsts = []
    found = []
    for line in (text or "").split("\n"):
        own = line.split()
        if 0 < len(own) < WINDOW:
            found.append(line_window(own, len(words)))
        firsts.append(len(words))
        words += own
    if wanted is not None:
        found = [w for w in found if wanted[(w["hash"] & (1 << 64) - 1) >> 64 - BITMAP_BITS]]
    if len(words) < WINDOW:
        return found
    if wanted is None:  # longer questions are known by their other windows
        found = []
    starts = np.zeros(len(words) + 1, dtype=bool)
    starts[firsts] = True
    (plain, plain_slots), (named, named_slots) = template(words, starts[:-1])
    hashes, others = window_hashes(plain), window_hashes(named)
    differs = hashes != others
    both = np.where(differs, PLAIN, PLAIN | NAMED)
    for own, slots, readings in ((hashes, plain_slots, both), (others, named_slots, np.where(differs, NAMED, 0))):
        use = readings > 0
        if wanted is not None:
            use &= wanted[own >> np.uint64(64 - BITMAP_BITS)]
        signed = own.view(np.int64)
        found += [{"hash": int(signed[p]), "at": p, "readings": int(readings[p]), "slots": [words[i].strip(EDGES).lower() for i in range(p, p + WINDOW) if slots[i]]} for p in np.flatnonzero(use).tolist()]
    return found


def windows_of(texts: DataFrame, key: str, text: str, wanted: np.ndarray | None = None) -> DataFrame:
    """(key, hash, at, readings, slots) of every window."""
    packed = None if wanted is None else np.packbits(wanted)
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("readings", pa.int32()), ("slots", pa.list_(pa.string()))]))

    @F.arrow_udf(WINDOWS)
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bits = None if packed is None else np.unpackbits(packed).astype(bool)
        for batch in few_rows(batches):
            yield pa.array([text_windows(t.as_py(), bits) for t in batch], kind)

    return texts.select(key, F.explode(windows(F.col(text))).alias("w")).select(key, "w.*")


def bitmap(windows: DataFrame) -> np.ndarray:
    """Which leading ``BITMAP_BITS`` bits of hashes occur."""
    place = F.shiftrightunsigned("hash", 64 - BITMAP_BITS) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(1 << BITMAP_BITS, dtype=bool)
    for row in parts.collect():  # at most 512 rows of 4 KB
        own = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little").astype(bool)
        bits[(row["part"] - 1) * len(own) :][: len(own)] = own
    return bits


def leaked_questions(docs: DataFrame, questions: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, share) of the questions found in documents. ``questions``: item_id, text."""
    asked = materialize(windows_of(questions, "item_id", "text"), run_folder(docs.sparkSession, "question-windows"))
    sizes = asked.groupBy("item_id").agg(F.countDistinct("at").alias("windows"))
    found = windows_of(docs, doc_id, text, bitmap(asked))
    theirs = asked.select("hash", "item_id", F.col("at").alias("item_at"), F.col("readings").alias("item_readings"), F.col("slots").alias("item_slots"))
    shared = F.filter(F.array(F.lit(PLAIN), F.lit(NAMED)), lambda r: F.col("readings").bitwiseAND(F.col("item_readings")).bitwiseAND(r) > 0)
    pairs = found.join(theirs, "hash").withColumn("reading", F.explode(shared))
    # Windows of one stretch have one distance between their places in the two texts.
    stretches = pairs.groupBy(doc_id, "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "reading").agg(
        F.collect_set("item_at").alias("places"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("values"),
    )
    # A name stands for one name throughout. Equal numbers may be equal by chance, so they may part.
    names = F.filter("values", lambda v: ~v["item_slots"].rlike("[0-9]"))
    consistent = F.size(F.array_distinct(F.transform(names, lambda v: v["item_slots"]))) == F.size(names)
    shares = stretches.where(consistent).groupBy(doc_id, "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("hit"))
    share = F.col("hit") / F.col("windows")
    return shares.join(sizes, "item_id").select(doc_id, "item_id", share.alias("share")).where(share >= SHARE)


def without_leaks(docs: DataFrame, questions: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a question."""
    return docs.join(leaked_questions(docs, questions, doc_id, text).select(doc_id).distinct(), doc_id, "left_anti").select(*docs.columns)


def leaked_questions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark questions it holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    leaks = leaked_questions(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    held = leaks.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    items = F.coalesce("item_ids", F.array().cast("array<bigint>"))
    return docs.select("doc_id").join(held, "doc_id", "left").select("doc_id", items.alias("item_ids"), (F.size(items) > 0).alias("contaminated"))
