"""Language-model scores of documents from a hidden Markov model of the corpus.

Words are counted over all training documents. Each word has an emission class: the most frequent
``OWN_CLASSES`` words one each, the others by their last letters. Latent states emit classes; a class
emits its words by their counts. The states are trained by Baum-Welch: every task runs forward and
backward over its documents, and the expected counts are summed in Spark. A document's score is
its exact log10 likelihood by the scaled forward recursion.

The unigram score with add-one smoothing is given beside it. Tokens are words with A-Z lower-cased,
then one end. Documents whose ``crc32(id) mod 7`` is 2 are held out of training.

Null texts count as empty: the end alone. Repeated rows are scored, and counted, each. Words are told
apart by 54 bits of hash beside their class, so in a vocabulary of ten million, two may share a
count once in a few hundred corpora.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.batches import few_rows
from terrasift.session import materialize, run_folder

STATES = 8
ITERATIONS = 5
OWN_CLASSES = 4096
ENDING_CLASSES = 1024
CLASSES = OWN_CLASSES + ENDING_CLASSES
# Counts of this many frequent words go to every task (4 MB); those of all others are joined.
FREQUENT_WORDS = 1 << 18
TOKENS_AT_ONCE = 200_000
TEXTS_AT_ONCE = 2048
SUM_BLOCK = 512


@lru_cache(1 << 18)
def word_code(word: bytes) -> int:
    """Ten bits for the word's ending, then 54 bits of its hash; above the ranks of frequent words."""
    code = (xxhash.xxh32_intdigest(word.rstrip(b".,;:!?")[-3:]) % ENDING_CLASSES) << 54 | xxhash.xxh64_intdigest(word) >> 10
    return code | FREQUENT_WORDS


END = word_code(b" ")  # no word holds a space


def token_codes(texts: pa.Array, code: Callable[[bytes], int] = word_code) -> list[np.ndarray]:
    """The codes of each text's tokens; every distinct word is looked up once."""
    bare = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # Split at white space, a text with one space after it gives an empty word last: the end.
    ended = pc.if_else(pc.equal(bare, ""), "", pc.binary_join_element_wise(bare, "", " "))
    words = pc.ascii_split_whitespace(ended)
    distinct = words.flatten().dictionary_encode()
    own = np.fromiter((code(w or b" ") for w in distinct.dictionary.cast(pa.binary()).to_pylist()), dtype=np.uint64, count=len(distinct.dictionary))
    ends = np.cumsum(pc.list_value_length(words).to_numpy())
    return np.split(own.view(np.int64)[distinct.indices.to_numpy()], ends[:-1])


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches, TEXTS_AT_ONCE):
        if batch.num_rows:
            codes, counts = np.unique(np.concatenate(token_codes(batch.column(0))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts.astype(np.int64))], ["code", "n"])


def by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Indices of sequences, longest first, in groups of about ``TOKENS_AT_ONCE`` tokens."""
    order = np.argsort(-lengths, kind="stable")
    groups = np.cumsum(lengths[order]) // TOKENS_AT_ONCE
    yield from np.split(order, np.flatnonzero(np.diff(groups)) + 1)


def side_by_side(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of sequences (longest first) ordered by position, and where each position starts."""
    lengths = np.array([len(s) for s in sequences])
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    starts = np.concatenate([[0], np.cumsum(active)])
    flat = np.empty(starts[-1], dtype=np.int64)
    for i, s in enumerate(sequences):
        flat[starts[: len(s)] + i] = s
    return flat, starts


class StateModel:
    """Latent states: first-state, transition and class-emission probabilities."""

    def __init__(self, first: np.ndarray, steps: np.ndarray, emits: np.ndarray):
        self.first, self.steps, self.emits = first, steps, emits
        self.by_class = np.ascontiguousarray(emits.T)  # a class's probabilities lie side by side

    @classmethod
    def start(cls, class_counts: np.ndarray) -> StateModel:
        """States that stay, and that lean to different classes at random (with a fixed seed)."""
        lean = np.random.default_rng(7).lognormal(0, 1, (STATES, CLASSES)) * (class_counts + 0.1)
        steps = np.full((STATES, STATES), 0.02 / (STATES - 1)) + np.eye(STATES) * (0.98 - 0.02 / (STATES - 1))
        return cls(np.full(STATES, 1 / STATES), steps, lean / lean.sum(axis=1, keepdims=True))

    def forward(self, flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities given the tokens so far, and each token's probability given those before."""
        alpha = self.by_class.take(flat, axis=0)
        scale, ones = np.empty(len(flat)), np.ones(STATES)
        before = None
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            now, total = alpha[a:b], scale[a:b]
            now *= self.first if before is None else before[: b - a] @ self.steps
            np.matmul(now, ones, out=total)
            now /= total[:, None]
            before = now
        return alpha, scale

    def log_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        out = np.empty(len(sequences))
        for group in by_length(np.array([len(s) for s in sequences])):
            flat, starts = side_by_side([sequences[i] for i in group])
            logs = np.log10(self.forward(flat, starts)[1])
            places = np.arange(len(flat)) - np.repeat(starts[:-1], np.diff(starts))
            out[group] = np.bincount(places, weights=logs, minlength=len(group))
        return out

    def expected_counts(self, sequences: list[np.ndarray]) -> np.ndarray:
        """One row per state: starts, transitions and emissions expected in the sequences."""
        out = np.zeros((STATES, 1 + STATES + CLASSES))
        for group in by_length(np.array([len(s) for s in sequences])):
            flat, starts = side_by_side([sequences[i] for i in group])
            alpha, scale = self.forward(flat, starts)
            # Of each token: its emission, then that times the probability of all after it, given the state.
            onward = self.by_class.take(flat, axis=0)
            onward /= scale[:, None]
            beta = np.ones_like(alpha)
            back, ahead, edges = np.ascontiguousarray(self.steps.T), onward[:0], starts.tolist()
            for a, b in zip(edges[-2::-1], edges[:0:-1], strict=True):
                if len(ahead):  # as many sequences go on after this position
                    np.matmul(ahead, back, out=beta[a : a + len(ahead)])
                ahead = onward[a:b]
                ahead *= beta[a:b]
            active = np.diff(starts)
            previous = np.arange(starts[1], len(flat)) - np.repeat(active[:-1], active[1:])
            out[:, 1 : 1 + STATES] += alpha.take(previous, axis=0).T @ onward[starts[1] :] * self.steps
            gamma = np.multiply(alpha, beta, out=beta)
            out[:, 0] += gamma[: starts[1]].sum(axis=0)
            for k in range(STATES):
                out[k, 1 + STATES :] += np.bincount(flat, weights=gamma[:, k], minlength=CLASSES)
        return out

    @classmethod
    def from_counts(cls, counts: np.ndarray, class_counts: np.ndarray) -> StateModel:
        """The most likely model, lightly drawn to the corpus so that no class is impossible."""
        first = counts[:, 0] + 1
        steps = counts[:, 1 : 1 + STATES] + 0.1
        emits = counts[:, 1 + STATES :] + 100 * (class_counts + 0.1) / (class_counts + 0.1).sum()
        return cls(first / first.sum(), steps / steps.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))


def sequences_of(classes: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(c.as_py(), dtype=np.uint16) for c in classes]


def baum_welch_step(training: DataFrame, model: StateModel, class_counts: np.ndarray) -> StateModel:
    """One pass over all training documents; tasks send a few hundred short rows each."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((STATES, 1 + STATES + CLASSES))
        for batch in batches:
            if batch.num_rows:
                total += model.expected_counts(sequences_of(batch.column(0)))
        flat = total.ravel()
        blocks = [flat[i : i + SUM_BLOCK] for i in range(0, len(flat), SUM_BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.list_(pa.float64()))], ["block", "counts"])

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [key[0]], "counts": [np.sum(np.stack(rows["counts"].to_numpy()), axis=0)]})

    schema = "block int, counts array<double>"
    sums = training.select("classes").mapInArrow(expect, schema).groupBy("block").applyInPandas(add_up, schema).collect()
    if not sums:
        return model
    flat = np.concatenate([r["counts"] for r in sorted(sums, key=lambda r: r["block"])])
    return StateModel.from_counts(flat.reshape(STATES, -1), class_counts)


def frequent_words(counts: DataFrame) -> pd.DataFrame:
    """Codes and counts of the ``FREQUENT_WORDS`` commonest words, or slightly fewer, by falling count.

    A histogram of the counts says from which one on words are few enough, so no more than these leave Spark. Of the
    words with the last count, a share picked by hash fills the rest.
    """
    n = F.col("n")
    size = F.when(n < 4096, n).otherwise(F.floor(F.log2("n") * 64) + 4096)
    found, last, share = 0, 0, 1.0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):  # at most 8,200 rows
        last, share = row["size"], min(1.0, 0.99 * (FREQUENT_WORDS - found) / row["count"]) if found + row["count"] > FREQUENT_WORDS else 1.0
        found += row["count"]
        if found >= FREQUENT_WORDS:
            break
    picked = F.pmod(F.xxhash64("code"), F.lit(1 << 20)) < int(share * (1 << 20))
    words = counts.where((size > last) | ((size == last) & picked)).toPandas()
    return words.sort_values(["n", "code"], ascending=[False, True], ignore_index=True)[:FREQUENT_WORDS]


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``held_out``, token counts, ``base_score`` and ``score``."""
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))
    rows = docs.select(F.col(doc_id).alias("id"), held_out.alias("held_out"), F.col(text).alias("text"))
    counted = rows.where("not held_out").select("text").mapInArrow(count_tokens, "code bigint, n bigint")
    counts = materialize(counted.groupBy("code").agg(F.sum("n").alias("n")), run_folder(spark, "word-counts"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    frequent = frequent_words(counts)
    own_codes = frequent["code"].to_numpy()[:OWN_CLASSES]
    ending = F.shiftrightunsigned("code", 54).cast("int")
    by_ending = counts.groupBy(ending.alias("ending")).agg((F.sum("n") + F.count("*")).alias("mass")).collect()  # one row for each ending class
    mass = np.ones(CLASSES)  # one more for words never seen
    for row in by_ending:
        mass[OWN_CLASSES + row["ending"]] += row["mass"]
    own_mass = frequent["n"].to_numpy()[:OWN_CLASSES] + 1.0
    mass[: len(own_mass)] = own_mass
    np.subtract.at(mass, OWN_CLASSES + (own_codes.view(np.uint64) >> np.uint64(54)).astype(int), own_mass)
    log_mass = np.log10(mass)

    codes = frequent["code"].to_numpy().view(np.uint64)
    count_logs = np.log10(frequent["n"].to_numpy() + 1.0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = dict(zip(codes.tolist(), range(len(codes)), strict=True))

        @lru_cache(FREQUENT_WORDS)
        def rank_or_code(word: bytes) -> int:
            code = word_code.__wrapped__(word)
            return ranks.get(code, code)

        for batch in few_rows(batches, TEXTS_AT_ONCE):
            out: dict[str, list] = {k: [] for k in ("classes", "n_tokens", "known", "logs", "class_logs", "rare", "rare_n")}
            for codes_of_text in token_codes(batch.column(2), rank_or_code) if batch.num_rows else ():
                own = codes_of_text.view(np.uint64)
                seen = own < FREQUENT_WORDS
                classes = own.astype(np.int64)
                other = own >= OWN_CLASSES
                theirs = own[other]
                frequent_too = seen[other]
                theirs[frequent_too] = codes[theirs[frequent_too]]
                classes[other] = OWN_CLASSES + (theirs >> np.uint64(54)).astype(np.int64)
                rare, rare_n = np.unique(own[~seen].view(np.int64), return_counts=True)
                out["classes"].append(classes.astype(np.uint16).tobytes())
                out["n_tokens"].append(len(own))
                out["known"].append(int(seen.sum()))
                out["logs"].append(float(count_logs[own[seen]].sum()))
                out["class_logs"].append(float(log_mass[classes].sum()))
                out["rare"].append(rare)
                out["rare_n"].append(rare_n)
            types = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = [pa.array(v, k) for v, k in zip(out.values(), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "held_out", *out])

    id_type = dict(rows.dtypes)["id"]
    schema = f"id {id_type}, held_out boolean, classes binary, n_tokens bigint, known bigint, logs double, class_logs double, rare array<bigint>, rare_n array<bigint>"
    tokens = rows.mapInArrow(read, schema).withColumn("row", F.monotonically_increasing_id())
    tokens = materialize(tokens, run_folder(spark, "token-classes"))

    # Words beyond the frequent ones: their counts come by a join.
    rare = tokens.select("row", F.explode(F.arrays_zip(F.col("rare").alias("code"), F.col("rare_n").alias("times"))).alias("w"))
    rare = rare.select("row", F.col("w.code").alias("code"), F.col("w.times").alias("times")).join(counts, "code", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs"),
    )

    class_counts = mass - 1
    model = StateModel.start(class_counts)
    for _ in range(ITERATIONS):
        model = baum_welch_step(tokens.where("not held_out"), model, class_counts)

    @F.arrow_udf("double")
    def state_log(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.log_likelihoods(sequences_of(batch)) if len(batch) else [], pa.float64())

    scored = tokens.select("row", "id", "held_out", "n_tokens", "known", "logs", "class_logs", state_log("classes").alias("state_log"))
    scored = scored.join(rare, "row", "left")
    # Every token's log10 (count + 1), whatever shares it is then divided into.
    word_logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.select(
        F.col("id").alias(doc_id),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (word_logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (word_logs - F.col("class_logs") + F.col("state_log")).alias("score"),
    )


def document_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likelihood under the corpus model, beside its unigram score."""
    return score(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
