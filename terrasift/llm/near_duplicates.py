"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A document's word shingles give a signature of ``COORDINATES`` minima. Two sets of similarity 0.8
agree on at least ``MATCHES`` of them but for about one pair in five million, so:

1. documents with equal shingle sets are collapsed to one;
2. every (coordinate, value) that two sets share is a posting list. A pair that agrees often
   enough must meet in the lists that remain when each document skips its ``MATCHES - 1``
   longest ones; documents that share fewer coordinates than that leave here;
3. within a list, documents that collide often enough are chained to the smallest of them, and the
   chains of all lists are merged into blocks: each document is in one block at most;
4. within a block, links are confirmed on the full shingle sets, from linked documents to those
   not yet reached, so a group of thousands of copies isn't compared pair by pair;
5. connected components, of chains and then of links, are found by star contraction in Spark.

Posting lists carry one byte of each coordinate: equal coordinates stay equal, so no pair is lost,
and the few pairs that are alike by chance fail on the full sets.

Lists and blocks above ``BLOCK`` members are dealt out as pairs of parts.

Tables with a row per document, digest or token are joined by ``merged``: their files are small beside their rows in
memory, so Spark would collect and broadcast millions of them.

Documents without words (null, empty or white-space texts) have an empty set and link with
nothing. A text shorter than a shingle is one shingle. Rows that share an id are one document
with the union of the rows' links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.batches import few_rows
from terrasift.operators.bitmaps import possible_matches
from terrasift.session import materialize, run_folder

COORDINATES = 48
MATCHES = 22
BLOCK = 4096
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``words`` words, A-Z lower-cased."""
    parts = (text or "").translate(LOWER).encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), dtype=np.uint64, count=len(parts))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    rows = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        rows = (rows ^ hashes[k : k + len(rows)]) * MIX
        rows ^= rows >> np.uint64(29)
    return np.unique(rows)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``COORDINATES`` permutations, as 32-bit integers."""
    return np.array([(hashes * m).min() >> np.uint64(32) for m in MULTIPLIERS], dtype=np.uint32).view(np.int32)


def with_signatures(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    @F.arrow_udf("struct<n_shingles: bigint, digest: binary, signature: array<int>, sketch: binary>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in few_rows(batches):
            sets = [shingle_hashes(t.as_py(), words) for t in texts]
            signatures = [signature(s) if len(s) else None for s in sets]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(signatures, pa.list_(pa.int32())),
                    pa.array([None if s is None else s.astype(np.uint8).tobytes() for s in signatures], pa.binary()),
                ],
                ["n_shingles", "digest", "signature", "sketch"],
            )

    return docs.select(F.col(doc_id).alias("doc"), features(F.col(text)).alias("f")).select("doc", "f.*")


def merged(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """A sort-merge join, whatever the size of its sides: no side is collected by Spark's driver."""
    return left.join(right.hint("merge"), on, how)


def in_parts(rows: DataFrame, key: str, item: Column) -> DataFrame:
    """Adds ``parts``, for groups of two or more: those above ``BLOCK`` rows are dealt out so that any two rows meet in some part."""
    sizes = rows.groupBy(key).count().where("count > 1").select(key, F.ceil(F.col("count") / BLOCK).cast("int").alias("_n"))
    own = F.pmod(item, F.col("_n")).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda i: F.least(i, own) * F.col("_n") + F.greatest(i, own))
    return merged(rows, sizes, key).withColumn("parts", parts).drop("_n")


def posting_lists(sets: DataFrame) -> DataFrame:
    """(token, doc) under the coordinate values that each document can't skip."""
    tokens = sets.select("doc", F.posexplode("signature").alias("at", "value"))
    tokens = tokens.select("doc", F.xxhash64("at", "value").alias("token"))
    shared = tokens.groupBy("token").count().where("count > 1")
    ordered = merged(tokens, shared, "token").groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("own"))
    # Values that no other set has are the shortest lists: they count among those posted first.
    posted = F.size("own") - (MATCHES - 1)
    kept = ordered.where(posted > 0).select("doc", F.explode(F.slice("own", F.lit(1), posted)).alias("post"))
    return kept.select("doc", F.col("post.token").alias("token"))


def runs(keys: list[np.ndarray]) -> np.ndarray:
    """Bounds of the runs of equal keys."""
    change = np.zeros(len(keys[0]) + 1, dtype=bool)
    change[0] = change[-1] = True
    for k in keys:
        change[1:-1] |= k[1:] != k[:-1]
    return np.flatnonzero(change)


def whole_runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches, cut anew so that rows with equal keys are never in two batches."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = runs([frame[k].to_numpy() for k in keys])[-2]
        if last:
            yield pd.concat([*rest, frame.iloc[:last]], ignore_index=True)
            rest = []
        elif rest and any(rest[-1][k].iloc[-1] != frame[k].iloc[0] for k in keys):
            yield pd.concat(rest, ignore_index=True)
            rest = []
        rest.append(frame.iloc[last:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def list_chains(docs: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """(doc, first) of the documents of a posting list that collide often enough, over others too."""
    left = np.arange(len(docs))
    while len(left) > 1:
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = (sketches[left] == sketches[queue.pop()]).sum(axis=1) >= MATCHES
            yield from ((int(docs[i]), int(docs[first])) for i in left[near])
            queue += left[near].tolist()
            left = left[~near]


def chains(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in whole_runs(frames, ["token", "part"]):
        docs, sketches = frame["doc"].to_numpy(), np.frombuffer(b"".join(frame["sketch"]), dtype=np.uint8).reshape(-1, COORDINATES)
        bounds = runs([frame["token"].to_numpy(), frame["part"].to_numpy()])
        found = {pair for a, b in zip(bounds[:-1], bounds[1:], strict=True) for pair in list_chains(docs[a:b], sketches[a:b])}
        yield pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")


def confirmed_links(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents connected within the group, each confirmed on full sets."""
    order = np.argsort(docs, kind="stable")
    docs, sets = docs[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marks = np.zeros(int(flat.max()) + 1, dtype=np.int64)
    left, links = np.arange(len(docs)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            own = flat[starts[at] : starts[at + 1]]
            marks[own] = 1
            lengths = sizes[left]
            offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            places = np.arange(int(lengths.sum())) + np.repeat(starts[left] - offsets, lengths)
            common = np.add.reduceat(marks[flat[places]], offsets)
            marks[own] = 0
            near = 100 * common >= percent * (sizes[at] + lengths - common)
            links += [(int(docs[at]), int(docs[i])) for i in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return links


def components(links: DataFrame, label: str = "components") -> DataFrame:
    """(doc, component): the smallest document reachable, by alternating large- and small-star steps."""
    spark = links.sparkSession
    edges, before = links.select("a", "b").where("a <> b").distinct(), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = merged(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("m"))
        small = merged(down, low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.a", "e.b").where("a <> b").distinct(), run_folder(spark, label))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("component"))
        before = now


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the common shingles are at least ``percent`` per cent of the united
    sets; ``component_id`` is the smallest id reachable over links, and only it is kept.
    """
    spark = docs.sparkSession
    features = materialize(with_signatures(docs, doc_id, text, words), run_folder(spark, "signatures"))
    equal = features.where("n_shingles > 0").groupBy("digest").agg(F.min("doc").alias("first"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch"))
    equal = materialize(equal, run_folder(spark, "shingle-sets"))
    posts = materialize(posting_lists(equal.select(F.col("first").alias("doc"), "signature")), run_folder(spark, "posting-lists"))
    lists = merged(in_parts(posts, "token", F.xxhash64("doc")), equal.select(F.col("first").alias("doc"), "sketch"), "doc")
    lists = lists.select("token", F.explode("parts").alias("part"), "doc", "sketch")
    lists = lists.repartition("token", "part").sortWithinPartitions("token", "part", "doc")
    pairs = materialize(lists.mapInPandas(chains, "a bigint, b bigint").distinct(), run_folder(spark, "chains"))
    blocks = components(pairs)
    members = blocks.union(blocks.select("component", "component")).distinct().select("doc", F.col("component").alias("block"))
    members = materialize(members, run_folder(spark, "blocks"))

    @F.arrow_udf("array<bigint>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in few_rows(batches):
            yield pa.array([shingle_hashes(t.as_py(), words).view(np.int64) for t in texts], pa.list_(pa.int64()))

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames, ["block", "part"]):
            bounds = runs([frame["block"].to_numpy(), frame["part"].to_numpy()])
            found: list[tuple[int, int]] = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                found += confirmed_links(frame["doc"].to_numpy()[a:b], frame["shingles"].tolist()[a:b], percent)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    texts = possible_matches(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")), members, "doc")
    wanted = merged(texts, in_parts(members, "block", F.xxhash64("doc")), "doc")
    sets = wanted.select("block", "parts", "doc", shingles("text").alias("shingles"))
    groups = sets.select("block", F.explode("parts").alias("part"), "doc", "shingles").repartition("block", "part").sortWithinPartitions("block", "part")
    near = materialize(groups.mapInPandas(links, "a bigint, b bigint"), run_folder(spark, "links"))
    labels = components(near).select(F.col("doc").alias("first"), "component")
    firsts = merged(equal.select("digest", "first"), labels, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    found = merged(features, firsts, "digest", "left")
    component = F.coalesce("component", "doc")
    return found.select(F.col("doc").alias(doc_id), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc")).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of a document that stays."""
    copies = near_duplicate_groups(docs, doc_id, text).where("not kept").select(doc_id).distinct()
    return docs.join(copies, doc_id, "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, words=2)
