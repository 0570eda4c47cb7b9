"""Ranks all documents for each item of a query set by the words they share, with the Best Position Algorithm.

A document scores, for each term of the item that it holds, the term's weight times a saturating function of
its count and the document's length: its impact. Weights and lengths come from the whole corpus. Documents are
indexed in shards of bounded size, dealt out as Spark reads them. In a shard, each term has a list of documents
by falling impact. A search reads the lists of an item's terms from the top; each document it meets is looked up
in all of them directly, which gives its full score and marks its position in every list. The best position of a
list is the end of its unbroken run of marked positions, wherever the marks came from. No document left out so
far can score more than the impacts at the best positions together; the search ends when that is less than the
last score it would return. On equality it goes on, since equal scores are ordered by id.

Each task keeps the best documents of its shards, and later shards only have to beat those. All tasks' results
meet in one ranking per item, of a fixed number of rows a task.

The query set is handled in blocks of about ``ITEMS`` items, each with its own pass over the texts, so what is
sent to the tasks is bounded. Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
Null and empty texts have no terms and are never returned, nor are items without terms or matches. Rows with
equal ids are ranked each on their own; query rows with equal ids are one item. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.llm.batches import few_rows
from terrasift.session import materialize, run_folder

TOP = 10
ITEMS = 1000
SHARD_ENTRIES = 1 << 21
FIRST_READ = 32
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
COUNTED = "struct<length: bigint, terms: array<int>, counts: array<int>>"
RESULT = "item int, doc_id bigint, score bigint"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts_of(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What each term adds to its document's score; whole numbers, so that sums don't depend on their order."""
    size = 10 + 90 * lengths * documents // all_terms
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * size))


class ImpactLists:
    """A shard's documents by falling impact for each term, and each document's position in every list."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ids, self.sizes, self.terms, self.impacts = ids, sizes, terms, impacts
        self.first = np.cumsum(sizes) - sizes
        order = np.lexsort((-impacts, terms))
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.documents = np.repeat(np.arange(len(ids)), sizes)[order]
        self.falling = impacts[order]
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))

    def search(self, item: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best ``TOP`` of the given documents and this shard's."""
        starts, ends = self.starts[item], self.starts[item + 1]
        item, starts, ends = item[starts < ends], starts[starts < ends], ends[starts < ends]
        wanted = np.zeros(len(self.starts), dtype=bool)
        wanted[item] = True
        met = np.zeros(len(self.ids), dtype=bool)
        marked = np.zeros(len(self.place) + 1, dtype=bool)
        best, at, read = starts.copy(), starts.copy(), FIRST_READ
        while (best < ends).any():
            upto = np.minimum(at + read, ends)
            docs = np.unique(self.documents[spans(at, upto - at)])
            docs = docs[~met[docs]]
            at, read = upto, read * 2
            if len(docs):
                met[docs] = True
                entries = spans(self.first[docs], self.sizes[docs])
                owners = np.repeat(np.arange(len(docs)), self.sizes[docs])
                mine = wanted[self.terms[entries]]
                entries, owners = entries[mine], owners[mine]
                marked[self.place[entries]] = True
                sums = np.add.reduceat(self.impacts[entries], np.searchsorted(owners, np.arange(len(docs))))
                ids, scores = best_of(np.concatenate([ids, self.ids[docs]]), np.concatenate([scores, sums]))
            for k, end in enumerate(ends):
                gaps = marked[best[k] : end]
                best[k] += len(gaps) if gaps.all() else int(gaps.argmin())
            # A list marked to its end has no document left that could add anything.
            limit = self.falling[np.maximum(best - 1, starts)][best < ends].sum()
            if len(ids) == TOP and limit < scores[-1]:
                break
        return ids, scores


def best_of(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > 4 * TOP:
        near = scores >= np.partition(scores, -TOP)[-TOP]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:TOP]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def count_terms(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: their number, and how often it has those of the vocabulary."""

    @F.arrow_udf(COUNTED)
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in few_rows(batches):
            rows = []
            for t in texts.cast(pa.binary()):
                words = terms_of(t.as_py() or b"")
                found = [(vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary]
                rows.append({"length": len(words), "terms": [w for w, _ in found], "counts": [n for _, n in found]})
            yield pa.array(rows, pa.struct([("length", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    found = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc_id"), counted(F.col(text)).alias("c"))
    return materialize(found.select("doc_id", "c.*").where("length > 0"), run_folder(docs.sparkSession, "counted-terms"))


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ``SHARD_ENTRIES`` terms."""
    held, entries = [], 0
    for batch in few_rows(batches):
        held.append(batch)
        entries += len(batch["terms"].flatten())
        if entries >= SHARD_ENTRIES:
            yield pa.Table.from_batches(held)
            held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search_block(docs: DataFrame, items: list[list[bytes]], doc_id: str, text: str) -> DataFrame:
    """(item, doc_id, score): each task's best documents for each item, known by its place in the list."""
    vocabulary = {w: i for i, w in enumerate(sorted({w for terms in items for w in terms}))}
    counted = count_terms(docs, doc_id, text, vocabulary)
    documents, all_terms = counted.agg(F.count("*"), F.sum("length")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most the vocabulary
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], dtype=np.int64)
    wanted = [np.array(sorted(vocabulary[w] for w in terms), dtype=np.int64) for terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, dtype=np.int64)
        best = [(none, none)] * len(wanted)
        for shard in shards(batches):
            shard = shard.filter(pc.greater(pc.list_value_length(shard["terms"]), 0)).combine_chunks()
            if not len(shard):
                continue
            sizes = pc.list_value_length(shard["terms"]).to_numpy().astype(np.int64)
            terms, counts = (pc.list_flatten(shard[c]).to_numpy().astype(np.int64) for c in ("terms", "counts"))
            impacts = impacts_of(weights[terms], counts, np.repeat(shard["length"].to_numpy(), sizes), documents, all_terms)
            lists = ImpactLists(shard["doc_id"].to_numpy(), sizes, terms, impacts, len(vocabulary))
            best = [lists.search(item, *found) for item, found in zip(wanted, best, strict=True)]
        ids, scores = (np.concatenate([none, *[b[k] for b in best]]) for k in (0, 1))
        places = np.repeat(np.arange(len(best), dtype=np.int32), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return counted.select("doc_id", "length", "terms", "counts").mapInArrow(search, RESULT)


def rank_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``TOP`` best documents of each item, with a score above 0."""
    spark = docs.sparkSession
    queries = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    blocks = math.ceil(queries.count() / ITEMS)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        terms: dict = {}
        for row in own:
            terms.setdefault(row["item_id"], set()).update(terms_of(row["text"].encode()))
        names = spark.createDataFrame(list(enumerate(terms)), f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = search_block(docs, [sorted(t) for t in terms.values()], doc_id, text).join(F.broadcast(names), "item")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
        ranked = ranked.union(best.select("item_id", "rank", "doc_id", "score"))
    return ranked


def ranked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark question."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return rank_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
