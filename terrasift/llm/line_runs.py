"""Removes passages that repeat across documents, by winnowing over the hashes of their lines.

A passage counts when its lines hold ``MIN_WORDS`` words or more in all. Windows are the shortest runs of lines with
so many words, from each line on and up to each line; together they cover every line of a passage, and two copies
of it share all of them.

1. Each window's fingerprint is the line with its smallest hash, so a repeated passage always has fingerprints in
   common, and neighbouring windows mostly have the same one.
2. Fingerprints are joined over all documents. A window whose fingerprint occurs nowhere else can't be repeated and
   goes no further.
3. From shared fingerprints, matches are extended back and ahead to the whole windows around them: 128 bits of hashes
   of all their lines must agree, so a common line in an unrelated text is no match.
4. Each window is compared with the first place that has it, by document id and line; later ones are deleted. Where
   both overlap in one document, lines up to the end of the first copy stay.

Blank lines are left out of windows and stay where they are. Null texts stay null. Rows equal in id and text are one
document: they are cut alike. A document whose every line with words was a copy is left with an empty text. An empty
table stays empty. The work on a text grows with its length, however long it is and however often a line recurs.
Input columns may have any name but ``_deleted``, ``_sig`` and ``_cut``. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.operators.bitmaps import possible_matches
from terrasift.session import materialize, run_folder

MIN_WORDS = 50
# Steps of a search in a sorted array, for up to 2**25 entries.
STEPS = [1 << k for k in reversed(range(25))]


def word_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document, its lines with words, as parallel arrays: two hashes, words and line number."""

    def line(value: Column, i: Column) -> Column:
        words = F.size(F.filter(F.split(value, r"[ \t-\r]+"), lambda w: w != ""))
        return F.struct(F.xxhash64(value).alias("h"), F.xxhash64(F.lit(1), value).alias("g"), words.alias("n"), i.alias("at"))

    lines = F.filter(F.transform(F.split(F.col(text), "\n"), line), lambda x: x["n"] > 0)
    rows = docs.where(F.col(text).isNotNull()).select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("sig")).alias("doc"), lines.alias("lines"))
    # Made by a function, the arrays are computed once; as plain fields they would be taken out anew at every use.
    return rows.select("doc", *[F.transform("lines", lambda x: x[c]).alias(c) for c in ("h", "g", "n", "at")])


def window_end(start: Column) -> Column:
    """The line after the shortest run from ``start`` on with ``MIN_WORDS`` words; null when too few follow."""
    near = F.sequence(start, F.least(start + MIN_WORDS, F.size("n")) - 1)  # each line has a word at least
    grown = F.aggregate(
        near,
        F.struct(F.lit(0).alias("words"), start.alias("end")),
        lambda s, j: F.when(s["words"] >= MIN_WORDS, s).otherwise(F.struct((s["words"] + F.get("n", j)).alias("words"), (j + 1).alias("end"))),
    )
    return F.when(grown["words"] >= MIN_WORDS, grown["end"])


def window_spans() -> Column:
    """(start, end) of every window, from the column ``ends``."""

    def spans(end: Column, start: Column) -> Column:
        # Up to the lines before the next window's end, the shortest run begins here too.
        last = F.greatest(end, F.coalesce(F.get("ends", start + 1) - 1, F.size("h")))
        return F.when(end.isNull(), F.array().cast("array<struct<start:int,end:int>>")).otherwise(F.transform(F.sequence(end, last), lambda e: F.struct(start.alias("start"), e.alias("end"))))

    return F.flatten(F.transform("ends", spans))


def fingerprint(span: Column) -> Column:
    """The line with the smallest hash in a window; of equal ones the last."""
    return F.array_min(F.transform(F.sequence(span["start"], span["end"] - 1), lambda j: F.struct(F.get("h", j).alias("h"), (-j).alias("at"))))


def whole_window(span: Column) -> Column:
    """A window's fingerprint, a hash of all its lines in two parts, and its first and last line number."""
    places = F.sequence(span["start"], span["end"] - 1)
    a, b = (F.xxhash64(F.transform(places, lambda j: F.get(c, j))) for c in ("h", "g"))
    return F.struct(fingerprint(span)["h"].alias("h"), a.alias("a"), b.alias("b"), F.get("at", span["start"]).alias("from"), F.get("at", span["end"] - 1).alias("to"))


def repeated_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, lines): the line numbers to delete from each document in order, with blank lines between them."""
    spark = docs.sparkSession
    lines = word_lines(docs, doc_id, text).withColumn("ends", F.transform("n", lambda _, i: window_end(i)))
    lines = materialize(lines.drop("n"), run_folder(spark, "line-hashes"))
    places = F.array_distinct(F.transform(window_spans(), lambda span: -fingerprint(span)["at"]))
    shared = lines.select(F.explode(F.transform(places, lambda j: F.get("h", j))).alias("h")).groupBy("h").count().where("count > 1").select("h")
    found = lines.select("doc", F.explode(F.transform(window_spans(), whole_window)).alias("w")).select("doc", "w.*")
    found = possible_matches(found, shared, "h").drop("h")
    first = found.groupBy("a", "b").agg(F.min(F.struct("doc", "from", "to")).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    # Written first, so that a passage found in very many documents can be dealt out over tasks.
    later = found.join(materialize(first, run_folder(spark, "first-windows")), ["a", "b"]).where(F.struct("doc", "from", "to") != F.col("first"))
    start = F.when(F.col("doc") == F.col("first.doc"), F.greatest("from", F.col("first.to") + 1)).otherwise(F.col("from"))
    cut = later.select("doc", start.alias("from"), "to").where(F.col("from") <= F.col("to"))
    runs = cut.groupBy("doc").agg(F.collect_set(F.struct("from", "to")).alias("runs"))
    return runs.select("doc", F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["from"], r["to"]))))).alias("lines"))


def is_in(values: str, value: Column) -> Column:
    """Whether a sorted array of whole numbers has the value."""
    place = F.aggregate(F.lit(STEPS), F.lit(0), lambda at, step: F.when(F.get(values, at + step) <= value, at + step).otherwise(at))
    return F.get(values, place) == value


def without_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of passages deleted from ``text``, and ``_deleted``, the number of lines gone."""
    cuts = repeated_lines(docs, doc_id, text).select("doc.*", F.col("lines").alias("_cut"))
    mine = docs.withColumn("_sig", F.xxhash64(text))
    joined = mine.join(cuts, mine[doc_id].eqNullSafe(cuts["id"]) & (mine["_sig"] == cuts["sig"]), "left")
    own = F.split(F.col(text), "\n")
    kept = F.filter(own, lambda line, i: ~(is_in("_cut", i) & line.rlike(r"[^ \t-\r]")))
    shorter = F.when(F.col("_cut").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    deleted = F.when(F.col("_cut").isNull(), 0).otherwise(F.size(own) - F.size(kept))
    return joined.select(*[shorter.alias(c) if c == text else mine[c] for c in docs.columns], deleted.alias("_deleted"))


def documents_without_repeated_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document, or place, already has."""
    cut = without_repeated_runs(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text"))
    return cut.withColumnRenamed("_deleted", "n_deleted_lines")
