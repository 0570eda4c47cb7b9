"""From raw documents to token ids, in five stages.

Each stage works on the documents the stage before it kept, written as Parquet in between. All but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm import decontamination, line_runs, near_duplicates, quality_rules, sentencepiece_codec
from terrasift.session import materialize, run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.keep_good_documents(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Later copies of long passages go, and documents of which nothing else is left."""
    cut = line_runs.without_repeated_runs(docs)
    emptied = (F.col("_deleted") > 0) & ~F.col("text").rlike(r"[^ \t-\r]")
    shorter = F.when(F.col("_deleted") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.where(~emptied).withColumn("n_chars", shorter.cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_leaked_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark question go."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What is left, with its token ids in place of the text."""
    coded = sentencepiece_codec.encode_and_decode(docs)
    return coded.select(*[c for c in docs.columns if c not in ("text", "token_ids")], "token_ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_questions),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), run_folder(spark, name.lower().replace(" ", "-")))
    return docs
