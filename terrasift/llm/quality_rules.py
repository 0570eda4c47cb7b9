"""Document quality rules with verdicts on whole hosts.

Each document is measured on its own text. Its host (the ``source`` column) is then judged by
how many of its documents fail a rule: the failure rate is shrunk towards the corpus rate by a
beta prior fitted to all hosts, so that a host with three documents isn't condemned by one of
them. On a host found bad, a document that fails any soft rule is rejected; elsewhere soft
failures are tolerated. A document that fails no rule is always kept.

Null texts count as empty (no words, hence rejected). A null host is a host of its own. Repeated
rows are measured each on its own; a table without rows gives a table without rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.session import materialize, run_folder

SYMBOLS = re.compile(r"[#*$%&|<>]")
MEASURES = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint>"

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Soft rules, as shares of the document's words or lines.
SOFT_SYMBOL_SHARE = 0.1
SOFT_DUP_LINE_SHARE = 0.3
SOFT_REPEAT_SHARE = 0.2
# A host is bad when this share of its documents, after shrinking, fails a rule.
BAD_HOST_RATE = 0.5


def repeated_window_words(ids: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the document.

    ``window`` is a power of two: numbering pairs, then pairs of pairs, gives equal runs equal
    numbers without hashing.
    """
    n = len(ids) - window + 1
    if n < 2:
        return 0
    runs, width = ids, 1
    while width < window:
        pairs = runs[:-width] * (int(runs.max()) + 1) + runs[width:]
        runs = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        width *= 2
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    marks = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(marks)[:-1]))


def measure_text(text: str | None) -> dict[str, int]:
    """The measures of one text; words are runs of anything but ASCII white space."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    dup_lines = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += bool(line.encode("utf-8", "surrogatepass").split())
        seen.add(line)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    white = sum(map(text.count, " \t\n\x0b\x0c\r"))
    return {
        "n_words": len(words),
        "word_chars": len(text) - white,
        "n_symbols": len(SYMBOLS.findall(text)),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated_window_words(ids),
    }


def text_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([(k, pa.int64()) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])
    for texts in batches:
        yield pa.array([measure_text(t.as_py()) for t in texts], type=kind)


def fails_hard(m: Column) -> Column:
    """Too short, or made mostly of repeated passages."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def fails_soft(m: Column, text_lines: Column) -> Column:
    words = F.greatest(m["n_words"], F.lit(1))
    return (
        (m["n_symbols"] / words > SOFT_SYMBOL_SHARE)
        | (m["n_dup_lines"] / text_lines > SOFT_DUP_LINE_SHARE)
        | (m["n_repeat_words"] / words > SOFT_REPEAT_SHARE)
    )


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the fitted beta prior.

    The prior's mean is the corpus failure rate; its strength comes from the spread of the
    hosts' rates beyond what chance gives (method of moments over all hosts).
    """
    hosts = measured.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("n_docs"), F.sum((F.col("_hard") | F.col("_soft")).cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("var"),
        F.avg(1 / F.col("n_docs")).alias("inverse_size"),
    )
    noise = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("var") - noise * F.col("inverse_size"), noise / 1000, F.lit(1e-9))
    prior = spread.select("mean", F.greatest(noise / between - 1, F.lit(1.0)).alias("strength"))
    # One row, whatever the number of hosts.
    return hosts.join(F.broadcast(prior)).select(
        "_host",
        "n_docs",
        "n_failed",
        ((F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))).alias("host_rate"),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures ``_m`` and whether a hard or a soft rule fails."""
    lines = F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    measured = docs.withColumn("_m", F.arrow_udf(text_measures, MEASURES)(F.col(text)))
    return measured.withColumns({"_hard": fails_hard(F.col("_m")), "_soft": fails_soft(F.col("_m"), lines)})


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """Measured documents with ``_host_rate`` and the verdict ``_kept`` (further columns may have any other name).

    The measured rows are written once to the shared work folder: the host rates and the final
    verdict both read them, and a lost executor doesn't cause a second measuring pass.
    """
    measured = materialize(measured, run_folder(measured.sparkSession, "quality"))
    rates = host_rates(measured, host).select("_host", F.col("host_rate").alias("_host_rate"))
    joined = measured.join(rates, measured[host].eqNullSafe(rates["_host"]), "left")
    return joined.select(
        *[measured[c] for c in measured.columns],
        "_host_rate",
        (~F.col("_hard") & ~(F.col("_soft") & (F.col("_host_rate") > BAD_HOST_RATE))).alias("_kept"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the columns they had."""
    return judge(measure(docs)).where("_kept").select(*docs.columns)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    judged = judge(measure(docs).drop("text"))
    return judged.select("doc_id", "_m.*", F.col("_hard").alias("base_failed"), F.col("_kept").alias("kept"), "source", F.col("_host_rate").alias("host_rate"))
