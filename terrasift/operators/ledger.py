"""The processed-files ledger: a table of file names that finished processing.

A ledger line names one tile file. Lines are trimmed of leading and trailing white space
(spaces, tabs, carriage returns, newlines), blank lines are ignored and names compare
exactly, case included. A ledger that exists but cannot be read fails the job: treating it
as empty would reprocess, and append again, every file it lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.operators.cleaning import strip_space


def clean_name(line) -> Column:
    """The trimmed ledger name, null for a blank line."""
    t = strip_space(line)
    return F.when(F.length(t) > 0, t)


def ledger_names(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """One row per distinct name: how many lines give it and the first line number giving it."""
    named = lines.select(clean_name(line).alias("name"), F.col(line_no).cast("long").alias("_no"))
    return named.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("_no").alias("first_line")
    )


def not_in_ledger(df: DataFrame, name_col: str, lines: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``name_col`` is not a ledger name (an anti join on the name)."""
    names = ledger_names(lines).select(F.col("name").alias("_ledger_name"))
    return df.join(names, F.col(name_col) == F.col("_ledger_name"), "left_anti")
