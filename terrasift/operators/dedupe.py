"""De-duplication operators.

All of them are hash aggregations, so Spark combines map-side before the shuffle: a group of
copies holding a large share of the rows is reduced to one partial row per task first, and no
group is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_geometry(
    df: DataFrame, order: Sequence[str], geometry: str = "geometry", count_as: str | None = None
) -> DataFrame:
    """One row per identical geometry value (same bytes): the row smallest by ``order``.

    Identical rows tie and one of them is kept. With ``count_as`` the group size is added.
    """
    rest = [c for c in df.columns if c != geometry and c not in order]
    key = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest], F.col(geometry))
    aggs = [F.min(key).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    # A digest stands for the shape, so that no exchange or sort compares whole shapes.
    grouped = df.groupBy(F.sha2(geometry, 256).alias("_shape")).agg(*aggs)
    extra = [count_as] if count_as else []
    return grouped.select(*[F.col(f"_first.{c}").alias(c) for c in [*order, *rest, geometry]], *extra)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows, nulls equal to nulls (all columns compared)."""
    return df.distinct()


def repeated_rows_per(df: DataFrame, key: str) -> DataFrame:
    """Per ``key`` value with a row occurring more than once: all rows, distinct rows, repeats."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("_copies").alias("_most"),
    )
    return per_key.filter(F.col("_most") > 1).select(
        key, "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")
    )
