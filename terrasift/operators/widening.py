"""Columns whose types differ between files: the type that fits all values, and tables brought to it.

Whole numbers widen to ``double`` beside other numbers; any other mixture widens to ``string``. The types seen so
far are a set, so they can be merged in any order, per task first.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = ("tinyint", "smallint", "int", "bigint")
NUMBERS = (*WHOLE, "float", "double")


def wider_type(kinds: Iterable[str]) -> str:
    """The type that fits values of all the given types."""
    seen = set(kinds)
    if len(seen) == 1:
        return next(iter(seen))
    if seen <= set(WHOLE):
        return max(seen, key=WHOLE.index)
    return "double" if seen <= set(NUMBERS) else "string"


def widened_union(tables: list[DataFrame]) -> DataFrame:
    """All rows with all columns, each in the type that fits every table; null where a table lacks it.

    Column names are the same when they differ in case only; the first spelling stays.
    """
    names: dict[str, str] = {}
    kinds: dict[str, set[str]] = {}
    for name, kind in (c for t in tables for c in t.dtypes):
        names.setdefault(name.lower(), name)
        kinds.setdefault(name.lower(), set()).add(kind)

    def brought(table: DataFrame) -> DataFrame:
        own = {c.lower(): c for c in table.columns}
        return table.select(*[(F.col(own[k]) if k in own else F.lit(None)).cast(wider_type(kinds[k])).alias(name) for k, name in names.items()])

    return reduce(DataFrame.unionAll, map(brought, tables))


def merged_kind(kind: Column, names: tuple[str, ...]) -> Column:
    """Aggregate: the type that fits all rows, given as places in ``names``."""
    seen = F.bit_or(F.call_function("shiftleft", F.lit(1), kind))
    each = [F.lit(wider_type(n for i, n in enumerate(names) if mask >> i & 1)) for mask in range(1, 1 << len(names))]
    return F.element_at(F.array(*each), seen)
