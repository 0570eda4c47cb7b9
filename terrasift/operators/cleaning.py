"""Row-level cleaning operators: numeric coercion, level filters, coordinate checks, guards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a leading point), and an
# optional exponent. Anything else, such as '..', '' or a decimal comma, is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


class EmptyStageError(RuntimeError):
    """A stage that must yield rows yielded none."""


def strip_space(col) -> Column:
    """Removes leading and trailing white space (spaces, tabs, carriage returns, newlines)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(col) -> Column:
    """String to double: the number when the trimmed text is a decimal number, else null."""
    t = strip_space(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replaces each named string column by its parsed double (null when not a number)."""
    return df.withColumns({c: parse_decimal(c) for c in cols})


def exclusive_flag(flag: str, others: Sequence[str]) -> Column:
    """True when ``flag`` is 1 and every other flag is 0; a null flag is not 0."""
    cond = F.col(flag).eqNullSafe(F.lit(1.0))
    for o in others:
        cond = cond & F.col(o).eqNullSafe(F.lit(0.0))
    return cond


def drop_exclusive_flag(df: DataFrame, flag: str, others: Sequence[str]) -> DataFrame:
    """Drops rows where only ``flag`` is set; rows with a missing flag stay."""
    return df.filter(~exclusive_flag(flag, others))


def drop_invalid_coordinates(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """Drops rows missing either coordinate; no range check."""
    return df.dropna(subset=[lon, lat])


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Stops the job with an error when a stage yields nothing."""
    if df.isEmpty():
        raise EmptyStageError(f"no rows: {what}")
    return df


# Names a layer's geometry column may have, in order of preference; compared without case.
GEOMETRY_NAMES = ["geometry", "geom", "wkb_geometry", "geom_wkb", "shape"]


class NoGeometryColumn(ValueError):
    pass


def detect_geometry_column(df: DataFrame) -> str:
    """The first column, in table order, whose name is a geometry name in any case."""
    for f in df.schema.fields:
        if f.name.lower() in GEOMETRY_NAMES:
            return f.name
    raise NoGeometryColumn(f"no geometry column among {df.columns}")


def normalize_geometry_column(df: DataFrame) -> DataFrame:
    """Renames the detected geometry column to ``geometry``."""
    name = detect_geometry_column(df)
    return df if name == "geometry" else df.withColumnRenamed(name, "geometry")
