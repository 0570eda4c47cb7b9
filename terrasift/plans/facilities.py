"""Canadian educational facilities: cleaning, profiling and the blocks that hold one.

Cleaning rules:

* Flags, ``Latitude`` and ``Longitude`` become numbers when their trimmed text is a decimal
  number; anything else (``..``, empty text, a decimal comma) becomes null.
* A facility that teaches only post-secondary levels (``ISCED4Plus`` is 1 and the five other
  flags are 0) is dropped. A null flag is not 0, so such a row stays.
* A facility without both coordinates is dropped; there is no range check. Repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions import crs
from terrasift.operators import cleaning
from terrasift.operators.spatial_join import grid_join_of_points
from terrasift.functions.predicates import point_in_polygon
from terrasift.plans import layers
from terrasift.sources import tables

FLAGS = ["ISCED010", "ISCED020", "ISCED1", "ISCED2", "ISCED3", "ISCED4Plus"]
POST_SECONDARY = "ISCED4Plus"
OTHER_LEVELS = [f for f in FLAGS if f != POST_SECONDARY]
LAT, LON = "Latitude", "Longitude"
TEXT_COLUMNS = ["Index", "Facility_Name", "Facility_Type", "Authority_Name", "Province_Code", "Full_Addr", "Postal_Code"]


def parse_facilities(facilities: DataFrame) -> DataFrame:
    """Flags and coordinates as doubles; text columns unchanged."""
    return cleaning.coerce_numeric(facilities, [*FLAGS, LAT, LON])


def is_exclusive_post_secondary():
    return cleaning.exclusive_flag(POST_SECONDARY, OTHER_LEVELS)


def cleaning_funnel(facilities: DataFrame) -> DataFrame:
    """Counts at each cleaning step, in one aggregation pass."""
    p = parse_facilities(facilities)
    excl = is_exclusive_post_secondary()
    bad = F.col(LAT).isNull() | F.col(LON).isNull()
    agg = p.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(POST_SECONDARY).eqNullSafe(F.lit(1.0))).alias("post_secondary"),
        F.count_if(excl).alias("exclusive_post_secondary"),
        F.count_if(~excl & bad).alias("invalid_coordinates"),
    )
    return agg.select(
        "total",
        "post_secondary",
        "exclusive_post_secondary",
        (F.col("total") - F.col("exclusive_post_secondary")).alias("kept"),
        "invalid_coordinates",
        (F.col("total") - F.col("exclusive_post_secondary") - F.col("invalid_coordinates")).alias("final"),
    )


def kept_facilities(facilities: DataFrame) -> DataFrame:
    """Parsed facilities without the exclusively post-secondary ones."""
    return parse_facilities(facilities).filter(~is_exclusive_post_secondary())


def facility_type_count(facilities: DataFrame) -> DataFrame:
    """Distinct ``Facility_Type`` values after the level filter; null counts as a value."""
    types = kept_facilities(facilities).select("Facility_Type").distinct()
    return types.agg(F.count(F.lit(1)).alias("n_types"))


def exclusive_post_secondary(facilities: DataFrame) -> DataFrame:
    return parse_facilities(facilities).filter(is_exclusive_post_secondary()).select(
        "Index", "Facility_Name", "Facility_Type"
    )


def invalid_coordinates(facilities: DataFrame) -> DataFrame:
    """Facilities kept by the level filter whose coordinates do not parse, with the raw text."""
    raw = facilities.select("*", F.col(LAT).alias("raw_latitude"), F.col(LON).alias("raw_longitude"))
    kept = kept_facilities(raw)
    return kept.filter(F.col(LAT).isNull() | F.col(LON).isNull()).select("Index", "raw_latitude", "raw_longitude")


def clean_facilities(facilities: DataFrame) -> DataFrame:
    """Cleaned facility rows with their point projected to EPSG:3347 as ``x``, ``y``."""
    kept = cleaning.drop_invalid_coordinates(kept_facilities(facilities), LON, LAT)
    x, y = crs.transform_xy(LON, LAT, crs.WGS84, crs.CANADA_LAMBERT)
    cols = [c for c in facilities.columns if c in TEXT_COLUMNS]
    return kept.select(*cols, *FLAGS, LAT, LON, x.alias("x"), y.alias("y"))


def facilities_to_lambert(facilities: DataFrame) -> DataFrame:
    return clean_facilities(facilities).select("Index", "x", "y")


def facility_block_matches(facilities: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every (cleaned facility row, Canadian block row) pair with the point in the block.

    Inside or on the boundary counts; a point in a hole does not. Tested in EPSG:3347.
    Output has every facility column and every block column.
    """
    points = clean_facilities(facilities).withColumn("_pbox", layers.point_box("x", "y"))
    polys = layers.projected_blocks(blocks, layers.CA)
    pairs = grid_join_of_points(points, "_pbox", polys, "_gbox")
    return pairs.filter(point_in_polygon("_geom", "x", "y")).drop("_pbox", "_gbox", "_geom")


def facility_block_pairs(facilities: DataFrame, blocks: DataFrame) -> DataFrame:
    return facility_block_matches(facilities, blocks).select(
        "Index", "geoid", F.col("source_file").alias("block_source_file")
    )


def canada_school_blocks(facilities: DataFrame, blocks: DataFrame) -> DataFrame:
    """Canadian block rows holding at least one cleaned facility, with their own columns.

    A block row listed twice is returned twice: rows are kept by a semi join on the block
    key, not collapsed.
    """
    keys = facility_block_matches(facilities, blocks).select("geoid", "source_file")
    ca = blocks.filter(F.col("region") == layers.CA)
    return ca.join(keys, on=["geoid", "source_file"], how="left_semi").select(*layers.BLOCK_COLUMNS)


def facilities_outside_blocks(facilities: DataFrame, blocks: DataFrame) -> DataFrame:
    """Cleaned facility rows that lie in no Canadian block (repeats included)."""
    clean = clean_facilities(facilities)
    matched = facility_block_matches(facilities, blocks).select("Index").distinct()
    return clean.join(matched, on="Index", how="left_anti").select("Index", LON, LAT)


# Jobs over a folder of input tables.


def facility_cleaning_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_funnel(tables.facilities(spark, folder))


def facility_type_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return facility_type_count(tables.facilities(spark, folder))


def clean_facilities_job(spark: SparkSession, folder: str) -> DataFrame:
    out = clean_facilities(tables.facilities(spark, folder))
    return cleaning.require_rows(out, "no facility survives cleaning")


def exclusive_post_secondary_job(spark: SparkSession, folder: str) -> DataFrame:
    return exclusive_post_secondary(tables.facilities(spark, folder))


def invalid_coordinates_job(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_coordinates(tables.facilities(spark, folder))


def facilities_to_lambert_job(spark: SparkSession, folder: str) -> DataFrame:
    return facilities_to_lambert(tables.facilities(spark, folder))


def facility_block_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return facility_block_pairs(tables.facilities(spark, folder), tables.census_blocks(spark, folder))


def facilities_outside_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    return facilities_outside_blocks(tables.facilities(spark, folder), tables.census_blocks(spark, folder))


def canada_school_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canadian school blocks, also written as the layer ``census_blocks`` in EPSG:3347.

    Stops when no facility survives cleaning or no block matches; logs the cleaning counts.
    """
    import logging

    from terrasift import session
    from terrasift.sources.layer_files import write_layer

    fac = tables.facilities(spark, folder)
    counts = cleaning_funnel(fac).first()
    logging.getLogger(__name__).info("facility cleaning: %s", counts.asDict())
    if counts["final"] == 0:
        raise cleaning.EmptyStageError("no rows: no facility survives cleaning")
    out = canada_school_blocks(fac, tables.census_blocks(spark, folder))
    out = write_layer(out, session.run_folder(spark, "canada"), "census_blocks", crs.CANADA_LAMBERT)
    return cleaning.require_rows(out, "no Canadian block holds a facility")


# DuckDB SQL over the ``facilities`` table stating the cleaning reports, used to check them.
_PARSED_FACILITIES_SQL = """
WITH t AS (
  SELECT *,
    {isced010} AS f010, {isced020} AS f020, {isced1} AS f1, {isced2} AS f2, {isced3} AS f3,
    {isced4} AS f4, {lat} AS lat, {lon} AS lon
  FROM facilities
), p AS (
  SELECT *, (f4 IS NOT DISTINCT FROM 1.0 AND f010 IS NOT DISTINCT FROM 0.0 AND f020 IS NOT DISTINCT FROM 0.0
             AND f1 IS NOT DISTINCT FROM 0.0 AND f2 IS NOT DISTINCT FROM 0.0 AND f3 IS NOT DISTINCT FROM 0.0) AS excl
  FROM t
)
"""


def _sql_number(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pattern = DECIMAL_SQL_PATTERN
    return f"CASE WHEN regexp_matches({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


DECIMAL_SQL_PATTERN = cleaning.DECIMAL_PATTERN
PARSED_FACILITIES_SQL = _PARSED_FACILITIES_SQL.format(
    isced010=_sql_number("ISCED010"),
    isced020=_sql_number("ISCED020"),
    isced1=_sql_number("ISCED1"),
    isced2=_sql_number("ISCED2"),
    isced3=_sql_number("ISCED3"),
    isced4=_sql_number("ISCED4Plus"),
    lat=_sql_number("Latitude"),
    lon=_sql_number("Longitude"),
)
CLEANING_FUNNEL_SQL = PARSED_FACILITIES_SQL + """
SELECT count(*) AS total,
  count(*) FILTER (WHERE f4 = 1.0) AS post_secondary,
  count(*) FILTER (WHERE excl) AS exclusive_post_secondary,
  count(*) FILTER (WHERE NOT excl) AS kept,
  count(*) FILTER (WHERE NOT excl AND (lat IS NULL OR lon IS NULL)) AS invalid_coordinates,
  count(*) FILTER (WHERE NOT excl AND lat IS NOT NULL AND lon IS NOT NULL) AS final
FROM p
"""
FACILITY_TYPE_COUNT_SQL = PARSED_FACILITIES_SQL + """
SELECT count(*) AS n_types FROM (SELECT DISTINCT Facility_Type FROM p WHERE NOT excl)
"""
EXCLUSIVE_POST_SECONDARY_SQL = PARSED_FACILITIES_SQL + """
SELECT "Index", Facility_Name, Facility_Type FROM p WHERE excl
"""
INVALID_COORDINATES_SQL = PARSED_FACILITIES_SQL + """
SELECT "Index", Latitude AS raw_latitude, Longitude AS raw_longitude
FROM p WHERE NOT excl AND (lat IS NULL OR lon IS NULL)
"""
