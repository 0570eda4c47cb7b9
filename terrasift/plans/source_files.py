"""From the raw files to the school blocks of both countries.

The folder of raw files holds ``facilities.csv`` (Latin-1, with a header), ``public_schools`` and
``private_schools`` (a shapefile each) and ``us_blocks`` and ``canada_blocks`` (any number of block shapefiles).
Whatever is missing is passed over with a warning, as long as one country has school blocks.

Every shapefile is read once. Its features and errors are written together, and then a file with an error is
reported and left out whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift import session
from terrasift.functions import crs
from terrasift.functions.wkb import from_wkb, to_wkb
from terrasift.plans import layers, school_layers
from terrasift.plans import school_blocks as sb
from terrasift.plans import schools as S
from terrasift.sources import tables, vector_files
from terrasift.sources.layer_files import write_layer

log = logging.getLogger(__name__)

FACILITIES, PUBLIC, PRIVATE = "facilities.csv", "public_schools", "private_schools"
BLOCKS = {layers.US: "us_blocks", layers.CA: "canada_blocks"}
# Attributes of the census bureaus' block files. Canadian areas are in square kilometres.
BLOCK_ATTRIBUTES = {
    layers.US: "GEOID20 string, STATEFP20 string, COUNTYFP20 string, ALAND20 long, AWATER20 long",
    layers.CA: "DBUID string, PRUID string, LANDAREA double",
}
SCHOOL_ATTRIBUTES = (
    "NAME string, STREET string, CITY string, STATE string, ZIP string, STFIP string, CNTY string, NMCNTY string, LOCALE string, "
    "LAT double, LON double, CBSA string, NMCBSA string, CBSATYPE string, CSA string, NMCSA string, NECTA string, NMNECTA string, "
    "CD string, SLDL string, SLDU string, SCHOOLYEAR string"
)
SCHOOL_FILES = {
    PUBLIC: (f"NCESSCH string, LEAID string, OPSTFIPS string, {SCHOOL_ATTRIBUTES}", S.SCHOOL_SRID[S.PUBLIC]),
    PRIVATE: (f"PPIN string, {SCHOOL_ATTRIBUTES}", S.SCHOOL_SRID[S.PRIVATE]),
}


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
    if not found:
        log.warning("%s is missing: going on without it", path)
    return found


def whole_features(spark: SparkSession, folder: str, attributes: str, srid: int) -> DataFrame:
    """Features of the folder's sound shapefiles in one system, with typed attributes; none if it's missing.

    A file that can't be read, or names no known system, is logged and contributes nothing.
    """
    if not _exists(spark, folder):
        empty = spark.createDataFrame([], vector_files.FEATURE_SCHEMA).drop("error")
        return vector_files.with_properties(empty, attributes)
    files = vector_files.list_files(spark, [folder], "*.shp")
    staged = session.materialize(vector_files.read_features(files, "shapefile"), session.run_folder(spark, "shapefiles"))
    unknown = F.when(~F.coalesce(F.col("srid").isin(*crs.SUPPORTED_SRIDS), F.lit(False)), F.lit("unknown coordinate system"))
    rows, errors = vector_files.split_errors(staged.withColumn("error", F.coalesce("error", unknown)))
    # One line for each file that failed.
    for r in errors.groupBy("source_file").agg(F.min("error").alias("error")).collect():
        log.warning("%s is left out: %s", r["source_file"], r["error"])
    moved = to_wkb(crs.ensure_crs(from_wkb("geometry"), "srid", srid))
    same = F.col("srid").isin(*(crs.DEGREE_SRIDS if srid in crs.DEGREE_SRIDS else [srid]))
    rows = rows.withColumn("geometry", F.when(same, F.col("geometry")).otherwise(moved)).withColumn("srid", F.lit(srid))
    return vector_files.with_properties(rows, attributes)


def census_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The block files of both countries as one table."""
    us, ca = (
        whole_features(spark, f"{folder}/{BLOCKS[r]}", BLOCK_ATTRIBUTES[r], layers.REGION_SOURCE_SRID[r])
        .withColumn("region", F.lit(r))
        .withColumn("source_file", F.regexp_extract("source_file", "[^/]+$", 0))
        for r in (layers.US, layers.CA)
    )
    us = us.withColumnsRenamed(
        {"GEOID20": "geoid", "STATEFP20": "state_code", "COUNTYFP20": "county_code", "ALAND20": "land_area", "AWATER20": "water_area"}
    )
    ca = ca.withColumnsRenamed({"DBUID": "geoid", "PRUID": "state_code"}).withColumn("land_area", F.round(F.col("LANDAREA") * 1e6).cast("long"))
    return us.unionByName(ca, allowMissingColumns=True).select(*layers.BLOCK_COLUMNS)


def school_blocks_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The school blocks of both countries with their boxes in degrees, from a folder of raw files.

    The merged US schools and each country's school blocks are written as layers below the work folder. Stops when
    neither country has school blocks.
    """
    public, private = (whole_features(spark, f"{folder}/{name}", *SCHOOL_FILES[name]) for name in (PUBLIC, PRIVATE))
    public, private = (df.drop("source_file", "feature_index", "srid") for df in (public, private))
    if _exists(spark, f"{folder}/{FACILITIES}"):
        facilities = vector_files.read_facility_csv(spark, f"{folder}/{FACILITIES}")
    else:
        facilities = spark.createDataFrame([], tables.OPTIONAL[tables.FACILITIES])
    out = session.run_folder(spark, "layers-from-files")
    blocks = session.materialize(census_blocks(spark, folder), f"{out}/all_blocks")
    layer = session.materialize(sb.school_block_layer(facilities, public, private, blocks), f"{out}/school_blocks")
    if layer.isEmpty():
        raise sb.NoRegionLayer("no school-block layer has rows in either country")
    write_layer(school_layers.merged_schools(public, private), f"{out}/us", school_layers.SCHOOLS, crs.CONUS_ALBERS)
    for region, name in ((layers.US, "us"), (layers.CA, "canada")):
        shapes = school_layers.school_block_shapes(sb.SchoolBlocks(layer, None, None), region)
        write_layer(shapes, f"{out}/{name}", school_layers.CENSUS_BLOCKS, layers.REGION_SRID[region])
    return sb.both_countries(layer)
