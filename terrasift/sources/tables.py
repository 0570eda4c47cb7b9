"""Readers for the job's input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CENSUS_BLOCKS = "census_blocks"
PUBLIC_SCHOOLS = "public_schools"
PRIVATE_SCHOOLS = "private_schools"
FACILITIES = "facilities"
FOOTPRINTS = "footprints"
TILE_LISTING = "tile_listing"
LEDGER_LINES = "ledger_lines"
TILE_FEATURES = "tile_features"

# The columns of tables that a job can do without.
_SHARED = "NAME string, STREET string, CITY string, STATE string, ZIP string, STFIP string, CNTY string, NMCNTY string, LOCALE string, LAT double, LON double"
OPTIONAL = {
    PUBLIC_SCHOOLS: f"NCESSCH string, {_SHARED}, SCHOOLYEAR string, geometry binary",
    PRIVATE_SCHOOLS: f"PPIN string, {_SHARED}, SCHOOLYEAR string, geometry binary",
    FACILITIES: "Index string, Facility_Name string, Facility_Type string, ISCED010 string, ISCED020 string, ISCED1 string, ISCED2 string, ISCED3 string, ISCED4Plus string, Latitude string, Longitude string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table, or an empty one with a warning when it is absent."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return read_table(spark, folder, name)
    log.warning("no table %s in %s: going on without it", name, folder)
    return spark.createDataFrame([], OPTIONAL[name])


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partitions a scan over the cluster's cores when it has fewer input partitions.

    Geometry decoding, projection and exact predicates are per-row work that should use every
    core. A large table already has more input splits than cores and is returned unchanged,
    so no shuffle is added at scale; a table stored as a few large row groups (one split each)
    is spread on its row keys, which keeps a hot tile or file spread over many tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def census_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, CENSUS_BLOCKS), ["geoid", "source_file"])


def public_schools(spark: SparkSession, folder: str) -> DataFrame:
    return spread(table_or_empty(spark, folder, PUBLIC_SCHOOLS), ["NCESSCH"])


def private_schools(spark: SparkSession, folder: str) -> DataFrame:
    return spread(table_or_empty(spark, folder, PRIVATE_SCHOOLS), ["PPIN"])


def facilities(spark: SparkSession, folder: str) -> DataFrame:
    return table_or_empty(spark, folder, FACILITIES)


def footprints(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, FOOTPRINTS), ["source_tile", "feature_index"])


def tile_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TILE_LISTING)


def ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEDGER_LINES)


def tile_features(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, TILE_FEATURES), ["feature_id"])


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` as a stream of its files, with the batch schema.

    A folder of part files streams file by file as files are added to it. A single Parquet
    file is picked out of its folder by a file-name filter, since a file stream watches a
    folder.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
