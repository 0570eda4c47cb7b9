"""School blocks of both countries as one table of regions, for tile planning and matching.

Canadian school blocks keep EPSG:3347; US school blocks are stored projected to EPSG:5070.
Each row also carries its bounding box in EPSG:4326 degrees. The matching jobs need the
shapes in the working systems, so the full layer keeps the decoded, projected geometry and
its box, and is written once to the shared work folder when one is configured: the
building join then reads a measured, lineage-free table instead of recomputing two joins.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift import session
from terrasift.functions import crs
from terrasift.functions import geometry as G
from terrasift.functions.wkb import from_wkb
from terrasift.operators.nearby import marked_cells, near_regions
from terrasift.operators.spatial_join import LEVELS, fit_level
from terrasift.plans import facilities as fac
from terrasift.plans import layers
from terrasift.plans import schools
from terrasift.plans.blocks import degree_box_columns
from terrasift.sources import tables

log = logging.getLogger(__name__)


class NoRegionLayer(RuntimeError):
    pass


def _with_shapes(df: DataFrame, region: str) -> DataFrame:
    raw = from_wkb("geometry")
    d = df.withColumn("_raw", raw)
    if region == layers.US:
        d = d.withColumn("_geom", crs.to_crs("_raw", crs.NAD83, crs.CONUS_ALBERS)).withColumn("_deg", F.col("_raw"))
    else:
        d = d.withColumn("_geom", F.col("_raw")).withColumn("_deg", crs.to_crs("_raw", crs.CANADA_LAMBERT, crs.WGS84))
    return (
        d.withColumn("_gbox", G.bounds("_geom"))
        .withColumn("_dbox", G.bounds("_deg"))
        .withColumn("srid", F.lit(layers.REGION_SRID[region]).cast("int"))
        .drop("_raw", "_deg")
    )


def school_block_layer(facilities: DataFrame, public: DataFrame, private: DataFrame, blocks: DataFrame) -> DataFrame:
    """Both countries' school blocks with working-system shapes and degree boxes.

    Columns: the block columns (srid now the working system), ``_geom``/``_gbox`` in the
    working system, ``min_lon``, ``min_lat``, ``max_lon``, ``max_lat`` and ``level``, the grid
    level the spatial join indexes the block at.
    """
    ca = _with_shapes(fac.canada_school_blocks(facilities, blocks), layers.CA)
    readable = schools.readable_block_files(blocks.filter(F.col("region") == layers.US))
    us = _with_shapes(schools.us_school_blocks(public, private, readable), layers.US)
    both = ca.unionByName(us)
    return both.select("*", *degree_box_columns("_dbox"), fit_level("_gbox").alias("level")).drop("_dbox")


def school_blocks_both_countries(facilities, public, private, blocks) -> DataFrame:
    layer = school_block_layer(facilities, public, private, blocks)
    return layer.select("region", "geoid", "source_file", "srid", "min_lon", "min_lat", "max_lon", "max_lat")


@dataclass
class SchoolBlocks:
    """The school-block layer and what the planner should know about it."""

    layer: DataFrame
    levels: list[int] | None  # grid levels in use, when measured
    rows: dict[str, int] | None  # rows per region, when measured
    tiles: dict[str, list[int]] | None = None  # per region, tile keys its blocks touch, when measured
    levels_by_region: dict[str, list[int]] | None = None  # grid levels each region's blocks use
    bytes: int | None = None  # size of the written layer
    near: Callable | None = None  # of a WKB and an EPSG column: the regions whose blocks the shape may touch


def prepared_school_blocks(spark: SparkSession, facilities, public, private, blocks, label: str = "school-blocks") -> SchoolBlocks:
    """The layer, written once to the shared work folder and profiled.

    The layer depends on the four input tables and on this code: one written for the same input
    files by the same version is read back. A new one is written under a name of its own and then
    published by a rename, so two jobs that start together never write into one folder. The
    profile is one small aggregation over the written table.
    """
    signature = session.input_signature(facilities, public, private, blocks)
    path = f"{session.work_folder(spark)}/{label}-v{LAYER_VERSION}-{signature}"
    if not session.stage_exists(spark, path):
        draft = session.run_folder(spark, f"{label}-draft")
        school_block_layer(facilities, public, private, blocks).write.parquet(draft)
        path = session.publish(spark, draft, path)
    layer = spark.read.parquet(path)
    key = (spark.sparkContext.applicationId, path)
    if key not in _PROFILED:
        _PROFILED[key] = _profile(spark, layer, path)
    return replace(_PROFILED[key], layer=layer)


# To be raised with every change to what the stored layer holds.
LAYER_VERSION = 2
# Profiles of written layers already measured for a Spark application, by layer path.
_PROFILED: dict = {}


def _profile(spark: SparkSession, layer: DataFrame, path: str) -> SchoolBlocks:
    """Rows, systems and grid levels per region, tiles touched and bytes of a written layer."""
    stats = layer.groupBy("region", "srid").agg(F.count(F.lit(1)).alias("n"), F.collect_set("level").alias("levels")).collect()
    if not stats:
        raise NoRegionLayer("no school-block layer has rows in either country")
    for r in stats:
        log.info("school blocks %s: %d rows, EPSG:%d", r["region"], r["n"], r["srid"])
    levels = sorted({int(v) for r in stats for v in r["levels"]})
    assert len(levels) <= LEVELS
    by_region: dict[str, set[int]] = {}
    for r in stats:
        by_region.setdefault(r["region"], set()).update(int(v) for v in r["levels"])
    levels_by_region = {k: sorted(v) for k, v in by_region.items()}
    srids = {r["region"]: r["srid"] for r in stats}
    return SchoolBlocks(
        layer,
        levels,
        {r["region"]: r["n"] for r in stats},
        region_tiles(layer),
        levels_by_region,
        session.stage_bytes(spark, path),
        near_regions(spark, marked_cells(layer, "_gbox", levels_by_region), levels_by_region, srids),
    )


def region_tiles(layer: DataFrame) -> dict[str, list[int]]:
    """Per region, the keys of the 5-degree tiles its blocks' degree boxes touch, with each
    tile's eight neighbours as a margin for edges that curve between vertices.

    One distinct aggregation over the layer; the result is bounded by the tile grid (at most
    2,592 tiles per region), so it is small enough to hold on the driver.
    """
    from terrasift.functions import tiles as T

    finite = F.col("min_lon").isNotNull() & F.col("min_lat").isNotNull() & F.col("max_lon").isNotNull() & F.col("max_lat").isNotNull()
    cover = T.exact_cover("min_lon", "min_lat", "max_lon", "max_lat")
    keys = (
        layer.filter(finite)
        .select("region", F.explode(cover).alias("t"))
        .select("region", T.tile_key("t.south", "t.west").alias("k"))
        .distinct()
        .collect()
    )
    out: dict[str, set[int]] = {}
    for r in keys:
        south, west = divmod(r["k"], 1000)
        west -= 500
        for ds in (-5, 0, 5):
            for dw in (-5, 0, 5):
                w = (west + dw + 180) % 360 - 180
                out.setdefault(r["region"], set()).add((south + ds) * 1000 + (w + 500))
    return {k: sorted(v) for k, v in out.items()}


def school_block_area_summary(blocks: DataFrame, school_layer: DataFrame) -> DataFrame:
    """Per region: all block rows and school-block rows, with their summed land area.

    ``school_layer`` is the school-block layer of both countries (its US rows carry the land
    area of the row kept for each geometry).
    """
    allb = blocks.groupBy("region").agg(
        F.count(F.lit(1)).alias("all_blocks"), F.sum("land_area").cast("long").alias("all_land")
    )
    sb = school_layer.groupBy("region").agg(
        F.count(F.lit(1)).alias("school_blocks"), F.sum("land_area").cast("long").alias("school_land")
    )
    out = allb.join(sb, "region", "left")
    return out.select(
        "region",
        "all_blocks",
        F.coalesce("school_blocks", F.lit(0)).cast("long").alias("school_blocks"),
        "all_land",
        "school_land",
    )


def _inputs(spark: SparkSession, folder: str):
    return (
        tables.facilities(spark, folder),
        tables.public_schools(spark, folder),
        tables.private_schools(spark, folder),
        tables.census_blocks(spark, folder),
    )


def both_countries(layer: DataFrame) -> DataFrame:
    return layer.select("region", "geoid", "source_file", "srid", "min_lon", "min_lat", "max_lon", "max_lat")


def prepared_job_layer(spark: SparkSession, folder: str) -> SchoolBlocks:
    return prepared_school_blocks(spark, *_inputs(spark, folder))


def school_blocks_both_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepared_job_layer(spark, folder)
    if prepared.rows is None:
        counts = prepared.layer.groupBy("region", "srid").count().collect()
        if not counts:
            raise NoRegionLayer("no school-block layer has rows in either country")
        for r in counts:
            log.info("school blocks %s: %d rows, EPSG:%d", r["region"], r["count"], r["srid"])
    return both_countries(prepared.layer)


def school_block_area_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return school_block_area_summary(tables.census_blocks(spark, folder), prepared_job_layer(spark, folder).layer)


def school_blocks_by_county(school_layer: DataFrame) -> DataFrame:
    """Per US state and county code: kept school blocks and their land and water area."""
    us = school_layer.filter(F.col("region") == layers.US)
    return us.groupBy("state_code", "county_code").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.sum("land_area").cast("long").alias("land_area"),
        F.sum("water_area").cast("long").alias("water_area"),
    )


def school_blocks_by_county_job(spark: SparkSession, folder: str) -> DataFrame:
    return school_blocks_by_county(prepared_job_layer(spark, folder).layer)
