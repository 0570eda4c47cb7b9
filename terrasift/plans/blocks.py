"""Census block geometry reports: projected and geographic boxes, shape profile.

US blocks are stored in EPSG:4269 (taken as degrees unchanged) and Canadian blocks in
EPSG:3347. Every row of the input is reported, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions import crs
from terrasift.functions import geometry as G
from terrasift.functions.wkb import from_wkb
from terrasift.plans import layers
from terrasift.sources import tables


def blocks_to_albers(blocks: DataFrame) -> DataFrame:
    """US blocks projected to EPSG:5070: vertex count and projected box per row."""
    us = layers.projected_blocks(blocks, layers.US)
    return us.select(
        "geoid",
        "source_file",
        G.n_vertices("_geom").alias("n_vertices"),
        F.col("_gbox.xmin").alias("xmin"),
        F.col("_gbox.ymin").alias("ymin"),
        F.col("_gbox.xmax").alias("xmax"),
        F.col("_gbox.ymax").alias("ymax"),
    )


def degree_geometry(blocks: DataFrame, geom_col: str = "_deg") -> DataFrame:
    """Adds each block's shape in EPSG:4326 degrees, whatever its region's stored system."""
    decoded = blocks.withColumn("_raw", from_wkb("geometry"))
    deg = F.when(F.col("region") == layers.CA, crs.to_crs("_raw", crs.CANADA_LAMBERT, crs.WGS84)).otherwise(F.col("_raw"))
    return decoded.withColumn(geom_col, deg).drop("_raw")


def degree_box_columns(box: str):
    return [
        F.col(f"{box}.xmin").alias("min_lon"),
        F.col(f"{box}.ymin").alias("min_lat"),
        F.col(f"{box}.xmax").alias("max_lon"),
        F.col(f"{box}.ymax").alias("max_lat"),
    ]


def block_bounds_degrees(blocks: DataFrame) -> DataFrame:
    d = degree_geometry(blocks).withColumn("_box", G.bounds("_deg"))
    return d.select("geoid", "region", "source_file", *degree_box_columns("_box"))


def block_shape_profile(blocks: DataFrame) -> DataFrame:
    d = blocks.withColumn("_g", from_wkb("geometry"))
    return d.select(
        "geoid",
        "source_file",
        G.geometry_type("_g").alias("geometry_type"),
        G.n_parts("_g").alias("n_parts"),
        G.n_holes("_g").alias("n_holes"),
        G.n_vertices("_g").alias("n_vertices"),
        G.rings_closed("_g").alias("closed"),
    )


def blocks_to_albers_job(spark: SparkSession, folder: str) -> DataFrame:
    return blocks_to_albers(tables.census_blocks(spark, folder))


def block_bounds_degrees_job(spark: SparkSession, folder: str) -> DataFrame:
    return block_bounds_degrees(tables.census_blocks(spark, folder))


def block_shape_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return block_shape_profile(tables.census_blocks(spark, folder))
