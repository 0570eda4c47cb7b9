"""Decoded, projected layers shared by the jobs: block polygons and school points.

Each helper decodes WKB once, projects to the working system of its country and attaches
the bounding box the grid join needs. Working systems: EPSG:5070 for the US, EPSG:3347 for
Canada; US blocks and public schools arrive in EPSG:4269, private schools and Canadian
facilities in EPSG:4326, Canadian blocks in EPSG:3347.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.functions import crs
from terrasift.functions import geometry as G
from terrasift.functions.wkb import from_wkb

US = "US"
CA = "CA"
REGION_SRID = {US: crs.CONUS_ALBERS, CA: crs.CANADA_LAMBERT}
REGION_SOURCE_SRID = {US: crs.NAD83, CA: crs.CANADA_LAMBERT}

BLOCK_COLUMNS = [
    "geoid",
    "region",
    "source_file",
    "state_code",
    "county_code",
    "land_area",
    "water_area",
    "srid",
    "geometry",
]


def projected_blocks(blocks: DataFrame, region: str, geom_col: str = "_geom", box_col: str = "_gbox") -> DataFrame:
    """Blocks of one region with their shape decoded and projected to the region's working system."""
    source = REGION_SOURCE_SRID[region]
    target = REGION_SRID[region]
    return (
        blocks.filter(F.col("region") == region)
        .withColumn(geom_col, crs.to_crs(from_wkb("geometry"), source, target))
        .withColumn(box_col, G.bounds(geom_col))
    )


def point_box(x: str, y: str):
    return F.struct(
        F.col(x).alias("xmin"), F.col(y).alias("ymin"), F.col(x).alias("xmax"), F.col(y).alias("ymax")
    )


def geometry_column_report(named: dict[str, DataFrame]) -> DataFrame:
    """Per input table: the detected geometry column, its position, and rows with and without a value."""
    from terrasift.operators.cleaning import detect_geometry_column

    outs = []
    for table, df in named.items():
        col = detect_geometry_column(df)
        outs.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.col(col)).alias("n_with_geometry")).select(
                F.lit(table).alias("table"),
                F.lit(col).alias("geometry_column"),
                F.lit(df.columns.index(col) + 1).alias("position"),
                "n_rows",
                "n_with_geometry",
            )
        )
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def geometry_column_detection_job(spark, folder: str) -> DataFrame:
    from terrasift.sources import tables

    return geometry_column_report(
        {t: tables.read_table(spark, folder, t) for t in (tables.FOOTPRINTS, tables.CENSUS_BLOCKS, tables.PUBLIC_SCHOOLS, tables.PRIVATE_SCHOOLS)}
    )
