"""The school and school-block layers as files: Parquet layers and GeoPackage exports.

Layers and their systems: ``schools`` (US private and public schools merged, all 26
attributes, points in EPSG:5070), ``census_blocks`` for Canada (EPSG:3347, shapes as given)
and for the US (EPSG:5070, shapes projected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift import session
from terrasift.functions import crs
from terrasift.functions import geometry as G
from terrasift.functions.wkb import from_wkb, to_wkb
from terrasift.plans import layers
from terrasift.plans import school_blocks as sb
from terrasift.plans import schools as S
from terrasift.sources import tables
from terrasift.sources.geopackage import write_geopackage

SCHOOLS, CENSUS_BLOCKS = "schools", "census_blocks"


def merged_schools(public: DataFrame, private: DataFrame) -> DataFrame:
    """Single-Point schools of both files with every attribute (absent ones null), WKB in EPSG:5070."""
    outs = []
    for source, df in ((S.PRIVATE, private), (S.PUBLIC, public)):
        d = df.withColumn("_g", from_wkb("geometry")).filter(G.geometry_type("_g") == "Point")
        pt = G.first_point("_g")
        p = crs.transform_point(pt["x"], pt["y"], S.SCHOOL_SRID[source], crs.CONUS_ALBERS)
        d = d.withColumn("_p", p)
        outs.append(d.withColumn("geometry", to_wkb(G.make_point(F.col("_p.x"), F.col("_p.y")))).drop("_g", "_p"))
    return outs[0].unionByName(outs[1], allowMissingColumns=True)


def school_block_shapes(prepared: sb.SchoolBlocks, region: str) -> DataFrame:
    """School blocks of one region with the geometry in the region's working system."""
    rows = prepared.layer.filter(F.col("region") == region)
    geometry = to_wkb("_geom") if region == layers.US else F.col("geometry")
    return rows.select(*[c for c in layers.BLOCK_COLUMNS if c != "geometry"], geometry.alias("geometry"))


def write_school_layers(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Writes the three layers as GeoPackage files below ``out``; one row per file written."""
    public, private = tables.public_schools(spark, folder), tables.private_schools(spark, folder)
    prepared = sb.prepared_job_layer(spark, folder)
    written = [
        write_geopackage(merged_schools(public, private), f"{out}/us", SCHOOLS, crs.CONUS_ALBERS, "Point"),
        write_geopackage(school_block_shapes(prepared, layers.US), f"{out}/us", CENSUS_BLOCKS, crs.CONUS_ALBERS, "MultiPolygon"),
        write_geopackage(school_block_shapes(prepared, layers.CA), f"{out}/canada", CENSUS_BLOCKS, crs.CANADA_LAMBERT, "MultiPolygon"),
    ]
    report = written[0].unionByName(written[1]).unionByName(written[2])
    # Writing the report writes all files, however little of it is then read.
    return session.materialize(report, session.run_folder(spark, "written-layers"))


def write_school_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_school_layers(spark, folder, session.run_folder(spark, "school-layers"))
