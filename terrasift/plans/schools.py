"""US school points and the census blocks that hold them.

Public schools arrive in EPSG:4269 (treated as equal to 4326) and private schools in
EPSG:4326. Only single Point geometries enter the merged layer; MultiPoint and missing
geometries are dropped. The merged layer and the block test are in EPSG:5070.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.functions import crs
from terrasift.functions import geometry as G
from terrasift.functions.predicates import point_in_polygon
from terrasift.functions.wkb import from_wkb
from terrasift.operators import profiling
from terrasift.operators.dedupe import first_per_geometry
from terrasift.operators.spatial_join import grid_join_of_points
from terrasift.plans import layers
from terrasift.sources import tables

PUBLIC, PRIVATE = "public", "private"
SCHOOL_SRID = {PUBLIC: crs.NAD83, PRIVATE: crs.WGS84}
SCHOOL_ID = {PUBLIC: "NCESSCH", PRIVATE: "PPIN"}


def _decoded(df: DataFrame, source: str) -> DataFrame:
    return df.select(
        "*",
        F.col(SCHOOL_ID[source]).alias("school_id"),
        F.lit(source).alias("source"),
        from_wkb("geometry").alias("_geom"),
    )


def school_points(public: DataFrame, private: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Single-Point schools of both files with (x, y) in EPSG:5070.

    Columns: school_id, source, the ``extra`` attributes, x, y.
    """
    keep = list(extra or [])
    outs = []
    for source, df in ((PRIVATE, private), (PUBLIC, public)):
        d = _decoded(df.select(SCHOOL_ID[source], "geometry", *keep), source)
        d = d.filter(G.geometry_type("_geom") == "Point")
        pt = G.first_point("_geom")
        x, y = crs.transform_xy(pt["x"], pt["y"], SCHOOL_SRID[source], crs.CONUS_ALBERS)
        outs.append(d.select("school_id", "source", *keep, x.alias("x"), y.alias("y")))
    return outs[0].unionByName(outs[1])


def us_school_layer(public: DataFrame, private: DataFrame) -> DataFrame:
    return school_points(public, private, ["NAME", "STATE", "SCHOOLYEAR"])


def school_block_matches(public: DataFrame, private: DataFrame, blocks: DataFrame, extra=None) -> DataFrame:
    """Every (school, US block row) pair with the school inside or on the block, tested in EPSG:5070."""
    points = school_points(public, private, extra).withColumn("_pbox", layers.point_box("x", "y"))
    polys = layers.projected_blocks(blocks, layers.US)
    pairs = grid_join_of_points(points, "_pbox", polys, "_gbox")
    return pairs.filter(point_in_polygon("_geom", "x", "y")).drop("_pbox", "_gbox", "_geom")


def school_block_pairs(public: DataFrame, private: DataFrame, blocks: DataFrame) -> DataFrame:
    return school_block_matches(public, private, blocks).select(
        "school_id", "source", "geoid", F.col("source_file").alias("block_source_file")
    )


def qualifying_us_blocks(public: DataFrame, private: DataFrame, blocks: DataFrame) -> DataFrame:
    """US block rows holding at least one school, repeats included."""
    keys = school_block_matches(public, private, blocks).select("geoid", "source_file").distinct()
    us = blocks.filter(F.col("region") == layers.US)
    return us.join(keys, on=["geoid", "source_file"], how="left_semi")


def first_block_per_geometry(qualifying: DataFrame) -> DataFrame:
    return first_per_geometry(qualifying, order=["source_file", "geoid"]).select(*layers.BLOCK_COLUMNS)


def us_school_blocks(public: DataFrame, private: DataFrame, blocks: DataFrame) -> DataFrame:
    """US block rows holding a school, one per distinct geometry (smallest source_file, geoid)."""
    return first_block_per_geometry(qualifying_us_blocks(public, private, blocks))


def dedupe_block_geometries(blocks: DataFrame) -> DataFrame:
    """Per distinct US block geometry: the kept row's key and how many rows were removed."""
    us = blocks.filter(F.col("region") == layers.US)
    kept = first_per_geometry(us, order=["source_file", "geoid"], count_as="_n")
    return kept.select("geoid", "source_file", (F.col("_n") - 1).alias("n_removed"))


def schools_outside_blocks(public: DataFrame, private: DataFrame, blocks: DataFrame) -> DataFrame:
    pts = school_points(public, private, ["LON", "LAT"])
    matched = school_block_pairs(public, private, blocks).select("school_id", "source").distinct()
    return pts.join(matched, on=["school_id", "source"], how="left_anti").select("school_id", "source", "LON", "LAT")


def schools_per_block(public: DataFrame, private: DataFrame, blocks: DataFrame) -> DataFrame:
    pairs = school_block_pairs(public, private, blocks).select("geoid", "block_source_file", "school_id", "source").distinct()
    return pairs.groupBy("geoid", "block_source_file").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.count_if(F.col("source") == PUBLIC).alias("n_public"),
        F.count_if(F.col("source") == PRIVATE).alias("n_private"),
    )


def schools_per_state(public: DataFrame, private: DataFrame, blocks: DataFrame, kept_blocks: DataFrame | None = None) -> DataFrame:
    """Per state code: schools, schools placed in a block, and kept US school blocks.

    ``kept_blocks`` is ``us_school_blocks`` when it is already at hand.
    """
    pts = school_points(public, private, ["STFIP"])
    placed = school_block_pairs(public, private, blocks).select("school_id", "source").distinct().withColumn("_in", F.lit(True))
    per_school = pts.join(placed, on=["school_id", "source"], how="left")
    counts = per_school.groupBy("STFIP").agg(
        F.count(F.lit(1)).alias("n_schools"), F.count_if(F.col("_in").isNotNull()).alias("n_in_block")
    )
    kept_blocks = us_school_blocks(public, private, blocks) if kept_blocks is None else kept_blocks
    kept = kept_blocks.groupBy("state_code").agg(F.count(F.lit(1)).alias("n_blocks"))
    out = counts.join(kept, counts["STFIP"].eqNullSafe(kept["state_code"]), "left")
    return out.select("STFIP", "n_schools", "n_in_block", F.coalesce("n_blocks", F.lit(0)).cast("long").alias("n_blocks"))


def school_geometry_types(public: DataFrame, private: DataFrame) -> DataFrame:
    outs = []
    for source, df in ((PUBLIC, public), (PRIVATE, private)):
        d = df.select(from_wkb("geometry").alias("_geom")).select(G.geometry_type("_geom").alias("geometry_type"))
        outs.append(profiling.geometry_type_profile(d, "geometry_type", "Point").select(F.lit(source).alias("file"), "*"))
    return outs[0].unionByName(outs[1])


def school_points_degrees(public: DataFrame, private: DataFrame) -> DataFrame:
    """Schools whose geometry is not a single Point at exactly (LON, LAT)."""
    outs = []
    for source, df in ((PUBLIC, public), (PRIVATE, private)):
        d = _decoded(df.select(SCHOOL_ID[source], "geometry", "LON", "LAT"), source)
        pt = G.first_point("_geom")
        good = (G.geometry_type("_geom") == "Point") & (pt["x"] == F.col("LON")) & (pt["y"] == F.col("LAT"))
        outs.append(
            d.filter(~F.coalesce(good, F.lit(False))).select(
                "school_id",
                "source",
                G.geometry_type("_geom").alias("geometry_type"),
                F.coalesce(G.n_parts("_geom"), F.lit(0)).cast("int").alias("n_points"),
            )
        )
    return outs[0].unionByName(outs[1])


def _schemas(public: DataFrame, private: DataFrame) -> dict[str, T.StructType]:
    return {PUBLIC: public.schema, PRIVATE: private.schema}


def school_column_presence(spark: SparkSession, public: DataFrame, private: DataFrame) -> DataFrame:
    return profiling.column_presence(spark, _schemas(public, private))


def school_type_drift(spark: SparkSession, public: DataFrame, private: DataFrame) -> DataFrame:
    return profiling.type_drift(spark, _schemas(public, private))


def missing_column_ranking(spark: SparkSession, public: DataFrame, private: DataFrame) -> DataFrame:
    return profiling.rank_missing_columns(profiling.column_presence(spark, _schemas(public, private)))


def school_layer_summary(spark: SparkSession, public: DataFrame, private: DataFrame) -> DataFrame:
    """Rows, attribute columns and SRID per school file, and for the merged EPSG:5070 layer."""
    attrs = {s: [c for c in df.columns if c != "geometry"] for s, df in ((PUBLIC, public), (PRIVATE, private))}
    per_file = (
        public.select(F.lit(PUBLIC).alias("file"))
        .unionByName(private.select(F.lit(PRIVATE).alias("file")))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    meta = spark.createDataFrame(
        [(PUBLIC, len(attrs[PUBLIC]), SCHOOL_SRID[PUBLIC]), (PRIVATE, len(attrs[PRIVATE]), SCHOOL_SRID[PRIVATE])],
        "file string, n_columns int, srid int",
    )
    files = per_file.join(F.broadcast(meta), "file")
    total_cols = len(set(attrs[PUBLIC]) | set(attrs[PRIVATE]))
    total = us_school_layer(public, private).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("total").alias("file"), "n_rows", F.lit(total_cols).alias("n_columns"), F.lit(crs.CONUS_ALBERS).alias("srid")
    )
    return files.select("file", "n_rows", "n_columns", "srid").unionByName(total)


# Jobs over a folder of input tables.


def _inputs(spark: SparkSession, folder: str):
    return tables.public_schools(spark, folder), tables.private_schools(spark, folder)


def us_school_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    """The merged school points; also writes the layer ``schools`` (26 attributes, EPSG:5070)
    and logs the columns one file lacks and the columns with more than one type."""
    import logging

    from terrasift import session
    from terrasift.plans.school_layers import merged_schools
    from terrasift.sources.layer_files import write_layer

    public, private = _inputs(spark, folder)
    log = logging.getLogger(__name__)
    presence = school_column_presence(spark, public, private).filter("missing > 0").collect()
    drift = school_type_drift(spark, public, private).collect()
    log.info("columns missing from a file: %s", {r["column"]: r["missing_from"] for r in presence})
    log.info("columns with more than one type: %s", {r["column"]: r["types"] for r in drift})
    write_layer(merged_schools(public, private), session.run_folder(spark, "us"), "schools", crs.CONUS_ALBERS)
    return us_school_layer(public, private)


def school_block_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return school_block_pairs(*_inputs(spark, folder), tables.census_blocks(spark, folder))


class NoReadableBlockFile(RuntimeError):
    pass


def readable_block_files(blocks: DataFrame) -> DataFrame:
    """Block rows of the files whose every geometry decodes; other files are logged and skipped.

    One aggregation per block file (map-side combined); the list of bad files is bounded by
    the number of block files. Stops when no file is readable.
    """
    import logging

    from terrasift.functions.wkb import wkb_decodes

    checked = blocks.select("source_file", (F.col("geometry").isNull() | ~wkb_decodes("geometry")).alias("_bad"))
    per_file = checked.groupBy("source_file").agg(F.count_if("_bad").alias("n_bad")).collect()
    bad = sorted(r["source_file"] for r in per_file if r["n_bad"] > 0)
    if per_file and len(bad) == len(per_file):
        raise NoReadableBlockFile(f"none of the {len(per_file)} block files could be read")
    if bad:
        logging.getLogger(__name__).warning("skipped unreadable block files: %s", bad)
        return blocks.filter(~F.col("source_file").isin(bad))
    return blocks


def us_school_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    """US school blocks; also writes the layer ``census_blocks`` projected to EPSG:5070.

    Logs how many rows were removed as duplicate geometries; stops when no block matches.
    """
    import logging

    from terrasift import session
    from terrasift.functions.wkb import to_wkb
    from terrasift.operators.cleaning import require_rows
    from terrasift.sources.layer_files import write_layer

    public, private = _inputs(spark, folder)
    blocks = readable_block_files(tables.census_blocks(spark, folder).filter(F.col("region") == layers.US))
    run = session.run_folder(spark, "us")
    qualifying = session.materialize(qualifying_us_blocks(public, private, blocks), f"{run}/qualifying_blocks")
    out = session.materialize(first_block_per_geometry(qualifying), f"{run}/school_blocks")
    require_rows(out, "no US block holds a school")
    logging.getLogger(__name__).info("duplicate block geometries removed: %d", qualifying.count() - out.count())
    projected = out.withColumn("geometry", to_wkb(crs.to_crs(from_wkb("geometry"), crs.NAD83, crs.CONUS_ALBERS))).withColumn(
        "srid", F.lit(crs.CONUS_ALBERS)
    )
    write_layer(projected, run, "census_blocks", crs.CONUS_ALBERS)
    return out


def dedupe_block_geometries_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_block_geometries(tables.census_blocks(spark, folder))


def schools_outside_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    return schools_outside_blocks(*_inputs(spark, folder), tables.census_blocks(spark, folder))


def schools_per_block_job(spark: SparkSession, folder: str) -> DataFrame:
    return schools_per_block(*_inputs(spark, folder), tables.census_blocks(spark, folder))


def schools_per_state_job(spark: SparkSession, folder: str) -> DataFrame:
    from terrasift.plans import school_blocks as sb

    kept = sb.prepared_job_layer(spark, folder).layer.filter(F.col("region") == layers.US)
    return schools_per_state(*_inputs(spark, folder), tables.census_blocks(spark, folder), kept)


def school_geometry_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return school_geometry_types(*_inputs(spark, folder))


def school_points_degrees_job(spark: SparkSession, folder: str) -> DataFrame:
    return school_points_degrees(*_inputs(spark, folder))


def school_column_presence_job(spark: SparkSession, folder: str) -> DataFrame:
    return school_column_presence(spark, *_inputs(spark, folder))


def school_type_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return school_type_drift(spark, *_inputs(spark, folder))


def missing_column_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_column_ranking(spark, *_inputs(spark, folder))


def school_layer_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return school_layer_summary(spark, *_inputs(spark, folder))


# DuckDB SQL over the two school tables stating the schema reports, used to check them.
_SCHOOL_COLUMNS_SQL = """
WITH c AS (
  SELECT 'public' AS file, column_name AS col FROM (DESCRIBE public_schools)
  UNION ALL SELECT 'private' AS file, column_name AS col FROM (DESCRIBE private_schools)
), presence AS (
  SELECT col AS "column", count(*)::INTEGER AS present, (2 - count(*))::INTEGER AS missing,
    list_sort(list_filter(['private', 'public'], lambda x: NOT list_contains(list(file), x))) AS missing_from
  FROM c GROUP BY col
)
"""
SCHOOL_COLUMN_PRESENCE_SQL = _SCHOOL_COLUMNS_SQL + 'SELECT "column", present, missing, missing_from FROM presence'
MISSING_COLUMN_RANKING_SQL = _SCHOOL_COLUMNS_SQL + """
SELECT "column", missing, (row_number() OVER (ORDER BY missing DESC, "column"))::INTEGER AS rank
FROM presence WHERE missing > 0
"""
DEDUPE_BLOCK_GEOMETRIES_SQL = """
SELECT arg_min(geoid, (source_file, geoid)) AS geoid, min(source_file) AS source_file, (count(*) - 1)::BIGINT AS n_removed
FROM census_blocks WHERE region = 'US' GROUP BY geometry
"""
