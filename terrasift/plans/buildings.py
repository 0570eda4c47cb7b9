"""Building footprints that touch a school block of either country.

A footprint row comes from a tile file (``source_tile``) in the file's coordinate system
(``srid``). A file is usable when its system is known and supported and every non-null
geometry in it decodes; otherwise the file is an error and yields no rows. Each usable
footprint is projected to each country's working system (EPSG:5070 for the US, EPSG:3347
for Canada) and matched to every school block it touches: the shapes share at least one
point, boundaries count, a hole does not, and any part of a MultiPolygon counts. Nothing is
clipped, and there is no ``distinct``: a footprint touching k blocks gives k pairs, and a
footprint row repeated in its file gives repeated pairs.

Plan shape, per job:

1. The per-file status is one hash aggregation over the footprints (map-side combined, one
   row per file afterwards, so a tile holding a third of all rows is still split over tasks).
2. The school-block layer is a materialised table with its grid levels measured.
3. Footprints far from every school block are left out by their bytes alone (``operators.nearby``).
   Each of the others is decoded once and exploded to one row per country with its shape in
   that country's system, then grid-joined on (region, level, cell) to the blocks; the
   exact test runs only on candidate pairs whose boxes overlap. When the blocks are too large to
   broadcast, only keys and boxes are shuffled by cell; shapes are attached to the candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift import session
from terrasift.functions import crs
from terrasift.functions import geometry as G
from terrasift.functions.predicates import polygons_intersect
from terrasift.functions.wkb import from_wkb, to_wkb, wkb_decodes
from terrasift.operators.ledger import not_in_ledger
from terrasift.operators.spatial_join import grid_join, late_shape_join
from terrasift.plans import layers
from terrasift.plans import school_blocks as sb
from terrasift.sources import tables

FOOTPRINT_ATTRIBUTES = ["building_id", "source_tile", "feature_index", "height", "ingested_at"]
OUTPUT_COLUMNS = ["building_id", "source_tile", "feature_index", "height", "ingested_at", "geometry"]
MATCHED, EMPTY, ERROR = "matched", "empty", "error"
UNKNOWN_CRS, BAD_GEOMETRY = "unknown_crs", "bad_geometry"
# The school-block layer is broadcast to the footprint join only when its written files are
# at most this large (decoded in memory it takes a few times more); otherwise both sides
# are shuffled on the grid cell.
BROADCAST_BYTES = 64 << 20


def file_srid() -> Column:
    """A file's system: the first non-null ``srid`` in ``feature_index`` order (an aggregate)."""
    return F.min_by(F.col("srid"), F.when(F.col("srid").isNotNull(), F.col("feature_index")))


def tile_status(footprints: DataFrame) -> DataFrame:
    """Per file: srid, row count, undecodable geometries and the error, null when usable."""
    checked = footprints.select(
        "source_tile",
        "srid",
        "feature_index",
        (F.col("geometry").isNotNull() & ~wkb_decodes("geometry")).alias("_bad"),
    )
    per_file = checked.groupBy("source_tile").agg(
        file_srid().alias("srid"), F.count(F.lit(1)).alias("n_input"), F.count_if("_bad").alias("n_bad")
    )
    supported = F.col("srid").isin(*crs.SUPPORTED_SRIDS)
    error = F.when(F.col("srid").isNull() | ~supported, F.lit(UNKNOWN_CRS)).when(F.col("n_bad") > 0, F.lit(BAD_GEOMETRY))
    return per_file.withColumn("error", error)


def usable_footprints(footprints: DataFrame, status: DataFrame | None = None, near: Callable | None = None) -> DataFrame:
    """Rows of usable files with non-null geometry: attributes, WKB, ``_fsrid`` and ``_raw``.

    With ``near``, as in ``SchoolBlocks``, only those that may touch a school block, and the regions of these, ``_near``.

    ``status`` is ``tile_status`` of the same rows when it is already known. It is written
    first: one row per file, of measured size, is broadcast from the start, so the footprints
    aren't shuffled on their file.
    """
    if status is None:
        spark = footprints.sparkSession
        status = session.materialize(tile_status(footprints), session.run_folder(spark, "tile-status"))
    ok = status.filter(F.col("error").isNull()).select("source_tile", F.col("srid").alias("_fsrid"))
    rows = footprints.filter(F.col("geometry").isNotNull()).join(ok, "source_tile")
    extra = []
    if near is not None:
        rows, extra = rows.withColumn("_near", near("geometry", "_fsrid")).filter(F.size("_near") > 0), ["_near"]
    return rows.select(*FOOTPRINT_ATTRIBUTES, "geometry", "_fsrid", *extra, from_wkb("geometry").alias("_raw")).filter(
        F.col("_raw").isNotNull()
    )


def _per_region(fp: DataFrame, regions: list[str], tiles: dict[str, list[int]] | None = None) -> DataFrame:
    """One row per (footprint, region): the footprint in the region's system and its box.

    With ``tiles`` (per region, the tile keys its school blocks touch, with a margin), a
    footprint is kept for a region only when one of the 5-degree tiles its degree box
    touches is among them, so most footprints go to one country's join instead of both.
    Footprints that come with their regions, ``_near``, are kept for these.
    """
    from terrasift.functions import tiles as T

    def option(r: str) -> Column:
        return F.struct(F.lit(r).alias("region"), region_shape(r).alias("g"))

    def near(r: str) -> Column:
        return F.exists("_cover", lambda key: key.isin(*tiles[r]))

    if "_near" in fp.columns:
        options = F.array_compact(F.array(*[F.when(F.array_contains("_near", r), option(r)) for r in regions]))
    elif tiles is None:
        options = F.array(*[option(r) for r in regions])
    else:
        regions = [r for r in regions if tiles.get(r)]
        cover = F.transform(
            T.exact_cover(F.col("_dbox.xmin"), F.col("_dbox.ymin"), F.col("_dbox.xmax"), F.col("_dbox.ymax")),
            # Block tiles lie in [-180, 180); a footprint's box may reach past it.
            lambda t: T.tile_key(t["south"], F.pmod(t["west"] + 180, F.lit(360)) - 180),
        )
        fp = fp.withColumn("_dbox", G.bounds(crs.ensure_crs("_raw", "_fsrid", crs.WGS84))).withColumn("_cover", cover)
        # The projection is evaluated only for a kept region.
        options = F.array_compact(F.array(*[F.when(near(r), option(r)) for r in regions]))
    exploded = fp.select("*", F.explode(options).alias("_r"))
    out = exploded.select("*", F.col("_r.region").alias("region"), F.col("_r.g").alias("_fgeom")).drop("_r", "_dbox", "_cover", "_near")
    return out.withColumn("_fbox", G.bounds("_fgeom"))


def region_shape(region: str) -> Column:
    """The footprint in a region's working system."""
    return crs.ensure_crs("_raw", "_fsrid", layers.REGION_SRID[region])


def footprint_matches(footprints: DataFrame, blocks: sb.SchoolBlocks, status: DataFrame | None = None) -> DataFrame:
    """Every (usable footprint row, touching school-block row) pair.

    Columns: the footprint attributes, its original ``geometry`` bytes, ``_fsrid`` and the
    decoded ``_raw`` shape, then ``region``, ``geoid`` and ``block_source_file``.
    """
    layer = blocks.layer.select(
        "region", "geoid", F.col("source_file").alias("block_source_file"), "_geom", "_gbox"
    )
    regions = sorted(blocks.rows) if blocks.rows else [layers.US, layers.CA]
    probe = _per_region(usable_footprints(footprints, status, blocks.near), regions, blocks.tiles)
    probe = probe.withColumn("_fboxes", G.part_bounds("_fgeom")).drop("_fbox")
    options = {"keys": ["region"], "levels": blocks.levels, "levels_by_key": blocks.levels_by_region, "parts": True}
    if blocks.bytes is not None and blocks.bytes <= BROADCAST_BYTES:
        pairs = grid_join(probe, "_fboxes", layer, "_gbox", broadcast_indexed=True, **options)
    else:
        # Footprints are shuffled as WKB, and decoded again where they have met a block.
        layer = layer.withColumn("_bkey", F.xxhash64("geoid", "block_source_file", "_geom"))
        pairs = late_shape_join(probe.drop("_raw", "_fgeom"), "_fboxes", layer, "_gbox", "_bkey", **options).drop("_bkey")
        shape = F.coalesce(*[F.when(F.col("region") == r, region_shape(r)) for r in regions])
        pairs = pairs.withColumn("_raw", from_wkb("geometry")).withColumn("_fgeom", shape)
    return pairs.filter(polygons_intersect("_fgeom", "_geom")).drop("_fgeom", "_fboxes", "_geom", "_gbox")


def degrees_wkb() -> Column:
    """The footprint as WKB in EPSG:4326; files already in degrees keep their bytes."""
    in_degrees = F.col("_fsrid").isin(*crs.DEGREE_SRIDS)
    return F.when(in_degrees, F.col("geometry")).otherwise(to_wkb(crs.ensure_crs("_raw", "_fsrid", crs.WGS84)))


def footprint_block_pairs(footprints: DataFrame, blocks: sb.SchoolBlocks) -> DataFrame:
    return footprint_matches(footprints, blocks).select(
        "building_id", "source_tile", "feature_index", "region", "geoid"
    )


def buildings_near_schools(
    footprints: DataFrame, blocks: sb.SchoolBlocks, ledger_lines: DataFrame | None = None, status: DataFrame | None = None
) -> DataFrame:
    """Whole footprints in EPSG:4326, once per school block they touch, from unlisted files."""
    fp = footprints if ledger_lines is None else not_in_ledger(footprints, "source_tile", ledger_lines)
    m = footprint_matches(fp, blocks, status)
    return m.select(*FOOTPRINT_ATTRIBUTES, degrees_wkb().alias("geometry"))


def tile_outcomes(footprints: DataFrame, blocks: sb.SchoolBlocks) -> DataFrame:
    """Per file: ``matched``, ``empty`` or ``error``, the rows it contributes and the error."""
    spark = footprints.sparkSession
    status = session.materialize(tile_status(footprints), session.run_folder(spark, "tile-status"))
    contributed = footprint_matches(footprints, blocks, status).groupBy("source_tile").agg(F.count(F.lit(1)).alias("_n"))
    joined = status.join(contributed, "source_tile", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    st = F.when(F.col("error").isNotNull(), F.lit(ERROR)).when(n > 0, F.lit(MATCHED)).otherwise(F.lit(EMPTY))
    return joined.select(
        F.col("source_tile").alias("name"),
        st.alias("status"),
        F.when(F.col("error").isNull(), n).otherwise(F.lit(0).cast("long")).alias("n_rows"),
        "error",
    )


def progress_counts(outcomes: DataFrame) -> DataFrame:
    s = F.col("status")
    return outcomes.agg(
        F.count_if(s.isin(MATCHED, EMPTY)).alias("processed"),
        F.count_if(s == MATCHED).alias("matched"),
        F.count_if(s == EMPTY).alias("empty"),
        F.count_if(s == ERROR).alias("errors"),
        F.count(F.lit(1)).alias("total"),
    )


def file_regions(footprints: DataFrame) -> DataFrame:
    """Every distinct file with each country: the groups of the per-file match reports."""
    files = footprints.select("source_tile").distinct()
    return files.select("source_tile", F.explode(F.array(F.lit(layers.US), F.lit(layers.CA))).alias("region"))


def match_counts(footprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per (file, country): pairs, distinct blocks and distinct buildings; zeros kept."""
    grid = file_regions(footprints)
    counts = pairs.groupBy("source_tile", "region").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("geoid").alias("blocks"),
        F.count_distinct("building_id").alias("buildings"),
    )
    out = grid.join(counts, ["source_tile", "region"], "left")
    return out.select(
        "source_tile",
        "region",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("pairs", "blocks", "buildings")],
    )


def approx_match_counts(footprints: DataFrame, pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (file, country), an estimate of the distinct buildings, from HyperLogLog++ sketches."""
    grid = file_regions(footprints)
    est = pairs.groupBy("source_tile", "region").agg(F.approx_count_distinct("building_id", rsd).alias("_n"))
    out = grid.join(est, ["source_tile", "region"], "left")
    return out.select("source_tile", "region", F.coalesce("_n", F.lit(0)).cast("long").alias("approx_buildings"))


def distinct_buildings(pairs: DataFrame) -> DataFrame:
    """One row per building in the pairs: blocks touched, sorted regions, tiles seen in."""
    return pairs.groupBy("building_id").agg(
        F.count_distinct("region", "geoid").alias("n_blocks"),
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.count_distinct("source_tile").alias("n_tiles"),
    )


def border_buildings(pairs: DataFrame) -> DataFrame:
    per = pairs.groupBy("building_id").agg(
        F.count_distinct(F.when(F.col("region") == layers.US, F.col("geoid"))).alias("us_blocks"),
        F.count_distinct(F.when(F.col("region") == layers.CA, F.col("geoid"))).alias("ca_blocks"),
    )
    return per.filter((F.col("us_blocks") > 0) & (F.col("ca_blocks") > 0))


def _known(h, positive_only: bool) -> Column:
    ok = h.isNotNull() & ~F.isnan(h)
    return ok & (h > 0) if positive_only else ok


def building_heights(pairs: DataFrame, positive_only: bool) -> DataFrame:
    """Distinct (building_id, region) of the pairs with the building's height.

    A building's height is the largest known height over its pair rows (restricted to
    positive values when ``positive_only``), null when there is none. One aggregation per
    building gives both the height and the (at most two) regions it touches.
    """
    h = F.col("height")
    per = pairs.groupBy("building_id").agg(
        F.max(F.when(_known(h, positive_only), h)).alias("height"), F.collect_set("region").alias("_regions")
    )
    return per.select("building_id", F.explode("_regions").alias("region"), "height")


def buildings_per_school_block(pairs: DataFrame) -> DataFrame:
    """Per school block with a pair: distinct buildings, pair rows and mean building height."""
    per_block = pairs.groupBy("region", "geoid").agg(
        F.count_distinct("building_id").alias("n_buildings"), F.count(F.lit(1)).alias("n_pairs")
    )
    h = F.col("height")
    heights = pairs.groupBy("building_id").agg(F.max(F.when(_known(h, False), h)).alias("height"))
    per_building = pairs.select("region", "geoid", "building_id").distinct().join(heights, "building_id", "left")
    mean = per_building.groupBy("region", "geoid").agg(F.avg("height").alias("mean_height"))
    return per_block.join(mean, ["region", "geoid"]).select("region", "geoid", "n_buildings", "n_pairs", "mean_height")


def height_by_region(pairs: DataFrame) -> DataFrame:
    per = building_heights(pairs, positive_only=True)
    return per.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_buildings"),
        F.count("height").alias("n_known"),
        F.avg("height").alias("mean_height"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
    )


def approx_height_quantiles(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region, height quartiles from Spark's mergeable percentile sketch (error 1/accuracy)."""
    per = building_heights(pairs, positive_only=True)
    q = per.groupBy("region").agg(F.percentile_approx("height", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("region", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def buildings_per_school(school_pairs: DataFrame, us_kept: DataFrame, facility_pairs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per school or facility placed in a school block: its blocks and the buildings touching them.

    A school in one block takes that block's distinct building count, an aggregate per block,
    so the schools of a campus are never multiplied by the buildings of their block. Only
    schools in several blocks (on a shared boundary) union their blocks' buildings.
    """
    us = school_pairs.join(us_kept.select("geoid").distinct(), "geoid", "left_semi").select(
        "school_id", "source", F.lit(layers.US).alias("region"), "geoid"
    )
    ca = facility_pairs.select(
        F.col("Index").alias("school_id"), F.lit("facility").alias("source"), F.lit(layers.CA).alias("region"), "geoid"
    )
    # Read three times below, so the spatial joins behind it aren't repeated.
    placed = session.materialize(us.unionByName(ca).distinct(), session.run_folder(pairs.sparkSession, "placed-schools"))
    per_school = placed.groupBy("school_id", "source").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.min(F.struct("region", "geoid")).alias("_only")
    )
    block_buildings = pairs.select("region", "geoid", "building_id").distinct()
    per_block = block_buildings.groupBy("region", "geoid").agg(F.count(F.lit(1)).alias("_nb"))
    single = (
        per_school.filter(F.col("n_blocks") == 1)
        .select("school_id", "source", "n_blocks", F.col("_only.region").alias("region"), F.col("_only.geoid").alias("geoid"))
        .join(per_block, ["region", "geoid"], "left")
        .select("school_id", "source", "n_blocks", F.col("_nb").alias("n_buildings"))
    )
    multi_schools = per_school.filter(F.col("n_blocks") > 1).select("school_id", "source", "n_blocks")
    multi_blocks = placed.join(multi_schools.select("school_id", "source"), ["school_id", "source"], "left_semi")
    touching = multi_blocks.join(block_buildings, ["region", "geoid"]).select("school_id", "source", "building_id").distinct()
    multi = multi_schools.join(
        touching.groupBy("school_id", "source").agg(F.count(F.lit(1)).alias("n_buildings")), ["school_id", "source"], "left"
    )
    out = single.unionByName(multi)
    return out.select("school_id", "source", "n_blocks", F.coalesce("n_buildings", F.lit(0)).cast("long").alias("n_buildings"))


# Footprint-only reports.


def footprints_in_degrees(footprints: DataFrame) -> DataFrame:
    """Decodable rows with srid 4326 or 3857, brought to degrees, with their degree box."""
    rows = footprints.filter(F.col("srid").isin(crs.WGS84, crs.WEB_MERCATOR) & F.col("geometry").isNotNull())
    d = rows.withColumn("_raw", from_wkb("geometry")).filter(F.col("_raw").isNotNull())
    deg = F.when(F.col("srid") == crs.WEB_MERCATOR, crs.to_crs("_raw", crs.WEB_MERCATOR, crs.WGS84)).otherwise(F.col("_raw"))
    return d.withColumn("_box", G.bounds(deg))


def footprints_to_degrees(footprints: DataFrame) -> DataFrame:
    d = footprints_in_degrees(footprints)
    return d.select(
        "building_id",
        "source_tile",
        "feature_index",
        F.col("_box.xmin").alias("min_lon"),
        F.col("_box.ymin").alias("min_lat"),
        F.col("_box.xmax").alias("max_lon"),
        F.col("_box.ymax").alias("max_lat"),
    )


def footprint_sizes(footprints: DataFrame) -> DataFrame:
    rows = footprints.filter(F.col("srid").isin(crs.WGS84, crs.WEB_MERCATOR) & F.col("geometry").isNotNull())
    d = rows.withColumn("_raw", from_wkb("geometry")).filter(F.col("_raw").isNotNull())
    albers = crs.ensure_crs("_raw", "srid", crs.CONUS_ALBERS)
    return d.select(
        "building_id",
        "source_tile",
        "feature_index",
        G.planar_area(albers).alias("area_m2"),
        G.n_vertices("_raw").alias("n_vertices"),
    )


def undecodable_footprints(footprints: DataFrame) -> DataFrame:
    bad = footprints.filter(F.col("geometry").isNotNull()).withColumn("_ok", wkb_decodes("geometry"))
    return bad.filter(~F.col("_ok")).select(
        "building_id", "source_tile", "feature_index", F.length("geometry").cast("int").alias("n_bytes")
    )


def tile_srid_detection(footprints: DataFrame) -> DataFrame:
    per = footprints.groupBy("source_tile").agg(file_srid().alias("srid"))
    return per.select("source_tile", "srid", F.coalesce(F.col("srid").isin(*crs.SUPPORTED_SRIDS), F.lit(False)).alias("supported"))


# Jobs over a folder of input tables.


def _blocks(spark: SparkSession, folder: str) -> sb.SchoolBlocks:
    return sb.prepared_job_layer(spark, folder)


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs with the footprint's height, for the reports built on them.

    They are written once: a report may read them several times, and would match all footprints again each time.
    """
    m = footprint_matches(tables.footprints(spark, folder), _blocks(spark, folder))
    pairs = m.select("building_id", "source_tile", "feature_index", "region", "geoid", "height")
    return session.materialize(pairs, session.run_folder(spark, "footprint-pairs"))


def footprint_block_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return footprint_block_pairs(tables.footprints(spark, folder), _blocks(spark, folder))


def tile_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    return tile_outcomes(tables.footprints(spark, folder), _blocks(spark, folder))


def progress_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return progress_counts(tile_outcomes_job(spark, folder))


def match_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return match_counts(tables.footprints(spark, folder), _pairs(spark, folder))


def approx_distinct_buildings_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_match_counts(tables.footprints(spark, folder), _pairs(spark, folder))


def distinct_buildings_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_buildings(_pairs(spark, folder))


def border_buildings_job(spark: SparkSession, folder: str) -> DataFrame:
    return border_buildings(_pairs(spark, folder))


def buildings_per_school_block_job(spark: SparkSession, folder: str) -> DataFrame:
    return buildings_per_school_block(_pairs(spark, folder))


def height_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return height_by_region(_pairs(spark, folder))


def approx_height_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_height_quantiles(_pairs(spark, folder))


def buildings_per_school_job(spark: SparkSession, folder: str) -> DataFrame:
    from terrasift.plans import facilities as fac
    from terrasift.plans import schools

    public, private = tables.public_schools(spark, folder), tables.private_schools(spark, folder)
    blocks = tables.census_blocks(spark, folder)
    facilities = tables.facilities(spark, folder)
    kept = _blocks(spark, folder).layer.filter(F.col("region") == layers.US)
    return buildings_per_school(
        schools.school_block_pairs(public, private, blocks),
        kept,
        fac.facility_block_pairs(facilities, blocks),
        _pairs(spark, folder),
    )


def footprints_to_degrees_job(spark: SparkSession, folder: str) -> DataFrame:
    return footprints_to_degrees(tables.footprints(spark, folder))


def footprint_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    return footprint_sizes(tables.footprints(spark, folder))


def undecodable_footprints_job(spark: SparkSession, folder: str) -> DataFrame:
    return undecodable_footprints(tables.footprints(spark, folder))


def tile_srid_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    return tile_srid_detection(tables.footprints(spark, folder))


def dedupe_footprints(footprints: DataFrame) -> DataFrame:
    """One row per distinct footprint row, all columns compared (files appended twice)."""
    return footprints.distinct()


def replayed_tiles(footprints: DataFrame) -> DataFrame:
    """Files with a row occurring more than once: all rows, distinct rows and the repeats."""
    from terrasift.operators.dedupe import repeated_rows_per

    return repeated_rows_per(footprints, "source_tile")


def dedupe_footprints_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_footprints(tables.footprints(spark, folder))


def replayed_tiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return replayed_tiles(tables.footprints(spark, folder))


# DuckDB SQL over ``footprints`` stating the footprint-only reports, used to check them.
DEDUPE_FOOTPRINTS_SQL = "SELECT DISTINCT * FROM footprints"
REPLAYED_TILES_SQL = """
WITH c AS (
  SELECT source_tile, count(*) AS copies FROM footprints
  GROUP BY building_id, source_tile, feature_index, height, srid, geometry, ingested_at
)
SELECT source_tile, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct, (sum(copies) - count(*))::BIGINT AS n_repeated
FROM c GROUP BY source_tile HAVING max(copies) > 1
"""
TILE_SRID_DETECTION_SQL = """
SELECT source_tile, arg_min(srid, feature_index) FILTER (WHERE srid IS NOT NULL) AS srid,
  coalesce(arg_min(srid, feature_index) FILTER (WHERE srid IS NOT NULL) IN (4326, 4269, 3857, 5070, 3347), false) AS supported
FROM footprints GROUP BY source_tile
"""


def tile_edge_buildings(footprints: DataFrame) -> DataFrame:
    """Buildings listed in more than one tile file, as footprints crossing a tile edge are.

    One aggregation per building: the number of files, the first and last file name in binary
    order, and all its rows (repeats included).
    """
    per = footprints.groupBy("building_id").agg(
        F.count_distinct("source_tile").alias("n_tiles"),
        F.min("source_tile").alias("first_tile"),
        F.max("source_tile").alias("last_tile"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per.filter(F.col("n_tiles") > 1)


def tile_edge_buildings_job(spark: SparkSession, folder: str) -> DataFrame:
    return tile_edge_buildings(tables.footprints(spark, folder))


# DuckDB SQL over ``footprints`` stating the same report, used to check it.
TILE_EDGE_BUILDINGS_SQL = """
SELECT building_id, count(DISTINCT source_tile) AS n_tiles, min(source_tile) AS first_tile,
  max(source_tile) AS last_tile, count(*) AS n_rows
FROM footprints GROUP BY building_id HAVING count(DISTINCT source_tile) > 1
"""
