"""From GeoJSON tile files on disk to the layer of buildings near schools.

Every file is read by as many tasks as its size asks for. A file that isn't valid JSON, or names no supported
coordinate system, is an error file: it yields no rows and stays where it is. Faulty footprints are set aside with
their faults. What is left is matched to the school blocks and written, with an attribute column for everything
that the files say about a building, to the growing layer ``buildings`` in EPSG:4326. After the rows are committed,
each file's outcome is recorded; files whose outcome isn't an error may then be archived by whoever owns the folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift import session
from terrasift.functions import crs
from terrasift.functions import geometry as G
from terrasift.functions.rings import ring_faults
from terrasift.functions.wkb import from_wkb
from terrasift.plans import buildings as B
from terrasift.plans import school_blocks as sb
from terrasift.plans.deliveries import BAD_JSON, matched_rows, parsed_features
from terrasift.sources.geojson_collections import read_collections
from terrasift.sources.layer_files import append_layer, read_growing_layer, write_label

log = logging.getLogger(__name__)


@dataclass
class TakenIn:
    """What became of a folder of tile files."""

    layer: str  # path of the growing layer
    outcomes: DataFrame  # source_tile, file, status, n_rows, error
    faulty: DataFrame  # source_tile, feature_index, building_id, faults


def name_of(file) -> F.Column:
    return F.element_at(F.split(file, "/"), -1)


def read_tile_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parsed features of all files, and per file its system and error."""
    features, files = read_collections(spark, folder)
    # A feature's place in bytes plus its place in the range: unique in its file, and in file order.
    rows = features.select((F.col("start") + F.col("at")).alias("feature_id"), name_of("file").alias("source_tile"), F.lit(None).cast("int").alias("srid"), "feature")
    parsed = session.materialize(parsed_features(rows), session.run_folder(spark, "tile-features"))
    bad = parsed.where("not valid").select("source_tile").distinct().withColumn("bad", F.lit(True))
    known = F.coalesce(F.col("srid").isin(*crs.SUPPORTED_SRIDS), F.lit(False))
    error = F.when(F.col("error").isNotNull() | F.col("bad"), F.lit(BAD_JSON)).when(~known, F.lit(B.UNKNOWN_CRS))
    status = files.withColumn("source_tile", name_of("file")).join(bad, "source_tile", "left").select("source_tile", "file", "srid", error.alias("error"))
    return parsed, session.materialize(status, session.run_folder(spark, "tile-files"))


def take_in_tile_files(spark: SparkSession, folder: str, blocks: sb.SchoolBlocks, layer: str) -> TakenIn:
    """Adds the buildings near schools in ``folder``'s tile files to the layer at ``layer``, in place of the files' earlier rows."""
    parsed, status = read_tile_files(spark, folder)
    checked = session.materialize(parsed.withColumn("faults", ring_faults(from_wkb("geometry"))), session.run_folder(spark, "checked-features"))
    good = status.where("error is null")
    written = append_layer(matched_rows(checked.where(F.size("faults") == 0).drop("faults"), status, blocks), layer, replaced=good)
    write_label(spark, layer, "buildings", crs.WGS84)

    rows = written.groupBy("source_tile").agg(F.count("*").alias("n"))
    n = F.when(F.col("error").isNull(), F.coalesce("n", F.lit(0))).otherwise(F.lit(0))
    outcome = F.when(F.col("error").isNotNull(), B.ERROR).when(n > 0, B.MATCHED).otherwise(B.EMPTY)
    outcomes = status.join(rows, "source_tile", "left").select("source_tile", "file", outcome.alias("status"), n.alias("n_rows"), "error")
    outcomes = session.materialize(outcomes, session.run_folder(spark, "tile-outcomes"))
    faulty = checked.where(F.size("faults") > 0).join(good, "source_tile", "left_semi").select("source_tile", "feature_index", "building_id", "faults")
    return TakenIn(layer, outcomes, faulty)


def buildings_from_tile_files(spark: SparkSession, folder: str, blocks: sb.SchoolBlocks) -> DataFrame:
    """The layer made from a folder of tile files alone: each building near a school with its block and its box in degrees."""
    taken = take_in_tile_files(spark, folder, blocks, f"{session.run_folder(spark, 'tile-files-layer')}/buildings")
    for row in taken.outcomes.groupBy("status", "error").count().collect():
        log.info("tile files %s (%s): %d", row["status"], row["error"], row["count"])
    box = G.bounds(from_wkb("geometry"))
    rows = read_growing_layer(spark, taken.layer).withColumn("box", box)
    corners = [F.col(f"box.{c}").alias(n) for c, n in (("xmin", "min_lon"), ("ymin", "min_lat"), ("xmax", "max_lon"), ("ymax", "max_lat"))]
    return rows.select("building_id", "source_tile", "region", "geoid", *corners, "geometry")
