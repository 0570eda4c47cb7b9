"""Jobs that build the building layer: as one batch, or continuously from arriving files.

With a shared work folder (``spark.checkpoint.dir``) the jobs write the layer, the outcome
ledger and the stream checkpoints below it and return the written layer; without one, the
batch job returns the same rows as a plan and the streaming jobs cannot run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from terrasift import session
from terrasift.plans import buildings as B
from terrasift.sources import tables
from terrasift.streaming.building_stream import BuildingLayer, MatchCountStream
from terrasift.streaming.tile_completion import TileCompletionStream

log = logging.getLogger(__name__)


def buildings_near_schools_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every footprint of an unlisted file touching a school block, once per block, in degrees."""
    layer = BuildingLayer(spark, session.run_folder(spark, "buildings"), B._blocks(spark, folder))
    layer.add_table(tables.footprints(spark, folder), tables.ledger_lines(spark, folder))
    return layer.result()


def _drained(spark: SparkSession, folder: str) -> TileCompletionStream:
    root = session.run_folder(spark, "building-stream")
    stream = TileCompletionStream(spark, root, B._blocks(spark, folder), tables.ledger_lines(spark, folder))
    footprints, listing = (tables.stream_table(spark, folder, t) for t in (tables.FOOTPRINTS, tables.TILE_LISTING))
    stream.start(footprints, listing).awaitTermination()
    return stream


def buildings_near_schools_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The building layer built by the listing and footprint streams, drained to the end."""
    return _drained(spark, folder).result()


def tile_completion_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every tile file that the streams finished: when its listing and its last row came, and its outcome."""
    return _drained(spark, folder).finished()


def stream_match_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    root = session.run_folder(spark, "match-counts")
    blocks = B._blocks(spark, folder)
    schema = spark.read.parquet(f"{folder}/{tables.FOOTPRINTS}.parquet").schema
    counts = MatchCountStream(spark, root, blocks, schema)
    counts.start(tables.stream_table(spark, folder, tables.FOOTPRINTS)).awaitTermination()
    return counts.result()


def tile_admission_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    from terrasift.streaming import admission

    from terrasift.plans.downloads import held_back_files

    root = session.run_folder(spark, "admission")
    listing = tables.stream_table(spark, folder, tables.TILE_LISTING)
    admission.start_admission(listing, f"{root}/admitted", f"{root}/_checkpoints/admission").awaitTermination()
    held = held_back_files(tables.tile_listing(spark, folder)).groupBy("reason").count().collect()
    log.info("tile files held back: %s", {r["reason"]: r["count"] for r in held})
    return admission.read_admitted(spark, f"{root}/admitted")


def grow_building_layer(spark: SparkSession, footprints: DataFrame, path: str) -> DataFrame:
    """Adds every usable file's footprints, in EPSG:4326, to the growing layer at ``path``.

    Each file's rows replace that file's partition, so adding a file again leaves one copy,
    and the layer is read back with the columns of all its partitions merged.
    """
    from terrasift.sources.layer_files import append_layer, read_growing_layer

    rows = B.usable_footprints(footprints)
    extra = [c for c in footprints.columns if c not in B.FOOTPRINT_ATTRIBUTES and c not in ("geometry", "srid")]
    append_layer(rows.select(*B.FOOTPRINT_ATTRIBUTES, *extra, B.degrees_wkb().alias("geometry")), path)
    return read_growing_layer(spark, path)


def grow_building_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    return grow_building_layer(spark, tables.footprints(spark, folder), f"{session.run_folder(spark, 'building-layer')}/buildings")
