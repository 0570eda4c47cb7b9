"""Newer deliveries of building tile files, given as GeoJSON features.

A delivered file is an error file when one of its features isn't valid JSON or when it names no
supported coordinate system; it then yields no rows and replaces nothing. Footprints whose rings are
faulty are set aside: they match no school block. All others are matched like the footprints table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift import session
from terrasift.functions import crs
from terrasift.functions.rings import ring_faults
from terrasift.functions.wkb import from_wkb
from terrasift.plans import buildings as B
from terrasift.plans import layers
from terrasift.plans import school_blocks as sb
from terrasift.plans.attributes import attribute_types, with_attribute_columns
from terrasift.sources import tables
from terrasift.sources.geojson_features import parsed
from terrasift.sources.layer_files import append_layer, read_growing_layer

BAD_JSON = "bad_json"


def parsed_features(features: DataFrame) -> DataFrame:
    """Features as rows like those of the footprints table, with ``valid`` and ``attributes``."""
    height = F.get(F.filter("_f.attributes", lambda a: a["name"] == "height"), F.lit(0))["text"]
    return features.select("feature_id", "source_tile", "srid", parsed("feature").alias("_f")).select(
        "_f.building_id",
        "source_tile",
        F.col("feature_id").alias("feature_index"),
        height.try_cast("double").alias("height"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
        "srid",
        "_f.geometry",
        "_f.attributes",
        "_f.valid",
    )


def delivery_status(parsed: DataFrame) -> DataFrame:
    """Per delivered file: its system and what is wrong with it, null when usable."""
    per = parsed.groupBy("source_tile").agg(F.max("srid").alias("srid"), F.count_if(~F.col("valid")).alias("n_bad"))
    known = F.coalesce(F.col("srid").isin(*crs.SUPPORTED_SRIDS), F.lit(False))
    return per.withColumn("error", F.when(F.col("n_bad") > 0, F.lit(BAD_JSON)).when(~known, F.lit(B.UNKNOWN_CRS)))


def delivered(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sound footprints of a delivery, and the status of its files; each written once."""
    spark = features.sparkSession
    parsed = session.materialize(parsed_features(features), session.run_folder(spark, "delivery"))
    status = session.materialize(delivery_status(parsed), session.run_folder(spark, "delivery-status"))
    return parsed.filter(F.size(ring_faults(from_wkb("geometry"))) == 0), status


def footprint_shape_checks(footprints: DataFrame, features: DataFrame) -> DataFrame:
    """Rows of either table with a faulty ring, and the faults."""
    newer = parsed_features(features).filter("valid").withColumn("id", F.col("feature_index"))
    sides = [("footprints", footprints.withColumn("id", F.col("building_id"))), ("tile_features", newer)]
    found = [
        rows.select(F.lit(name).alias("table_name"), F.col("id").cast("long").alias("id"), "source_tile", ring_faults(from_wkb("geometry")).alias("faults"))
        for name, rows in sides
    ]
    return found[0].unionByName(found[1]).filter(F.size("faults") > 0)


def along_border(name: str = "source_tile") -> Column:
    """Whether a file's tile reaches from 45 to 50 degrees north, with the border at 49 inside."""
    parts = F.split(name, "_")
    return (F.size(parts) == 4) & (F.get(parts, F.lit(1)) == "n50") & (F.get(parts, F.lit(3)) == "n45.geojson")


def matched_on_both_sides(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Per file: buildings matched in both countries, by a single row or only by several."""
    us, ca = F.col("region") == layers.US, F.col("region") == layers.CA
    rows = matches.groupBy("source_tile", "building_id", "feature_index", F.xxhash64("geometry")).agg(F.bool_or(us).alias("us"), F.bool_or(ca).alias("ca"))
    each = rows.groupBy("source_tile", "building_id").agg(
        (F.bool_or("us") & F.bool_or("ca")).alias("both"), F.bool_or(F.col("us") & F.col("ca")).alias("same_row")
    )
    counts = each.groupBy("source_tile").agg(F.count_if("both").alias("both"), F.count_if("same_row").alias("same_row"))
    out = files.select("source_tile").distinct().join(counts, "source_tile", "left").fillna(0, ["both", "same_row"])
    return out.withColumn("apart", F.col("both") - F.col("same_row"))


def border_tile_matches(footprints: DataFrame, features: DataFrame, blocks: sb.SchoolBlocks) -> DataFrame:
    """Buildings matched in both countries, per tile file along the border and table."""
    footprints, features = footprints.filter(along_border()), features.filter(along_border())
    sound, status = delivered(features)
    older = matched_on_both_sides(footprints, B.footprint_matches(footprints, blocks))
    newer = matched_on_both_sides(features, B.footprint_matches(sound, blocks, status))
    return older.select(F.lit("footprints").alias("table_name"), "*").unionByName(newer.select(F.lit("tile_features").alias("table_name"), "*"))


def refresh_building_layer(features: DataFrame, blocks: sb.SchoolBlocks, path: str) -> DataFrame:
    """Replaces the rows of every usable delivered file in the layer at ``path``; returns the layer.

    A file that matches nothing any more loses its rows. Taking in a delivery again changes nothing.
    """
    sound, status = delivered(features)
    append_layer(matched_rows(sound, status, blocks), path, replaced=status.filter("error is null"))
    return read_growing_layer(features.sparkSession, path)


def matched_rows(sound: DataFrame, status: DataFrame, blocks: sb.SchoolBlocks) -> DataFrame:
    """A delivery's footprints that touch school blocks, once per block, with a column for each attribute."""
    usable = sound.join(status.filter("error is null").select("source_tile"), "source_tile", "left_semi")
    types = [(r["name"], r["type"]) for r in attribute_types(usable).collect()]  # one per attribute
    rows = layer_rows(B.footprint_matches(sound, blocks, status), newer=True)
    own = usable.groupBy("source_tile", "feature_index").agg(F.any_value("attributes").alias("attributes"))  # copies are equal
    return with_attribute_columns(rows.join(own, ["source_tile", "feature_index"]), types)


def layer_rows(matches: DataFrame, newer: bool) -> DataFrame:
    return matches.select(*B.FOOTPRINT_ATTRIBUTES, "region", "geoid", B.degrees_wkb().alias("geometry"), F.lit(newer).alias("newer"))


# Jobs over a folder of input tables.


def footprint_shape_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    return footprint_shape_checks(tables.footprints(spark, folder), tables.tile_features(spark, folder))


def border_tile_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return border_tile_matches(tables.footprints(spark, folder), tables.tile_features(spark, folder), sb.prepared_job_layer(spark, folder))


def refreshed_building_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    """The building layer of the footprints table after the delivery in ``tile_features``."""
    blocks = sb.prepared_job_layer(spark, folder)
    path = f"{session.run_folder(spark, 'refreshed-layer')}/buildings"
    append_layer(layer_rows(B.footprint_matches(tables.footprints(spark, folder), blocks), newer=False), path)
    return refresh_building_layer(tables.tile_features(spark, folder), blocks, path).select("building_id", "source_tile", "newer")
