"""The attributes of building tile files, merged to one set of columns.

Files differ in which attributes they have and in the types of their values. Each attribute gets one type that
fits every usable file, found in one aggregation over all features with map-side combining.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift import session
from terrasift.operators.widening import merged_kind
from terrasift.sources import tables
from terrasift.sources.geojson_features import KINDS, parsed

log = logging.getLogger(__name__)


def usable_features(features: DataFrame) -> DataFrame:
    """(feature_id, source_tile, attributes) of the files in which every feature is valid JSON."""
    read = features.select("feature_id", "source_tile", parsed("feature").alias("f")).select("feature_id", "source_tile", "f.valid", "f.attributes")
    read = session.materialize(read, session.run_folder(features.sparkSession, "attributes"))
    bad = read.where("not valid").select("source_tile").distinct()
    return read.join(bad, "source_tile", "left_anti").select("feature_id", "source_tile", "attributes")


def attribute_types(features: DataFrame) -> DataFrame:
    """Per attribute: its merged ``type``, the number of files that have it, and of types that it has there."""
    kinds = features.select("source_tile", F.explode("attributes").alias("a")).select("source_tile", "a.name", "a.kind").distinct()
    return kinds.groupBy("name").agg(merged_kind(F.col("kind"), KINDS).alias("type"), F.count_distinct("source_tile").alias("n_files"), F.count_distinct("kind").alias("n_types"))


def with_attribute_columns(rows: DataFrame, types: list[tuple[str, str]]) -> DataFrame:
    """``rows`` with a column per attribute in place of ``attributes``; null where a feature lacks it.

    ``types`` lists (name, type). An attribute named like a column of ``rows``, in any case, is left out; of
    attributes that differ in case only, all but the first get a number after their name.
    """
    taken = {c.lower() for c in rows.columns}
    used: dict[str, str] = {}
    for name, kind in sorted(types):
        if name.lower() in taken:
            continue
        column, n = name, 2
        while column.lower() in (u.lower() for u in used):
            column, n = f"{name}_{n}", n + 1
        used[column] = F.element_at("_values", F.lit(name)).cast(kind).alias(column)
    values = F.map_from_entries(F.transform("attributes", lambda a: F.struct(a["name"], a["text"])))
    return rows.withColumn("_values", values).select(*[c for c in rows.columns if c != "attributes"], *used.values())


def merged_attributes(features: DataFrame, types: DataFrame) -> DataFrame:
    """One row per feature and attribute, with the merged type and the value as a number or as text."""
    each = features.select("feature_id", F.explode("attributes").alias("a")).select("feature_id", "a.name", "a.text")
    is_number = F.col("type").isin("bigint", "double")
    typed = each.join(types.select("name", "type"), "name")
    return typed.select("feature_id", "name", "type", F.when(is_number, F.col("text").cast("double")).alias("number"), F.when(~is_number, F.col("text")).alias("text"))


def merged_tile_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute value of the delivered tile files in its merged type.

    Also writes the same features as a table with a column per attribute, and logs the attributes that some files
    lack or write in other types.
    """
    features = usable_features(tables.tile_features(spark, folder))
    types = session.materialize(attribute_types(features), session.run_folder(spark, "attribute-types"))
    n_files = features.select("source_tile").distinct().count()
    found = types.orderBy("name").collect()  # one row per attribute
    log.info("attributes that some files lack: %s", [r["name"] for r in found if r["n_files"] < n_files])
    log.info("attributes whose type differs: %s", [r["name"] for r in found if r["n_types"] > 1])
    wide = with_attribute_columns(features, [(r["name"], r["type"]) for r in found])
    session.materialize(wide, session.run_folder(spark, "tile-attributes"))
    return merged_attributes(features, types)
