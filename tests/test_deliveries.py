"""Ring faults, delivered files and tile status. All shapes, files and listings are made up for the tests."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest

from terrasift.functions.rings import faults
from terrasift.plans import deliveries, layers
from terrasift.plans import school_blocks as sb
from terrasift.sources import layer_files, tables
from terrasift.sources.layer_files import append_layer, read_growing_layer

SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]


@pytest.mark.parametrize(
    "ring, expected",
    [
        (SQUARE, []),
        (SQUARE[::-1], []),
        (SQUARE[:2] + SQUARE[1:], []),  # a vertex given twice counts once
        (SQUARE[:-1], ["open"]),
        (SQUARE[:3], ["open", "short"]),
        ([(0, 0), (1, 1), (0, 0)], ["short"]),
        ([], ["short"]),
        ([(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)], ["crossing"]),
        ([(0, 0), (4, 0), (2, 0), (2, 3), (0, 0)], ["crossing"]),  # an edge runs back over the one before
        ([(0, 0), (4, 0), (4, 4), (2, 0), (0, 4), (0, 0)], ["crossing"]),  # a vertex lies on another edge
        ([(0, 0), (4, 0), (4, 4), (2, 1e-300), (0, 4), (0, 0)], []),  # a vertex just misses it
        ([(1, 1)] * 4, []),
    ],
)
def test_ring_faults(ring, expected):
    assert sorted(faults(np.array(ring, dtype=float).reshape(-1, 2))) == expected


def feature(building, rings):
    return json.dumps({"type": "Feature", "properties": {"building_id": building}, "geometry": rings and {"type": "Polygon", "coordinates": rings}})


def test_delivered_files(spark):
    rows = [
        (1, "good", 4326, feature(10, [SQUARE])),
        (2, "good", 4326, feature(11, [SQUARE, SQUARE[:-1]])),
        (3, "good", 4326, feature(12, None)),
        (4, "broken", 4326, feature(13, [SQUARE])[:-9]),
        (5, "nameless", None, feature(14, [SQUARE])),
    ]
    features = spark.createDataFrame(rows, "feature_id long, source_tile string, srid int, feature string")
    _, status = deliveries.delivered(features)
    assert {r["source_tile"]: r["error"] for r in status.collect()} == {"good": None, "broken": "bad_json", "nameless": "unknown_crs"}
    none = spark.createDataFrame([], "building_id long, source_tile string, geometry binary")
    found = deliveries.footprint_shape_checks(none, features).collect()
    assert [(r["table_name"], r["id"], r["faults"]) for r in found] == [("tile_features", 2, ["open"])]


def test_buildings_on_both_sides_of_the_border(spark):
    us, ca = layers.US, layers.CA
    matches = [("a", 1, 1, us), ("a", 1, 1, ca), ("a", 2, 2, us), ("a", 2, 3, ca), ("a", 3, 4, us), ("a", 3, 4, us)]
    df = spark.createDataFrame([(*m, b"g") for m in matches], "source_tile string, building_id long, feature_index long, region string, geometry binary")
    files = spark.createDataFrame([("a",), ("b",), ("a",)], "source_tile string")
    got = deliveries.matched_on_both_sides(files, df).select("source_tile", "both", "same_row", "apart").collect()
    assert sorted(map(tuple, got)) == [("a", 2, 1, 1), ("b", 0, 0, 0)]


def test_a_delivery_replaces_whole_files(spark, sf001):
    blocks, path = sb.prepared_job_layer(spark, sf001), os.path.join(tempfile.mkdtemp(prefix="refresh-"), "buildings")
    features = tables.tile_features(spark, sf001)
    usable = {r["source_tile"] for r in deliveries.delivered(features)[1].filter("error is null").collect()}
    old = [(1, sorted(usable)[0], False), (2, "elsewhere", False)]
    append_layer(spark.createDataFrame(old, "building_id long, source_tile string, newer boolean"), path)
    once = deliveries.refresh_building_layer(features, blocks, path).select("building_id", "source_tile", "newer").collect()
    again = deliveries.refresh_building_layer(features, blocks, path).select("building_id", "source_tile", "newer").collect()
    assert sorted(once) == sorted(again)
    assert [tuple(r) for r in once if not r["newer"]] == [old[1]]
    assert {r["source_tile"] for r in once if r["newer"]} <= usable
    columns = dict(read_growing_layer(spark, path).dtypes)
    assert {"levels", "built", "use", "units", "verified"} <= set(columns) and columns["newer"] == "boolean"


def test_an_addition_that_breaks_off_changes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="grow-"), "buildings")
    rows = spark.createDataFrame([(1, "t")], "building_id long, source_tile string")
    append_layer(rows, path)
    # Two additions broke off: one within its list, one before its version was named.
    os.makedirs(f"{path}/lists/half/_temporary")
    rows.write.parquet(f"{path}/lists/unnamed")
    append_layer(spark.createDataFrame([(2, "u")], "building_id long, source_tile string"), path)
    assert read_growing_layer(spark, path).count() == 2


def test_two_writers_at_once_lose_no_rows(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="grow-"), "buildings")
    first, second = (spark.createDataFrame([(i, tile)], "building_id long, source_tile string") for i, tile in ((1, "t"), (2, "u")))
    publish = layer_files.publish_version

    def late(*args):
        monkeypatch.setattr(layer_files, "publish_version", publish)
        append_layer(second, path)  # another writer takes the version meanwhile
        return publish(*args)

    monkeypatch.setattr(layer_files, "publish_version", late)
    append_layer(first, path)
    assert sorted(r["building_id"] for r in read_growing_layer(spark, path).collect()) == [1, 2]


def test_columns_of_the_layer_widen_to_fit_all_additions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="grow-"), "buildings")
    for row, schema in [((1, "t", 3), "levels int"), ((2, "u", "3b"), "levels string"), ((3, "v", True), "on boolean")]:
        append_layer(spark.createDataFrame([row], f"building_id long, source_tile string, {schema}"), path)
    rows = read_growing_layer(spark, path).select("building_id", "levels", "on").collect()
    assert sorted(map(tuple, rows)) == [(1, "3", None), (2, "3b", None), (3, None, True)]
