"""Values worked out by hand or taken from published examples. The shapes are made up for the tests."""

import struct

import pytest
from pyspark.sql import functions as F

from terrasift.functions import crs, tiles
from terrasift.functions import geometry as G
from terrasift.functions.wkb import from_wkb
from terrasift.sources import shapefiles


def test_sizes_are_rounded_once(spark):
    rows = [(10637803,), (0,), (1024**3 - 1,), (1024**3,), (5243,)]
    out = spark.createDataFrame(rows, "n long").select(tiles.format_size("n").alias("s"))
    assert [r["s"] for r in out.collect()] == ["10.14 MB", "0.00 MB", "1024.00 MB", "1.00 GB", "0.01 MB"]


def polygon(*corners):
    ring = [*corners, corners[0]]
    return struct.pack("<BIII", 1, 3, 1, len(ring)) + b"".join(struct.pack("<dd", *p) for p in ring)


def test_small_area_far_from_the_origin(spark):
    x, y = 1885472.7, 1535925.3
    square = polygon((x, y), (x + 10.5, y), (x + 10.5, y + 8), (x, y + 8))
    area = spark.createDataFrame([(square,)], "g binary").select(G.planar_area(from_wkb("g")).alias("a")).first()["a"]
    assert area == pytest.approx(84, abs=1e-6)


@pytest.mark.parametrize("code, readable", [(1, True), (1001, True), (3001, True), (4001, False), (7001, False)])
def test_only_known_wkb_types(spark, code, readable):
    wkb = struct.pack("<BI", 1, code) + struct.pack("<dddd", 1, 2, 3, 4)[: {1: 16, 1001: 24}.get(code, 32)]
    got = spark.createDataFrame([(wkb,)], "g binary").select(from_wkb("g").isNotNull().alias("ok")).first()["ok"]
    assert got is readable


def test_albers_follows_the_published_example(spark):
    # Snyder (1987), page 292: 35 N, 75 W on a slightly different ellipsoid.
    p = spark.range(1).select(crs.transform_point(F.lit(-75.0), F.lit(35.0), crs.NAD83, crs.CONUS_ALBERS).alias("p")).first()["p"]
    assert p["x"] == pytest.approx(1885472.7, abs=200)
    assert p["y"] == pytest.approx(1535925.0, abs=200)


def test_holes_join_the_shell_around_them():
    square = lambda x, size, step: [(x, 0.0), (x, size), (x + size, size), (x + size, 0.0), (x, 0.0)][::step]
    first, second = square(0.0, 10.0, 1), square(20.0, 10.0, 1)
    hole = [(a + 2, b + 2) for a, b in square(0.0, 3.0, -1)]
    assert shapefiles._polygons([first, second, hole]) == [[first, hole], [second]]
    assert shapefiles._polygons([hole, second, first]) == [[second], [first, hole]]


def test_tiles_past_the_date_line_are_those_of_the_other_side(spark):
    from terrasift.plans import buildings

    corners = [(180.001, 52.001), (180.002, 52.001), (180.002, 52.002), (180.001, 52.002)]
    rows = spark.createDataFrame([(polygon(*corners),)], "g binary").select(from_wkb("g").alias("_raw"), F.lit(4326).alias("_fsrid"))
    near = buildings._per_region(rows, ["US"], {"US": [50 * 1000 - 180 + 500]})
    assert near.count() == 1
