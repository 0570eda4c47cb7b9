"""WKB, predicates, projections and the grid join, on shapes built here."""

import random
import struct

import pytest
from pyspark.sql import functions as F

from terrasift.functions import crs
from terrasift.functions import geometry as G
from terrasift.functions.predicates import point_in_polygon, polygons_intersect
from terrasift.functions.wkb import from_wkb, parse_wkb, to_wkb, wkb_decodes
from terrasift.operators.spatial_join import grid_join


def ring_bytes(ring, order="<"):
    return struct.pack(order + "I", len(ring)) + b"".join(struct.pack(order + "dd", x, y) for x, y in ring)


def polygon_wkb(rings, order="<"):
    flag = 1 if order == "<" else 0
    return bytes([flag]) + struct.pack(order + "II", 3, len(rings)) + b"".join(ring_bytes(r, order) for r in rings)


def multipolygon_wkb(polys):
    return bytes([1]) + struct.pack("<II", 6, len(polys)) + b"".join(polygon_wkb(p) for p in polys)


def point_wkb(x, y):
    return bytes([1]) + struct.pack("<Idd", 1, x, y)


SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
HOLE = [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]


def square(x0, y0, size):
    return [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]


def test_parse_wkb_kinds_and_orders():
    assert parse_wkb(point_wkb(1.5, 2.5))[0] == "Point"
    kind, parts = parse_wkb(polygon_wkb([SQUARE, HOLE], ">"))
    assert kind == "Polygon" and len(parts) == 1 and len(parts[0]) == 2
    kind, parts = parse_wkb(multipolygon_wkb([[SQUARE], [square(20, 20, 1)]]))
    assert kind == "MultiPolygon" and len(parts) == 2


def test_decode_rejects_truncated_and_trailing(spark):
    good = polygon_wkb([SQUARE])
    rows = [(1, good), (2, good[:-3]), (3, good + b"\x00"), (4, None), (5, b"\x07")]
    df = spark.createDataFrame(rows, "id int, g binary")
    out = {r.id: (r.ok, r.geom is None) for r in df.select("id", wkb_decodes("g").alias("ok"), from_wkb("g").alias("geom")).collect()}
    assert out == {1: (True, False), 2: (False, True), 3: (False, True), 4: (None, True), 5: (False, True)}


def test_wkb_round_trip(spark):
    values = [polygon_wkb([SQUARE, HOLE]), multipolygon_wkb([[SQUARE], [square(20, 20, 1)]]), point_wkb(-75.5, 45.25)]
    df = spark.createDataFrame([(v,) for v in values], "g binary")
    back = [bytes(r[0]) for r in df.select(to_wkb(from_wkb("g"))).collect()]
    assert back == values


def test_shape_measures(spark):
    df = spark.createDataFrame([(polygon_wkb([SQUARE, HOLE]),)], "g binary").select(from_wkb("g").alias("g"))
    r = df.select(
        G.n_parts("g"), G.n_holes("g"), G.n_vertices("g"), G.rings_closed("g"), G.planar_area("g"), G.bounds("g")
    ).first()
    assert tuple(r[:5]) == (1, 1, 10, True, 96.0)
    assert tuple(r[5]) == (0.0, 0.0, 10.0, 10.0)


@pytest.mark.parametrize(
    "x,y,expected",
    [(1, 1, True), (5, 5, False), (4, 5, True), (10, 5, True), (0, 0, True), (11, 5, False), (5, 10, True), (5, 10.000001, False)],
)
def test_point_in_polygon_with_hole(spark, x, y, expected):
    df = spark.createDataFrame([(polygon_wkb([SQUARE, HOLE]), float(x), float(y))], "g binary, x double, y double")
    df = df.select(from_wkb("g").alias("g"), "x", "y")
    assert df.select(point_in_polygon("g", "x", "y")).first()[0] is expected


@pytest.mark.parametrize(
    "other,expected",
    [
        (square(10, 2, 3), True),  # shares an edge segment
        (square(10, 10, 3), True),  # shares one corner
        (square(2, 2, 1), True),  # inside, no edge contact
        (square(-5, -5, 30), True),  # contains the square
        (square(4.5, 4.5, 1), False),  # inside the hole
        (square(3, 3, 4), True),  # covers the hole and crosses nothing of the shell
        (square(10.5, 0, 1), False),  # just right of it
        (square(8, 8, 4), True),  # partial overlap
    ],
)
def test_polygons_intersect(spark, other, expected):
    df = spark.createDataFrame([(polygon_wkb([SQUARE, HOLE]), polygon_wkb([other]))], "a binary, b binary")
    df = df.select(from_wkb("a").alias("a"), from_wkb("b").alias("b"))
    r = df.select(polygons_intersect("a", "b"), polygons_intersect("b", "a")).first()
    assert r[0] is expected and r[1] is expected


def test_multipolygon_any_part_counts(spark):
    mp = multipolygon_wkb([[square(100, 100, 1)], [SQUARE]])
    df = spark.createDataFrame([(mp, polygon_wkb([square(2, 2, 1)]))], "a binary, b binary")
    df = df.select(from_wkb("a").alias("a"), from_wkb("b").alias("b"))
    assert df.select(polygons_intersect("a", "b")).first()[0] is True


def test_projection_reference_points(spark):
    df = spark.createDataFrame([(-96.0, 23.0, -(91 + 52 / 60), 63.390675, 90.0, 0.0)], "a double, b double, c double, d double, e double, f double")
    albers = crs.transform_point("a", "b", crs.WGS84, crs.CONUS_ALBERS)
    lambert = crs.transform_point("c", "d", crs.WGS84, crs.CANADA_LAMBERT)
    merc = crs.transform_point("e", "f", crs.WGS84, crs.WEB_MERCATOR)
    r = df.select(albers, lambert, merc).first()
    assert r[0].x == pytest.approx(0.0, abs=1e-6) and r[0].y == pytest.approx(0.0, abs=1e-6)
    assert r[1].x == pytest.approx(6200000.0, abs=1e-6) and r[1].y == pytest.approx(3000000.0, abs=1e-6)
    assert r[2].x == pytest.approx(10018754.171394622, abs=1e-6) and r[2].y == pytest.approx(0.0, abs=1e-6)


@pytest.mark.parametrize("target", [crs.CONUS_ALBERS, crs.CANADA_LAMBERT, crs.WEB_MERCATOR])
def test_projection_round_trip(spark, target):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-179.9, 179.9), rnd.uniform(-60, 80)) for _ in range(300)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    fwd = crs.transform_point("lon", "lat", crs.WGS84, target)
    back = df.withColumn("p", fwd).select("lon", "lat", crs.transform_point(F.col("p.x"), F.col("p.y"), target, crs.WGS84).alias("b"))
    for r in back.collect():
        assert r.b.x == pytest.approx(r.lon, abs=1e-9) and r.b.y == pytest.approx(r.lat, abs=1e-9)


def _box(x, y, w, h):
    return (x, y, x + w, y + h)


def _overlap(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grid_join_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    polys = []
    for i in range(150):
        scale = rnd.choice([50, 800, 5000, 60000, 900000])
        polys.append((i, _box(rnd.uniform(-2e6, 2e6), rnd.uniform(-2e6, 2e6), rnd.uniform(0, scale), rnd.uniform(0, scale))))
    # Repeated probe rows and boxes sitting exactly on cell edges are included.
    probes = [(j, _box(rnd.uniform(-2e6, 2e6), rnd.uniform(-2e6, 2e6), rnd.uniform(0, 3000), rnd.uniform(0, 3000))) for j in range(400)]
    probes += [(1000, (0.0, 0.0, 1000.0, 1000.0)), (1000, (0.0, 0.0, 1000.0, 1000.0)), (1001, (4000.0, 4000.0, 4000.0, 4000.0))]
    polys += [(500, (1000.0, 1000.0, 4000.0, 4000.0))]
    box = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"
    p = spark.createDataFrame(polys, f"pid int, pbox {box}")
    q = spark.createDataFrame(probes, f"qid int, qbox {box}")
    got = sorted((r.qid, r.pid) for r in grid_join(q, "qbox", p, "pbox").select("qid", "pid").collect())
    want = sorted((qi, pi) for qi, qb in probes for pi, pb in polys if _overlap(qb, pb))
    assert got == want


def test_wide_probes_take_few_cells(spark):
    """Boxes across a continent meet small and large polygons once each, without a row for every 250 m."""
    rnd = random.Random(4)
    boxes = [_box(rnd.uniform(-4e6, 4e6), rnd.uniform(-4e6, 4e6), s, s) for s in (20, 3000, 70000, 900000) for _ in range(60)]
    probes = [(-5e6, -5e6, 5e6, 5e6), (-1e6, 0.0, 3e6, 2e6), (0.0, 0.0, 9000.0, 2e5), (16000.0, 16000.0, 16000.0, 4e6)]
    box = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"
    p = spark.createDataFrame(list(enumerate(boxes)), f"pid int, pbox {box}")
    q = spark.createDataFrame(list(enumerate(probes)), f"qid int, qbox {box}")
    got = sorted((r.qid, r.pid) for r in grid_join(q, "qbox", p, "pbox").select("qid", "pid").collect())
    assert got == sorted((i, j) for i, a in enumerate(probes) for j, b in enumerate(boxes) if _overlap(a, b))


def test_grid_join_plan_has_no_nested_loop(spark):
    box = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"
    p = spark.createDataFrame([(1, (0.0, 0.0, 5.0, 5.0))], f"pid int, pbox {box}")
    q = spark.createDataFrame([(1, (1.0, 1.0, 2.0, 2.0))], f"qid int, qbox {box}")
    plan = grid_join(q, "qbox", p, "pbox")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_parts_far_apart_meet_only_polygons_near_them(spark):
    box = "struct<xmin: double, ymin: double, xmax: double, ymax: double>"
    probe = spark.createDataFrame([(1, [(0.0, 0.0, 10.0, 10.0), (9000.0, 0.0, 9010.0, 10.0)])], f"qid int, qboxes array<{box}>")
    near, between, other, around = (2.0, 2.0, 8.0, 8.0), (4000.0, 2.0, 4010.0, 8.0), (9002.0, 2.0, 9008.0, 8.0), (-5.0, -5.0, 9500.0, 50.0)
    polygons = spark.createDataFrame(list(enumerate([near, between, other, around])), f"pid int, pbox {box}")
    got = grid_join(probe, "qboxes", polygons, "pbox", parts=True).select("pid").collect()
    assert sorted(r.pid for r in got) == [0, 2, 3]
