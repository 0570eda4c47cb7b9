"""The first look at shapes loses none that may touch a polygon, and leaves most others out."""

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrasift.functions import crs
from terrasift.operators.nearby import marked_cells, near_regions
from terrasift.plans import buildings as B
from terrasift.plans import school_blocks as sb
from terrasift.sources import tables


def square(x, y, side):
    ring = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return struct.pack("<BIII10d", 1, 3, 1, 5, *[c for v in ring for c in v])


def test_shapes_of_every_kind(spark):
    box = F.struct(*[F.lit(v).alias(k) for k, v in {"xmin": 0.0, "ymin": 1e6, "xmax": 500.0, "ymax": 1e6 + 500}.items()])
    bits = marked_cells(spark.range(1).select(F.lit("US").alias("region"), F.lit(0).alias("level"), box.alias("box")), "box", {"US": [0]})
    x, y = (float(v[0]) for v in crs.project_arrays(np.array([250.0]), np.array([1e6 + 250]), crs.CONUS_ALBERS, crs.WGS84))
    mx, my = (float(v[0]) for v in crs.project_arrays(np.array([x]), np.array([y]), crs.WGS84, crs.WEB_MERCATOR))
    two = struct.pack("<BII", 1, 6, 2) + square(x + 9, y, 1e-4) + square(x, y, 1e-4)
    shapes = {
        "inside": (square(x, y, 1e-4), 4326, True),
        "far": (square(x + 1, y, 1e-4), 4326, False),
        "mercator": (square(mx, my, 10.0), 3857, True),
        "metres": (square(250.0, 1e6, 10.0), 5070, True),
        "second part": (two, 4326, True),
        "wide": (square(x - 1, y - 1, 5.0), 4326, True),
        "cut off": (square(x, y, 1e-4)[:-3], 4326, False),
        "not a number": (square(float("nan"), y, 1e-4), 4326, False),
        "unknown system": (square(x, y, 1e-4), None, False),
        "no shape": (None, 4326, False),
    }
    rows = spark.createDataFrame([(k, *v[:2]) for k, v in shapes.items()], "name string, shape binary, srid int")
    near = near_regions(spark, bits, {"US": [0]}, {"US": crs.CONUS_ALBERS})
    got = {r.name: r.near for r in rows.select("name", near("shape", "srid").alias("near")).collect()}
    assert got == {k: ["US"] if v[2] else [] for k, v in shapes.items()}


@pytest.mark.parametrize("target", [crs.CONUS_ALBERS, crs.CANADA_LAMBERT, crs.WEB_MERCATOR])
def test_arrays_are_projected_like_columns(spark, target):
    points = np.array([[-75.5, 45.25], [-120.0, 49.0], [170.0, 55.0]])
    there = crs.project_arrays(*points.T, crs.WGS84, target)
    rows = spark.createDataFrame(points.tolist(), "x double, y double").select(crs.transform_point("x", "y", crs.WGS84, target).alias("p"))
    assert np.allclose(np.transpose(there), [(r.p.x, r.p.y) for r in rows.collect()], rtol=1e-12, atol=1e-6)
    assert np.allclose(np.transpose(crs.project_arrays(*there, target, crs.WGS84)), points, atol=1e-8)


def test_most_footprints_are_left_out_undecoded(spark, sf001):
    footprints = tables.footprints(spark, sf001)
    near = B.usable_footprints(footprints, near=sb.prepared_job_layer(spark, sf001).near)
    assert 0 < near.count() < 0.8 * B.usable_footprints(footprints).count()
