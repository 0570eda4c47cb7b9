"""Spatial results against plain-Python predicates over every pair, on the real tables.

The shapes are projected by the library and collected; the tests then decide every
(point, block) and (footprint, block) pair in Python, with no grid, and compare.
"""

from collections import Counter

from pyspark.sql import functions as F

from terrasift.plans import buildings as B
from terrasift.plans import layers, schools
from terrasift.plans import school_blocks as sb
from terrasift.sources import tables


def orient(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (p[0] - a[0]) * (b[1] - a[1])


def on_segment(a, b, p):
    return orient(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def edges(ring):
    return [(ring[i], ring[(i + 1) % len(ring)]) for i in range(len(ring))]


def point_in(parts, p):
    for rings in parts:
        inside = False
        for ring in rings:
            for a, b in edges(ring):
                if on_segment(a, b, p):
                    return True
                if (a[1] > p[1]) != (b[1] > p[1]) and (orient(a, b, p) > 0) == (b[1] > a[1]):
                    inside = not inside
        if inside:
            return True
    return False


def segments_touch(a, b, c, d):
    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    if (o1 > 0 and o2 > 0) or (o1 < 0 and o2 < 0) or (o3 > 0 and o4 > 0) or (o3 < 0 and o4 < 0):
        return False
    return min(a[0], b[0]) <= max(c[0], d[0]) and min(c[0], d[0]) <= max(a[0], b[0]) and min(a[1], b[1]) <= max(c[1], d[1]) and min(c[1], d[1]) <= max(a[1], b[1])


def shapes_touch(pa, pb):
    ea = [e for rings in pa for r in rings for e in edges(r)]
    eb = [e for rings in pb for r in rings for e in edges(r)]
    if any(segments_touch(a, b, c, d) for a, b in ea for c, d in eb):
        return True
    return any(point_in(pb, rings[0][0]) for rings in pa) or any(point_in(pa, rings[0][0]) for rings in pb)


def as_parts(g):
    return [[[(v["x"], v["y"]) for v in r] for r in p] for p in g["parts"]]


def test_school_pairs_equal_python(spark, sf001):
    pub, pri, blocks = tables.public_schools(spark, sf001), tables.private_schools(spark, sf001), tables.census_blocks(spark, sf001)
    got = Counter(tuple(r) for r in schools.school_block_pairs(pub, pri, blocks).select("school_id", "source", "geoid", "block_source_file").collect())
    polys = [(r.geoid, r.source_file, as_parts(r._geom.asDict(recursive=True))) for r in layers.projected_blocks(blocks, layers.US).select("geoid", "source_file", "_geom").collect() if r._geom]
    pts = schools.school_points(pub, pri).collect()
    want = Counter((p.school_id, p.source, g, f) for p in pts for g, f, parts in polys if point_in(parts, (p.x, p.y)))
    assert got == want and sum(want.values()) > 0


def test_footprint_pairs_equal_python(spark, sf001):
    fp = tables.footprints(spark, sf001)
    prepared = sb.prepared_job_layer(spark, sf001)
    got = Counter(tuple(r) for r in B.footprint_block_pairs(fp, prepared).collect())
    blocks = [(r.region, r.geoid, as_parts(r._geom.asDict(recursive=True))) for r in prepared.layer.select("region", "geoid", "_geom").collect()]
    probe = B._per_region(B.usable_footprints(fp), ["US", "CA"]).select("building_id", "source_tile", "feature_index", "region", "_fgeom")
    want = Counter()
    for r in probe.filter(F.col("_fgeom").isNotNull()).collect():
        parts = as_parts(r._fgeom.asDict(recursive=True))
        for region, geoid, bparts in blocks:
            if region == r.region and shapes_touch(parts, bparts):
                want[(r.building_id, r.source_tile, r.feature_index, region, geoid)] += 1
    assert got == want and sum(want.values()) > 0
