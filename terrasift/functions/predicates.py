"""Exact spatial predicates as higher-order functions over the geometry struct.

``point_in_polygon`` is true inside a polygon or on its boundary and false inside a hole
(even–odd crossing count per part, plus an explicit on-edge test). ``polygons_intersect`` is
true when two polygonal geometries share at least one point: an edge of one touches or
crosses an edge of the other, or one holds a vertex of the other (containment without any
crossing). Orientation tests use products only, never a division, so no test can fail on a
horizontal edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrasift.functions.geometry import _c, by_name


def _orient(ax, ay, bx, by, px, py) -> Column:
    """Twice the signed area of triangle (a, b, p): > 0 when p is left of a→b."""
    return (bx - ax) * (py - ay) - (px - ax) * (by - ay)


def _ring_edges(r, fn) -> Column:
    """``exists`` over the edges of a ring, closing edge included: fn(ax, ay, bx, by)."""
    n = F.size(r)
    return F.exists(
        F.sequence(F.lit(0), n - 1),
        lambda i: fn(r[i]["x"], r[i]["y"], r[F.pmod(i + 1, n)]["x"], r[F.pmod(i + 1, n)]["y"]),
    )


def _nonempty(r) -> Column:
    return F.size(r) > 0


def _ring_scan(r, px, py) -> Column:
    """One pass over a ring's edges: ``struct<c: crossings of the +x ray, on: p on an edge>``.

    The running state carries the previous vertex, starting from the last one, so every edge
    (the closing one included) is visited once and each vertex is read once.
    """
    last = F.element_at(r, -1)
    start = F.struct(last["x"].alias("x"), last["y"].alias("y"), F.lit(0).alias("c"), F.lit(False).alias("on"))

    def step(acc, v):
        ax, ay, bx, by = acc["x"], acc["y"], v["x"], v["y"]
        o = _orient(ax, ay, bx, by, px, py)
        on = (
            (o == 0)
            & (px >= F.least(ax, bx))
            & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by))
            & (py <= F.greatest(ay, by))
        )
        crosses = ((ay > py) != (by > py)) & ((o > 0) == (by > ay))
        return F.struct(
            bx.alias("x"),
            by.alias("y"),
            (acc["c"] + F.when(crosses, F.lit(1)).otherwise(F.lit(0))).alias("c"),
            (acc["on"] | on).alias("on"),
        )

    scanned = F.aggregate(r, start, step, lambda acc: F.struct(acc["c"].alias("c"), acc["on"].alias("on")))
    return F.when(_nonempty(r), scanned).otherwise(F.struct(F.lit(0).alias("c"), F.lit(False).alias("on")))


def point_in_part(rings, px, py) -> Column:
    """Point in one polygon (shell and holes), boundary inclusive: on an edge of any ring, or
    inside an odd number of rings."""
    scans = F.transform(rings, lambda r: _ring_scan(r, px, py))
    total = F.aggregate(
        scans,
        F.struct(F.lit(0).alias("c"), F.lit(False).alias("on")),
        lambda acc, s: F.struct((acc["c"] + s["c"]).alias("c"), (acc["on"] | s["on"]).alias("on")),
        lambda acc: acc["on"] | (F.pmod(acc["c"], F.lit(2)) == 1),
    )
    return total


@by_name
def point_in_polygon(geom, px, py) -> Column:
    """True when (px, py) lies inside or on the boundary of any part, and not in a hole."""
    px, py = _c(px), _c(py)
    return F.coalesce(F.exists(_c(geom)["parts"], lambda p: point_in_part(p, px, py)), F.lit(False))


def _segments_touch(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Closed segments a–b and c–d share at least one point."""
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    boxes = (
        (F.least(ax, bx) <= F.greatest(cx, dx))
        & (F.least(cx, dx) <= F.greatest(ax, bx))
        & (F.least(ay, by) <= F.greatest(cy, dy))
        & (F.least(cy, dy) <= F.greatest(ay, by))
    )
    sides = (F.signum(o1) * F.signum(o2) <= 0) & (F.signum(o3) * F.signum(o4) <= 0)
    return boxes & sides


def _any_edge_touch(geom_a, geom_b) -> Column:
    rings_a = F.flatten(_c(geom_a)["parts"])
    rings_b = F.flatten(_c(geom_b)["parts"])
    return F.exists(
        rings_a,
        lambda ra: _nonempty(ra)
        & _ring_edges(
            ra,
            lambda ax, ay, bx, by: F.exists(
                rings_b,
                lambda rb: _nonempty(rb)
                & _ring_edges(rb, lambda cx, cy, dx, dy: _segments_touch(ax, ay, bx, by, cx, cy, dx, dy)),
            ),
        ),
    )


def _any_vertex_inside(geom_a, geom_b) -> Column:
    """Some part of A has its first vertex inside or on B."""
    return F.exists(
        _c(geom_a)["parts"],
        lambda p: F.exists(
            F.slice(p, 1, 1),
            lambda r: _nonempty(r) & point_in_polygon(geom_b, r[0]["x"], r[0]["y"]),
        ),
    )


@by_name
def polygons_intersect(geom_a, geom_b) -> Column:
    """True when two polygonal geometries share at least one point (boundaries count).

    Either an edge of A touches an edge of B, or, with no edge contact, one shape lies wholly
    inside the other, which a single vertex of each part decides.
    """
    return F.coalesce(
        _any_vertex_inside(geom_a, geom_b) | _any_vertex_inside(geom_b, geom_a) | _any_edge_touch(geom_a, geom_b),
        F.lit(False),
    )
