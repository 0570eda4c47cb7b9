"""Geometry column operators written with Spark's built-in and higher-order functions.

A geometry is ``struct<kind: string, parts: array<array<array<struct<x, y>>>>>``: a list of
parts, each a list of rings (the first ring of a polygon is its shell, the rest are holes),
each a list of vertices. A point is one part holding one ring of one vertex. ``x`` is always
longitude or easting. Everything here stays inside the JVM.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def by_name(fn):
    """Reuses the expression a function builds when every argument is a name or a number.

    Large expressions (projections, predicates) take thousands of calls to the JVM to build;
    a Column is an immutable description, so one built for the same column names is shared.
    The cache is keyed by the running JVM, so a new Spark context starts afresh.
    """
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        if not all(isinstance(a, (str, int, float, tuple)) for a in args):
            return fn(*args)
        key = (id(SparkContext._jvm), args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def make_point(x, y) -> Column:
    """A Point geometry at (x, y), longitude first."""
    vertex = F.struct(_c(x).cast("double").alias("x"), _c(y).cast("double").alias("y"))
    return F.struct(F.lit("Point").alias("kind"), F.array(F.array(F.array(vertex))).alias("parts"))


def geometry_type(geom) -> Column:
    return _c(geom)["kind"]


def vertices(geom) -> Column:
    """All vertices of all rings of all parts, closing vertices included."""
    return F.flatten(F.flatten(_c(geom)["parts"]))


def n_vertices(geom) -> Column:
    return F.size(vertices(geom)).cast("int")


def n_parts(geom) -> Column:
    return F.size(_c(geom)["parts"]).cast("int")


def n_holes(geom) -> Column:
    """Interior rings over all parts of a polygonal geometry."""
    return F.aggregate(
        _c(geom)["parts"], F.lit(0), lambda acc, p: acc + F.greatest(F.size(p) - 1, F.lit(0))
    ).cast("int")


def rings_closed(geom) -> Column:
    """True when every ring's first and last vertex are equal."""
    return F.forall(
        F.flatten(_c(geom)["parts"]),
        lambda r: F.when(
            F.size(r) > 0,
            (r[0]["x"] == F.element_at(r, -1)["x"]) & (r[0]["y"] == F.element_at(r, -1)["y"]),
        ).otherwise(F.lit(False)),
    )


def _finite(v) -> Column:
    return ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def finite_vertices(geom) -> Column:
    return F.filter(vertices(geom), lambda v: _finite(v["x"]) & _finite(v["y"]))


def _box(vertex_list: Column) -> Column:
    """The box of a vertex list in one ``aggregate`` pass: the running box is a lambda variable."""
    inf = float("inf")
    start = F.struct(
        F.lit(inf).alias("xmin"), F.lit(inf).alias("ymin"), F.lit(-inf).alias("xmax"), F.lit(-inf).alias("ymax")
    )

    def step(box, v):
        grown = F.struct(
            F.least(box["xmin"], v["x"]).alias("xmin"),
            F.least(box["ymin"], v["y"]).alias("ymin"),
            F.greatest(box["xmax"], v["x"]).alias("xmax"),
            F.greatest(box["ymax"], v["y"]).alias("ymax"),
        )
        return F.when(_finite(v["x"]) & _finite(v["y"]), grown).otherwise(box)

    return F.aggregate(vertex_list, start, step, lambda box: F.when(box["xmin"] <= box["xmax"], box))


@by_name
def bounds(geom) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` over the finite vertices; null when there are none."""
    return _box(vertices(geom))


@by_name
def part_bounds(geom) -> Column:
    """The ``bounds`` of each part, as an array."""
    return F.transform(_c(geom)["parts"], lambda part: _box(F.flatten(part)))


def map_vertices(geom, fn) -> Column:
    """Applies ``fn(x, y) -> (x', y')`` to every vertex, keeping the structure."""
    g = _c(geom)

    def vertex(v):
        nx, ny = fn(v["x"], v["y"])
        return F.struct(nx.alias("x"), ny.alias("y"))

    parts = F.transform(g["parts"], lambda p: F.transform(p, lambda r: F.transform(r, vertex)))
    return F.when(g.isNotNull(), F.struct(g["kind"].alias("kind"), parts.alias("parts")))


def first_point(geom) -> Column:
    """The first vertex of a geometry, as ``struct<x, y>``; null when it has none."""
    return F.try_element_at(vertices(geom), F.lit(1))


def _ring_area2(r) -> Column:
    """Twice the signed shoelace area of a ring (closing edge included).

    Vertices are taken relative to the first: products of projected coordinates in the
    millions would lose the digits that a small building's area needs.
    """
    n = F.size(r)
    r = F.transform(r, lambda v: F.struct((v["x"] - r[0]["x"]).alias("x"), (v["y"] - r[0]["y"]).alias("y")))
    total = F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0.0),
        lambda acc, i: acc
        + r[i]["x"] * r[F.pmod(i + 1, n)]["y"]
        - r[F.pmod(i + 1, n)]["x"] * r[i]["y"],
    )
    return F.when(n > 0, total).otherwise(F.lit(0.0))


def planar_area(geom) -> Column:
    """Planar area of a polygonal geometry: each shell minus its holes, summed over parts."""
    g = _c(geom)
    return F.aggregate(
        g["parts"],
        F.lit(0.0),
        lambda acc, p: acc
        + F.aggregate(
            F.transform(p, lambda r, i: F.when(i == 0, F.abs(_ring_area2(r))).otherwise(-F.abs(_ring_area2(r)))),
            F.lit(0.0),
            lambda a2, v: a2 + v,
        )
        / 2,
    )
