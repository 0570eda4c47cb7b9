"""Coordinate reference systems as built-in Spark math over geometry vertices.

Supported EPSG codes:

* 4326 — WGS 84 longitude and latitude in degrees.
* 4269 — NAD83 degrees, treated as equal to 4326 (they differ by about 1–2 m).
* 5070 — NAD83 / Conus Albers: Albers equal-area conic on GRS80, standard parallels 29.5 and
  45.5, origin 23 N 96 W, no false origin.
* 3347 — NAD83 / Statistics Canada Lambert: Lambert conformal conic on GRS80, standard
  parallels 49 and 77, origin 63.390675 N 91°52′ W, false origin (6,200,000, 3,000,000).
* 3857 — spherical Mercator on a sphere of radius 6,378,137 m.

Formulas follow Snyder, *Map Projections: A Working Manual* (USGS Professional Paper 1395,
1987), chapters 7, 14 and 15. Longitudes are always first; the longitude difference from a
central meridian is wrapped to [-180, 180) before projecting.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from terrasift.functions import geometry as G

# Ship this module's functions to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WGS84 = 4326
NAD83 = 4269
CONUS_ALBERS = 5070
CANADA_LAMBERT = 3347
WEB_MERCATOR = 3857
DEGREE_SRIDS = (WGS84, NAD83)
SUPPORTED_SRIDS = (WGS84, NAD83, WEB_MERCATOR, CONUS_ALBERS, CANADA_LAMBERT)

# GRS80 ellipsoid: semi-major axis in metres and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
MERCATOR_RADIUS = 6378137.0


class UnsupportedCRS(ValueError):
    pass


def _lit(v: float) -> Column:
    return F.lit(float(v))


def _either(name: str) -> Callable:
    """A function of a column, or of a NumPy array."""
    of_array, of_column = getattr(np, name), getattr(F, name)
    return lambda v, *rest: (of_array if isinstance(v, np.ndarray) else of_column)(v, *rest)


def _clip(v, low: float, high: float):
    return np.clip(v, low, high) if isinstance(v, np.ndarray) else F.least(F.greatest(v, _lit(low)), _lit(high))


M = SimpleNamespace(
    clip=_clip, **{n: _either(n) for n in "sin cos tan asin atan atan2 log exp sqrt pow radians degrees".split()}
)


def wrap_degrees(d):
    """Wraps a longitude or longitude difference in degrees to [-180, 180)."""
    if isinstance(d, np.ndarray):
        return np.mod(d + 180.0, 360.0) - 180.0
    return F.pmod(d + 180.0, F.lit(360.0)) - 180.0


# A projection is a list of stages. A stage maps the fields of one vertex struct to the
# fields of the next, so every intermediate (a latitude, a radius) is computed once and then
# read by name: written as one nested expression, each reuse would copy its whole subtree.
Stage = Callable[[Column], dict]


@dataclass(frozen=True)
class Albers:
    """Albers equal-area conic on an ellipsoid (Snyder 14-3 to 14-12 and 14-18 to 14-21)."""

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    x0: float = 0.0
    y0: float = 0.0

    def __post_init__(self):
        f = 1.0 / self.inv_f
        e2 = 2 * f - f * f
        e = math.sqrt(e2)

        def m(phi):
            s = math.sin(phi)
            return math.cos(phi) / math.sqrt(1 - e2 * s * s)

        def q(phi):
            s = math.sin(phi)
            return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = m(p1), m(p2)
        q1, q2, q0 = q(p1), q(p2), q(p0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1)
        c = m1 * m1 + n * q1
        object.__setattr__(self, "_e2", e2)
        object.__setattr__(self, "_e", e)
        object.__setattr__(self, "_n", n)
        object.__setattr__(self, "_c", c)
        object.__setattr__(self, "_rho0", self.a * math.sqrt(c - n * q0) / n)
        qp = (1 - e2) * (1 / (1 - e2) - (1 / (2 * e)) * math.log((1 - e) / (1 + e)))
        object.__setattr__(self, "_qp", qp)

    def forward(self) -> list[Stage]:
        e, e2, n = self._e, self._e2, self._n

        def sines(v):
            return {"s": M.sin(M.radians(v["y"])), "dl": wrap_degrees(v["x"] - self.lon0)}

        def radius(v):
            s = v["s"]
            q = (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * M.log((1 - e * s) / (1 + e * s)))
            return {"rho": self.a * M.sqrt(self._c - n * q) / n, "theta": n * M.radians(v["dl"])}

        def plane(v):
            rho, theta = v["rho"], v["theta"]
            return {"x": self.x0 + rho * M.sin(theta), "y": self.y0 + self._rho0 - rho * M.cos(theta)}

        return [sines, radius, plane]

    def inverse(self) -> list[Stage]:
        e, e2, n = self._e, self._e2, self._n

        def polar(v):
            dx = v["x"] - self.x0
            dy = self._rho0 - (v["y"] - self.y0)
            theta = M.atan2(dx, dy) if n > 0 else M.atan2(-dx, -dy)
            return {"rho": M.sqrt(dx * dx + dy * dy), "theta": theta}

        def authalic(v):
            k = v["rho"] * n / self.a
            q = (self._c - k * k) / n
            return {"q": q, "beta": M.asin(M.clip(q / self._qp, -1.0, 1.0)), "theta": v["theta"]}

        def series(v):
            beta = v["beta"]
            e4, e6 = e2 * e2, e2 * e2 * e2
            phi = (
                beta
                + (e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * M.sin(2 * beta)
                + (23 * e4 / 360 + 251 * e6 / 3780) * M.sin(4 * beta)
                + (761 * e6 / 45360) * M.sin(6 * beta)
            )
            return {"phi": phi, "q": v["q"], "theta": v["theta"]}

        def sine(v):
            return {"phi": v["phi"], "s": M.sin(v["phi"]), "q": v["q"], "theta": v["theta"]}

        def newton(v):
            # One Newton step on Snyder 3-16, refining the series start to double precision.
            phi, s, q = v["phi"], v["s"], v["q"]
            w = 1 - e2 * s * s
            step = (w * w) / (2 * M.cos(phi)) * (q / (1 - e2) - s / w + (1 / (2 * e)) * M.log((1 - e * s) / (1 + e * s)))
            return {"phi": phi + step, "q": q, "theta": v["theta"]}

        def degrees(v):
            return {"x": wrap_degrees(M.degrees(v["theta"] / n) + self.lon0), "y": M.degrees(v["phi"])}

        return [polar, authalic, series, sine, newton, sine, newton, degrees]


@dataclass(frozen=True)
class LambertConformal:
    """Lambert conformal conic with two standard parallels on an ellipsoid (Snyder 15-1 to 15-11)."""

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    x0: float = 0.0
    y0: float = 0.0

    def __post_init__(self):
        f = 1.0 / self.inv_f
        e2 = 2 * f - f * f
        e = math.sqrt(e2)

        def m(phi):
            s = math.sin(phi)
            return math.cos(phi) / math.sqrt(1 - e2 * s * s)

        def t(phi):
            s = math.sin(phi)
            return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        if abs(p1 - p2) < 1e-12:
            n = math.sin(p1)
        else:
            n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
        big_f = m(p1) / (n * t(p1) ** n)
        object.__setattr__(self, "_e", e)
        object.__setattr__(self, "_e2", e2)
        object.__setattr__(self, "_n", n)
        object.__setattr__(self, "_f", big_f)
        object.__setattr__(self, "_rho0", self.a * big_f * t(p0) ** n)

    def forward(self) -> list[Stage]:
        e, n = self._e, self._n

        def sines(v):
            phi = M.radians(v["y"])
            return {"phi": phi, "s": M.sin(phi), "dl": wrap_degrees(v["x"] - self.lon0)}

        def radius(v):
            s = v["s"]
            t = M.tan(math.pi / 4 - v["phi"] / 2) / M.pow((1 - e * s) / (1 + e * s), e / 2)
            return {"rho": self.a * self._f * M.pow(t, n), "theta": n * M.radians(v["dl"])}

        def plane(v):
            rho, theta = v["rho"], v["theta"]
            return {"x": self.x0 + rho * M.sin(theta), "y": self.y0 + self._rho0 - rho * M.cos(theta)}

        return [sines, radius, plane]

    def inverse(self) -> list[Stage]:
        e2, n = self._e2, self._n
        sign = 1.0 if n > 0 else -1.0

        def polar(v):
            dx = v["x"] - self.x0
            dy = self._rho0 - (v["y"] - self.y0)
            return {"rho": sign * M.sqrt(dx * dx + dy * dy), "theta": M.atan2(sign * dx, sign * dy)}

        def conformal(v):
            t = M.pow(v["rho"] / (self.a * self._f), 1.0 / n)
            return {"t": t, "chi": math.pi / 2 - 2 * M.atan(t), "theta": v["theta"]}

        def series(v):
            chi = v["chi"]
            e4, e6, e8 = e2 * e2, e2**3, e2**4
            # Series for latitude from the conformal latitude (Snyder 3-5).
            phi = (
                chi
                + (e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360) * M.sin(2 * chi)
                + (7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520) * M.sin(4 * chi)
                + (7 * e6 / 120 + 81 * e8 / 1120) * M.sin(6 * chi)
                + (4279 * e8 / 161280) * M.sin(8 * chi)
            )
            return {"t": v["t"], "phi": phi, "theta": v["theta"]}

        def refine(v):
            # One fixed-point step of Snyder 7-9, which the series start makes converge at once.
            es = self._e * M.sin(v["phi"])
            phi = math.pi / 2 - 2 * M.atan(v["t"] * M.pow((1 - es) / (1 + es), self._e / 2))
            return {"t": v["t"], "phi": phi, "theta": v["theta"]}

        def degrees(v):
            return {"x": wrap_degrees(M.degrees(v["theta"] / n) + self.lon0), "y": M.degrees(v["phi"])}

        return [polar, conformal, series, refine, refine, degrees]


@dataclass(frozen=True)
class SphericalMercator:
    radius: float = MERCATOR_RADIUS

    def forward(self) -> list[Stage]:
        def plane(v):
            return {
                "x": self.radius * M.radians(wrap_degrees(v["x"])),
                "y": self.radius * M.log(M.tan(math.pi / 4 + M.radians(v["y"]) / 2)),
            }

        return [plane]

    def inverse(self) -> list[Stage]:
        def degrees(v):
            return {
                "x": wrap_degrees(M.degrees(v["x"] / self.radius)),
                "y": M.degrees(2 * M.atan(M.exp(v["y"] / self.radius)) - math.pi / 2),
            }

        return [degrees]


PROJECTIONS = {
    CONUS_ALBERS: Albers(GRS80_A, GRS80_INV_F, 29.5, 45.5, 23.0, -96.0),
    CANADA_LAMBERT: LambertConformal(
        GRS80_A, GRS80_INV_F, 49.0, 77.0, 63.390675, -(91 + 52 / 60), 6200000.0, 3000000.0
    ),
    WEB_MERCATOR: SphericalMercator(),
}


def _check(srid: int) -> None:
    if srid not in SUPPORTED_SRIDS:
        raise UnsupportedCRS(f"EPSG:{srid} is not supported; supported: {SUPPORTED_SRIDS}")


def stages(source: int, target: int) -> list[Stage]:
    """The vertex stages from ``source`` to ``target``; empty when no coordinate moves."""
    _check(source)
    _check(target)
    if source == target or (source in DEGREE_SRIDS and target in DEGREE_SRIDS):
        return []
    out: list[Stage] = []
    if source not in DEGREE_SRIDS:
        out += PROJECTIONS[source].inverse()
    if target not in DEGREE_SRIDS:
        out += PROJECTIONS[target].forward()
    return out


def project_arrays(x: np.ndarray, y: np.ndarray, source: int, target: int) -> tuple[np.ndarray, np.ndarray]:
    """The same projection of coordinate arrays; it may differ from the columns' in the last digits."""
    vertex = {"x": x, "y": y}
    with np.errstate(all="ignore"):
        for step in stages(source, target):
            vertex = step(vertex)
    return vertex["x"], vertex["y"]


def apply_stages(ring: Column, steps: list[Stage]) -> Column:
    """Runs the stages over an array of vertex structs, one ``transform`` per stage."""

    def as_struct(step: Stage):
        return lambda v: F.struct(*[c.alias(k) for k, c in step(v).items()])

    for step in steps:
        ring = F.transform(ring, as_struct(step))
    return ring


@G.by_name
def transform_point(x, y, source: int, target: int) -> Column:
    """``struct<x, y>`` of one point projected between two EPSG codes given as literals."""
    x, y = G._c(x), G._c(y)
    point = F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))
    steps = stages(source, target)
    if not steps:
        return point
    return apply_stages(F.array(point), steps)[0]


def transform_xy(x, y, source: int, target: int):
    """Projects coordinate columns between two supported EPSG codes given as literals."""
    p = transform_point(x, y, source, target)
    return p["x"], p["y"]


@G.by_name
def to_crs(geom, source: int, target: int) -> Column:
    """Reprojects every vertex of a geometry column from ``source`` to ``target``."""
    steps = stages(source, target)
    if not steps:
        return G._c(geom)
    g = G._c(geom)
    parts = F.transform(g["parts"], lambda p: F.transform(p, lambda r: apply_stages(r, steps)))
    return F.when(g.isNotNull(), F.struct(g["kind"].alias("kind"), parts.alias("parts")))


@G.by_name
def ensure_crs(geom, source_srid, target: int, sources=SUPPORTED_SRIDS) -> Column:
    """Reprojects rows whose SRID is held in a column; null for unsupported or null SRIDs."""
    src = G._c(source_srid)
    out = None
    for srid in sources:
        branch = to_crs(geom, srid, target)
        out = F.when(src == srid, branch) if out is None else out.when(src == srid, branch)
    return out
