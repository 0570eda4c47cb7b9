"""Faults of polygon rings: too few vertices, not closed, or crossing themselves.

Rings are judged one by one, in the coordinates given and without rounding: where floating point
can't settle on which side of an edge a vertex lies, exact fractions do.
"""

from __future__ import annotations

import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORT, OPEN, CROSSING = "short", "open", "crossing"
# Bound on the relative rounding error of the product difference in ``side``.
ROUNDING = 4e-16


def side(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """1, 0 or -1 as each point ``c`` lies left of, on or right of the line from ``a`` to ``b``."""
    a, b, c = np.broadcast_arrays(a, b, c)
    left = (a[:, 0] - c[:, 0]) * (b[:, 1] - c[:, 1])
    right = (a[:, 1] - c[:, 1]) * (b[:, 0] - c[:, 0])
    out = np.sign(left - right)
    for i in np.flatnonzero(np.abs(left - right) < ROUNDING * (np.abs(left) + np.abs(right))):
        (ax, ay), (bx, by), (cx, cy) = ([Fraction(float(v)) for v in p[i]] for p in (a, b, c))
        exact = (ax - cx) * (by - cy) - (ay - cy) * (bx - cx)
        out[i] = (exact > 0) - (exact < 0)
    return out


def crosses_itself(ring: np.ndarray) -> bool:
    """Whether edges of the closed ring meet elsewhere than neighbours do at their common vertex."""
    closed = np.concatenate([ring, ring[:1]])
    points = closed[np.concatenate([[True], (closed[1:] != closed[:-1]).any(axis=1)])]
    start, end = points[:-1], points[1:]
    n = len(start)
    if n < 2:
        return False
    after = np.roll(end, -1, axis=0)
    back = ((start - end) * (after - end)).sum(axis=1) > 0
    if back.any() and (side(start[back], end[back], after[back]) == 0).any():
        return True
    low, high = np.minimum(start, end), np.maximum(start, end)
    for i in range(n - 2):
        others = np.arange(i + 2, n - (i == 0))
        others = others[((low[others] <= high[i]) & (low[i] <= high[others])).all(axis=1)]
        if not len(others):
            continue
        a, b, c, d = start[i : i + 1], end[i : i + 1], start[others], end[others]
        if ((side(a, b, c) * side(a, b, d) <= 0) & (side(c, d, a) * side(c, d, b) <= 0)).any():
            return True
    return False


def faults(ring: np.ndarray) -> list[str]:
    """The faults of one ring, given as rows of x and y."""
    found = []
    if len(ring) and (ring[0] != ring[-1]).any():
        found.append(OPEN)
    if len(ring) < 4:
        found.append(SHORT)
    elif crosses_itself(ring):
        found.append(CROSSING)
    return found


@F.arrow_udf(T.ArrayType(T.StringType()))
def _ring_faults(shapes: pa.Array) -> pa.Array:
    kinds, parts = shapes.field("kind"), shapes.field("parts")
    out = []
    for kind, own in zip(kinds, parts, strict=True):
        found: set[str] = set()
        if kind.as_py() in ("Polygon", "MultiPolygon") and own.is_valid:
            for ring in own.values.flatten() if len(own) else ():
                xy = ring.values
                found.update(faults(np.column_stack([xy.field("x").to_numpy(), xy.field("y").to_numpy()])))
        out.append(sorted(found))
    return pa.array(out, pa.list_(pa.string()))


def ring_faults(shape) -> Column:
    """Sorted distinct faults of all rings of a decoded polygon; empty for a null or other shape."""
    return _ring_faults(F.col(shape) if isinstance(shape, str) else shape)
