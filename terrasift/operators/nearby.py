"""A first look at shapes: which of them may touch a polygon, told from their bytes alone.

Most buildings are far from every school block. Each polygon marks the grid cells that its box covers in a bitmap of
fixed size. A shape whose box, projected with NumPy, lies in no marked cell is left out before it is decoded, projected
or shuffled. The test never loses a match: boxes get a margin for the last digits, wide shapes always pass, and two
cells that share a bit only let more shapes through. What passes goes on to the exact join.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.functions.crs import SUPPORTED_SRIDS, project_arrays
from terrasift.functions.wkb import part_vertices
from terrasift.operators.spatial_join import DEFAULT_CELL, GROWTH, LEVELS, box_cells

# Ship this module's functions to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 1 << 27  # 16 MB
BUCKET = 1 << 15  # bits in one value of Spark's bitmap functions


def _place(code, cx, cy, modulo: Callable):
    """A cell's bit. Neighbouring cells never share one."""
    return modulo(code * 83492791 + modulo(cx, BITS) * 73856093 + modulo(cy, BITS) * 19349663, BITS)


def marked_cells(polygons: DataFrame, bbox: str, levels: dict[str, list[int]]) -> np.ndarray:
    """The bitmap of the cells that the polygons' boxes cover at their ``level``, apart for each ``region``."""
    region = F.array_position(F.array(*[F.lit(r) for r in sorted(levels)]), F.col("region"))
    cells = polygons.select(region.alias("r"), F.explode(box_cells(bbox, F.col("level"))).alias("c"))
    place = _place(F.col("r") * LEVELS + F.col("c.level"), F.col("c.cx"), F.col("c.cy"), lambda a, b: F.pmod(a, F.lit(b))) + 1
    buckets = cells.groupBy(F.bitmap_bucket_number(place).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for r in buckets.collect():  # at most BITS / BUCKET rows
        at = (r["n"] - 1) * BUCKET // 8
        out[at : at + BUCKET // 8] = np.frombuffer(r["bits"], np.uint8)
    return out


def _part_boxes(x: np.ndarray, y: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Lowest x and y and highest x and y of each part, over its finite vertices, with a margin."""
    lost = ~(np.isfinite(x) & np.isfinite(y))
    x, y = np.where(lost, np.nan, x), np.where(lost, np.nan, y)
    low, high = ([f.reduceat(v, starts) for v in (x, y)] for f in (np.fmin, np.fmax))
    return [v + sign * (1e-3 + 1e-9 * np.abs(v)) for sign, box in ((-1, low), (1, high)) for v in box]


def _near(boxes: list[np.ndarray], bits: np.ndarray, region: int, levels: list[int]) -> np.ndarray:
    """Whether each box lies in a marked cell; true for one wider than a cell."""
    known = np.isfinite(boxes[0])
    out = np.zeros(len(known), bool)
    for level in levels:
        cells = [np.floor(np.where(known, v, 0.0) / (DEFAULT_CELL * GROWTH**level)) for v in boxes]
        out |= (cells[2] - cells[0] > 1) | (cells[3] - cells[1] > 1) | (np.abs(cells).max(axis=0) > 1e15)
        west, south, east, north = (np.clip(c, -1e15, 1e15).astype(np.int64) for c in cells)
        for cx, cy in ((west, south), (west, north), (east, south), (east, north)):
            place = _place(region * LEVELS + level, cx, cy, np.mod)
            out |= (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
    return out & known


def near_regions(spark, bits: np.ndarray, levels: dict[str, list[int]], srids: dict[str, int]) -> Callable[[str, str], Column]:
    """A function of a WKB and an EPSG column: the regions of which the shape may touch a polygon, an array.

    ``bits`` are ``marked_cells`` in each region's system ``srids``, and ``levels`` the grid levels in use there.
    """
    shared = spark.sparkContext.broadcast(bits)
    regions = sorted(levels)

    def find(shapes: pa.Array, srid: pa.Array) -> pa.Array:
        xy, starts, rows = part_vertices(shapes)
        hits = np.zeros((len(shapes), len(regions)), bool)
        if len(starts):
            systems = srid.fill_null(0).to_numpy(zero_copy_only=False)[rows]
            of_vertex = np.repeat(systems, np.diff(starts, append=len(xy)))
            for i, r in enumerate(regions):
                x, y = np.full(len(xy), np.nan), np.full(len(xy), np.nan)
                for s in set(np.unique(systems).tolist()) & set(SUPPORTED_SRIDS):
                    of = of_vertex == s
                    x[of], y[of] = project_arrays(xy[of, 0], xy[of, 1], s, srids[r])
                hits[rows[_near(_part_boxes(x, y, starts), shared.value, i + 1, levels[r])], i] = True
        offsets = np.concatenate([[0], np.cumsum(hits.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.array(regions, object)[np.nonzero(hits)[1]], pa.string()))

    # Non-deterministic only in name, so that Catalyst doesn't run it twice for a row.
    return F.arrow_udf(find, "array<string>").asNondeterministic()
