"""Spatial joins as ordinary equi-joins on grid cells.

The plan is a partition-based spatial join (Patel and DeWitt, SIGMOD 1996) with
reference-point duplicate removal (Dittrich and Seeger, ICDE 2000), written with DataFrame
operations only, so Catalyst and adaptive execution choose broadcast or shuffle, and split
skewed partitions, like for any other join:

1. Both sides are in one coordinate system and carry a bounding box.
2. The indexed side (the polygons) gets the finest of a few grid levels at which its box
   covers at most ``MAX_CELLS`` cells, and one row per such cell. Levels grow by a factor of
   four, so a city block and a block spanning degrees both stay a handful of rows.
3. The probe side gets, for every level in use, one row per cell its box covers (one cell per
   level for a point). A probe too wide for that, such as a faulty shape across whole degrees, meets
   the polygons of finer levels in cells of one of ``WIDE_LEVELS``, where every polygon is listed too.
4. Equi-join on (keys, level, cell), keep pairs whose boxes overlap (closed comparisons, so
   touching counts), and keep a pair only in the cell holding the reference point
   (max of the xmins, max of the ymins). Each pair is then produced once, without a
   ``distinct``, so repeated input rows keep their multiplicity.
5. The caller applies the exact predicate to what is left.

No pair is ever formed outside a shared cell, so the plan holds no cartesian product or
nested-loop join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift import session
from terrasift.operators.bitmaps import possible_matches

MAX_CELLS = 16
# Points are expanded to every grid level before they are broadcast, so they take some ten times their files' size.
POINT_BYTES = 8 << 20
# Level 0 cells are 250 m: a city block covers a few of them and a dense cell holds tens of
# buildings, so few candidate pairs fail the box test. Level k has cells of
# DEFAULT_CELL * 4**k, up to 4,096 km for the largest northern blocks.
DEFAULT_CELL = 250.0  # metres, in a projected system
LEVELS = 8
GROWTH = 4.0
WIDE_LEVELS = (3, 5, LEVELS - 1)


def cell_size(level, base: float) -> Column:
    return F.lit(base) * F.pow(F.lit(GROWTH), level.cast("double") if isinstance(level, Column) else F.lit(float(level)))


def _span(lo, hi, size) -> Column:
    return F.floor(hi / size) - F.floor(lo / size) + 1


def fit_level(bbox, base: float = DEFAULT_CELL, levels: int = LEVELS) -> Column:
    """The finest level at which a box covers at most ``MAX_CELLS`` cells (top level otherwise)."""
    b = F.col(bbox) if isinstance(bbox, str) else bbox
    out = F.lit(levels - 1)
    for k in reversed(range(levels - 1)):
        s = base * GROWTH**k
        n = _span(b["xmin"], b["xmax"], F.lit(s)) * _span(b["ymin"], b["ymax"], F.lit(s))
        out = F.when(n <= MAX_CELLS, F.lit(k)).otherwise(out)
    return out


def box_cells(bbox, level, base: float = DEFAULT_CELL, label: int | None = None) -> Column:
    """``array<struct<level, cx, cy>>`` of the cells a box covers at ``level``, which they call ``label`` if given."""
    b = F.col(bbox) if isinstance(bbox, str) else bbox
    lvl = level if isinstance(level, Column) else F.lit(level)
    s = cell_size(lvl, base)
    xs = F.sequence(F.floor(b["xmin"] / s), F.floor(b["xmax"] / s))
    ys = F.sequence(F.floor(b["ymin"] / s), F.floor(b["ymax"] / s))
    name = lvl if label is None else F.lit(label)
    return F.flatten(
        F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(name.alias("level"), cx.alias("cx"), cy.alias("cy"))))
    )


def _overlap(a: Column, b: Column) -> Column:
    return (a["xmin"] <= b["xmax"]) & (b["xmin"] <= a["xmax"]) & (a["ymin"] <= b["ymax"]) & (b["ymin"] <= a["ymax"])


def _finite_box(bbox: str) -> Column:
    b = F.col(bbox)
    parts = [b[k] for k in ("xmin", "ymin", "xmax", "ymax")]
    out = b.isNotNull()
    for p in parts:
        out = out & p.isNotNull() & ~F.isnan(p) & (F.abs(p) < F.lit(float("inf")))
    return out


def _all_cells(options: list[Column]) -> Column:
    return F.flatten(F.filter(F.array(*options), lambda cells: cells.isNotNull()))


def _wide_cells(bbox: str, level: int, base: float) -> Column:
    return box_cells(bbox, level, base, level + LEVELS)


def _indexed_cells(bbox: str, base: float, points: bool) -> Column:
    own = fit_level(bbox, base)
    wide = [] if points else [F.when(own < w, _wide_cells(bbox, w, base)) for w in WIDE_LEVELS]
    return _all_cells([box_cells(bbox, own, base), *wide])


def _probe_cells(bbox: str, levels: Sequence[int], base: float, keys, levels_by_key: dict | None) -> Column:
    """A probe's cells at ``levels``; of a wide one, only those from its wide level (``_wide``) upwards, and its wide cells."""
    wide, options = F.col("_wide"), []
    for k in levels:
        keep = wide.isNull() | (wide <= k)
        if levels_by_key and keys:
            users = [key for key, used in levels_by_key.items() if k in used]
            keep = keep & (F.col(keys[0]).isin(*users) if users else F.lit(False))
        options.append(F.when(keep, box_cells(bbox, k, base)))
    return _all_cells([*options, *[F.when(wide == w, _wide_cells(bbox, w, base)) for w in WIDE_LEVELS]])


def _wide_level(bbox: str, finest: int, base: float) -> Column:
    """The first of ``WIDE_LEVELS`` at which a box covers few cells, null when it does at ``finest`` already."""
    fit, out = fit_level(bbox, base), F.lit(WIDE_LEVELS[-1])
    for w in reversed(WIDE_LEVELS[:-1]):
        out = F.when(fit <= w, F.lit(w)).otherwise(out)
    return F.when(fit > finest, out)


def grid_join(
    probe: DataFrame,
    probe_bbox: str,
    indexed: DataFrame,
    indexed_bbox: str,
    *,
    keys: Sequence[str] = (),
    base: float = DEFAULT_CELL,
    levels: Sequence[int] | None = None,
    levels_by_key: dict | None = None,
    broadcast_indexed: bool = False,
    broadcast_probe: bool = False,
    points: bool = False,
    parts: bool = False,
    filtered: str | None = None,
) -> DataFrame:
    """Candidate pairs whose boxes overlap, each pair once.

    ``probe`` and ``indexed`` must have disjoint column names apart from ``keys``, extra
    equality keys such as the region. ``levels`` lists the indexed side's levels in use when
    known (a small, bounded list); otherwise the probe side is expanded to every level.
    ``levels_by_key`` narrows that per value of the first key: a probe row is expanded only to
    the levels the indexed rows with its key use. ``broadcast_indexed`` and ``broadcast_probe`` are
    for a caller that has measured that side and found it small. ``points`` says that no probe is wide. With ``parts``,
    ``probe_bbox`` is an array of boxes, one for each part of the probe: parts that lie far apart then meet only the
    polygons near each of them, not all those in between. Of the ``filtered`` side, ``"probe"`` or ``"indexed"``, only cells that the other side may have are shuffled; the other
    side is then read twice. Rows with a null or non-finite box
    never match.
    """
    probe_levels = list(levels) if levels is not None else list(range(LEVELS))
    # Rows without a finite box get no cell. It is a conditional and an outer explode, then a
    # filter on the generated cell: a filter on the box itself, or the one Catalyst infers for
    # a plain explode, would be pushed below the decoder's projection and decode twice.
    ix = indexed.withColumn(
        "_cell",
        F.explode_outer(F.when(_finite_box(indexed_bbox), _indexed_cells(indexed_bbox, base, points))),
    )
    boxes = probe_bbox
    if parts:
        probe, probe_bbox = probe.select("*", F.posexplode_outer(boxes).alias("_at", "_part_box")), "_part_box"
    pr = probe.withColumn("_wide", _wide_level(probe_bbox, min(probe_levels), base)).withColumn(
        "_cell", F.explode_outer(F.when(_finite_box(probe_bbox), _probe_cells(probe_bbox, probe_levels, base, keys, levels_by_key)))
    )
    ix = ix.filter(F.col("_cell").isNotNull())
    pr = pr.filter(F.col("_cell").isNotNull())
    ix = ix.select("*", F.col("_cell.level").alias("_level"), F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy")).drop("_cell")
    pr = pr.select("*", F.col("_cell.level").alias("_level"), F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy")).drop("_cell", "_wide")
    cell = [*keys, "_level", "_cx", "_cy"]
    if filtered == "probe":
        pr = possible_matches(pr, ix, *cell)
    elif filtered == "indexed":
        ix = possible_matches(ix, pr, *cell)
    pr = F.broadcast(pr) if broadcast_probe else pr
    joined = pr.join(F.broadcast(ix) if broadcast_indexed else ix, on=cell, how="inner")
    s = cell_size(F.col("_level") % LEVELS, base)
    ref_x = F.greatest(F.col(f"{probe_bbox}.xmin"), F.col(f"{indexed_bbox}.xmin"))
    ref_y = F.greatest(F.col(f"{probe_bbox}.ymin"), F.col(f"{indexed_bbox}.ymin"))
    kept = joined.filter(
        _overlap(F.col(probe_bbox), F.col(indexed_bbox))
        & (F.floor(ref_x / s) == F.col("_cx"))
        & (F.floor(ref_y / s) == F.col("_cy"))
    )
    if parts:  # a pair belongs to the first part that gives it
        earlier = F.exists(F.slice(boxes, F.lit(1), F.col("_at")), lambda b: F.coalesce(_overlap(b, F.col(indexed_bbox)), F.lit(False)))
        kept = kept.filter((F.col("_at") == 0) | ~earlier).drop("_at", "_part_box")
    return kept.drop("_level", "_cx", "_cy")


def grid_join_of_points(points: DataFrame, point_box: str, polygons: DataFrame, polygon_box: str) -> DataFrame:
    """``grid_join`` for points that are few beside the polygons.

    The points are written once. When their files are small, every task gets them all, and no polygon is shuffled;
    otherwise only polygons with a point nearby are.
    """
    spark = points.sparkSession
    path = session.run_folder(spark, "points")
    written = session.materialize(points, path)
    few = session.stage_bytes(spark, path) <= POINT_BYTES
    return grid_join(written, point_box, polygons, polygon_box, points=True, broadcast_probe=few, filtered=None if few else "indexed")


def late_shape_join(probe: DataFrame, probe_bbox: str, indexed: DataFrame, indexed_bbox: str, indexed_key: str, keys: Sequence[str], **options) -> DataFrame:
    """``grid_join`` for two sides too large to broadcast.

    Of the polygons, only key and box are repeated per cell; the other columns, shapes among them, are attached to the
    pairs that survive. Rows with equal ``indexed_key`` must be equal: they have one pair in the first phase, and all their
    pairs in the result. Probes are read once and travel whole, so they should come without columns that can be derived
    again from a pair. Those that can't be in a pair are left out before the shuffle.
    """
    thin = indexed.select(*keys, indexed_key, indexed_bbox).distinct()
    pairs = grid_join(probe, probe_bbox, thin, indexed_bbox, keys=keys, filtered="probe", **options)
    return pairs.drop(indexed_bbox).join(indexed, [*keys, indexed_key])
