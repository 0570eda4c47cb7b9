"""5-degree building tiles: names, covers and server file names, as built-in column functions.

Two covers exist:

* ``legacy`` reproduces the naming the download server's tile plan was first made with: for
  every whole degree from ``trunc(min)`` to ``trunc(max) + 1`` on each axis (truncation goes
  toward zero), the tile ``N{floor(lat/5)*5:02d}_W{abs(floor(lon/5)*5):03d}``. It always
  says N and W, adds tiles to the north and east, and can miss the true tile to the west or,
  below the equator, to the south.
* ``exact`` takes every tile from ``floor(min/5)*5`` to ``floor(max/5)*5`` on each axis and
  names it with its true hemisphere letters, e.g. ``N45_W075``, ``S15_W175``, ``N10_E140``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TILE_DEGREES = 5

# The six tiles the size estimate counts as major urban areas.
URBAN_TILES = ["N45_W075", "N40_W075", "N40_W080", "N45_W080", "N45_W085", "N40_W085"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def snap(v) -> Column:
    """South or west edge of the 5-degree band holding ``v``."""
    return (F.floor(_c(v) / TILE_DEGREES) * TILE_DEGREES).cast("int")


def legacy_name(lat, lon) -> Column:
    """Legacy name of the tile holding the whole-degree point (lat, lon)."""
    return F.format_string("N%02d_W%03d", snap(lat), F.abs(snap(lon)))


def exact_name(south, west) -> Column:
    """Hemisphere-correct name of the tile with south-west corner (south, west)."""
    s, w = _c(south), _c(west)
    return F.format_string(
        "%s%02d_%s%03d",
        F.when(s >= 0, F.lit("N")).otherwise(F.lit("S")),
        F.abs(s),
        F.when(w < 0, F.lit("W")).otherwise(F.lit("E")),
        F.abs(w),
    )


def exact_as_legacy(south, west) -> Column:
    """An exact tile in legacy spelling: N + south with its sign, _W + abs(west)."""
    return F.format_string("N%02d_W%03d", _c(south), F.abs(_c(west)))


def legacy_cover(min_lon, min_lat, max_lon, max_lat) -> Column:
    """Distinct legacy tile names for a box, sampled at whole degrees."""
    lats = F.sequence(_c(min_lat).cast("long"), _c(max_lat).cast("long") + 1)
    lons = F.sequence(_c(min_lon).cast("long"), _c(max_lon).cast("long") + 1)
    return F.array_distinct(F.flatten(F.transform(lats, lambda la: F.transform(lons, lambda lo: legacy_name(la, lo)))))


def exact_cover(min_lon, min_lat, max_lon, max_lat) -> Column:
    """``array<struct<south, west>>`` of every tile the box touches."""
    step = F.lit(TILE_DEGREES)
    souths = F.sequence(snap(min_lat), snap(max_lat), step)
    wests = F.sequence(snap(min_lon), snap(max_lon), step)
    return F.flatten(
        F.transform(souths, lambda s: F.transform(wests, lambda w: F.struct(s.alias("south"), w.alias("west"))))
    )


def tile_key(south, west) -> Column:
    """One integer per exact tile: ``south * 1000 + west + 500``."""
    return (_c(south) * 1000 + _c(west) + 500).cast("int")


def legacy_filename(tile) -> Column:
    """Server file name of a legacy tile: N45_W075 -> w075_n50_w070_n45.geojson.

    With s the number after N and w the number after W: w{w:03d}_n{s+5:02d}_w{w-5:03d}_n{s:02d}.
    Negative numbers keep their sign inside the width (N-15_W170 -> w170_n-10_w165_n-15).
    """
    t = _c(tile)
    s = F.regexp_extract(t, r"^N(-?\d+)_W", 1).cast("int")
    w = F.regexp_extract(t, r"_W(-?\d+)$", 1).cast("int")
    return F.format_string("w%03d_n%02d_w%03d_n%02d.geojson", w, s + 5, w - 5, s)


def _lon_part(v) -> Column:
    return F.when(v <= 0, F.format_string("w%03d", F.abs(v))).otherwise(F.format_string("e%03d", v))


def _lat_part(v) -> Column:
    return F.when(v >= 0, F.format_string("n%02d", v)).otherwise(F.format_string("s%02d", F.abs(v)))


def exact_filename(south, west) -> Column:
    """File name of an exact tile: west edge, north edge, east edge, south edge."""
    s, w = _c(south), _c(west)
    return F.concat(_lon_part(w), F.lit("_"), _lat_part(s + 5), F.lit("_"), _lon_part(w + 5), F.lit("_"), _lat_part(s), F.lit(".geojson"))


def is_urban(tile) -> Column:
    return _c(tile).isin(URBAN_TILES)


def format_size(nbytes) -> Column:
    """Readable size: GB of 1024**3 bytes from one GB up, otherwise MB of 1024**2; two decimals, half up."""
    b = _c(nbytes).cast("long")

    def rounded(unit: int, name: str) -> Column:
        # Hundredths in whole numbers, so that the value is rounded once.
        hundredths = F.floor((200 * b.cast("decimal(38,0)") + unit) / F.lit(2 * unit).cast("decimal(38,0)")).cast("long")
        return F.format_string(f"%d.%02d {name}", F.floor(hundredths / 100), hundredths % 100)

    return F.when(b >= 1024**3, rounded(1024**3, "GB")).otherwise(rounded(1024**2, "MB"))
