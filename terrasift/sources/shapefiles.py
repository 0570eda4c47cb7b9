"""Shapefiles (ESRI Shapefile Technical Description, 1998) with their .shx, .dbf, .prj and .cpg.

One task per file reads only its headers and index and gives out ranges of records of about ``RANGE_BYTES``; these
ranges are then read anywhere. A record's attributes are found by its place, since all of a .dbf have one length.
Files are opened where they lie, on a local disk or on any file system that Arrow knows.

A file that is shorter than its header says, or holds a record that can't be read, yields an error row.
"""

from __future__ import annotations

import io
import json
import re
import struct
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURE_SCHEMA = "source_file string, feature_index long, properties string, srid int, geometry binary, error string"
FEATURE_COLUMNS = ["source_file", "feature_index", "properties", "srid", "geometry", "error"]
RANGE_SCHEMA = "path string, first long, start long, stop long, srid int, encoding string, dbf string, error string"
RANGE_BYTES = 16 << 20
HEADER_BYTES = 100
BATCH_ROWS = 10_000

# Names of coordinate systems as they appear in .prj files, and their EPSG codes.
PRJ_NAMES = {
    "GCS_WGS_1984": 4326,
    "GCS_North_American_1983": 4269,
    "NAD_1983_Contiguous_USA_Albers": 5070,
    "NAD83_Conus_Albers": 5070,
    "NAD_1983_Statistics_Canada_Lambert": 3347,
    "NAD83_Statistics_Canada_Lambert": 3347,
    "WGS_1984_Web_Mercator_Auxiliary_Sphere": 3857,
}


def prj_srid(text: str | None) -> int | None:
    """EPSG code of a .prj text: an AUTHORITY entry, else the outermost system's name."""
    if not text:
        return None
    m = re.findall(r'AUTHORITY\["EPSG",\s*"?(\d+)"?\]', text)
    if m:
        return int(m[-1])
    name = re.match(r'\s*(?:PROJCS|GEOGCS)\["([^"]+)"', text)
    if not name:
        return None
    key = name.group(1).replace(" ", "_").replace("/", "").replace("__", "_")
    return PRJ_NAMES.get(key)


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _open(path: str) -> io.BufferedReader:
    files, place = _located(path)
    return io.BufferedReader(files.open_input_file(place), 1 << 20)


def _sidecar(shp: str, ending: str) -> str | None:
    for e in (ending, ending.upper()):
        path = shp[: -len(".shp")] + e
        files, place = _located(path)
        if files.get_file_info(place).type == fs.FileType.File:
            return path
    return None


def _text(path: str | None) -> str | None:
    if path is None:
        return None
    with _open(path) as f:
        return f.read().decode("latin-1").strip()


def _record_starts(shp: str, size: int) -> tuple[list[int], list[int]]:
    """Places and record numbers at which ranges begin; only the first record when no sound index exists."""
    shx = _sidecar(shp, ".shx")
    if shx is None:
        return [HEADER_BYTES], [0]
    with _open(shx) as f:
        index = np.frombuffer(f.read()[HEADER_BYTES:], ">i4")
    # Offsets and lengths count 16-bit words; a length leaves out the record's own header of 8 bytes.
    offset, length = (2 * index[k::2].astype("int64") for k in (0, 1))
    ends = offset + length + 8
    if not len(offset) or offset[0] != HEADER_BYTES or (ends[:-1] != offset[1:]).any() or ends[-1] != size:
        return [HEADER_BYTES], [0]
    first = np.unique(np.searchsorted(offset, np.arange(HEADER_BYTES, size, RANGE_BYTES)))
    first = first[first < len(offset)]
    return offset[first].tolist(), first.tolist()


def _ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in RANGE_SCHEMA.split(", ")]
    for paths in batches:
        for path in paths["path"]:
            try:
                with _open(path) as f:
                    head = f.read(HEADER_BYTES)
                    size = f.seek(0, io.SEEK_END)
                if len(head) < HEADER_BYTES or struct.unpack_from(">i", head)[0] != 9994:
                    raise ValueError("not a shapefile")
                if size < 2 * struct.unpack_from(">i", head, 24)[0]:
                    raise ValueError("the file is cut off")
                starts, first = _record_starts(path, size)
                srid, encoding = prj_srid(_text(_sidecar(path, ".prj"))), _text(_sidecar(path, ".cpg")) or "latin-1"
                rows = [(path, n, a, b, srid, encoding, _sidecar(path, ".dbf"), None) for n, a, b in zip(first, starts, [*starts[1:], size])]
            except Exception as e:
                rows = [(path, None, None, None, None, None, None, f"{type(e).__name__}: {e}")]
            yield pd.DataFrame(rows, columns=columns)


def _ring(points: list) -> bytes:
    return struct.pack("<I", len(points)) + np.asarray(points, "<f8").tobytes()


def _signed_area2(xy: list) -> float:
    return sum(xy[i][0] * xy[i + 1][1] - xy[i + 1][0] * xy[i][1] for i in range(len(xy) - 1))


def _ring_holds(ring: list, point: tuple) -> bool:
    """Whether a ray from the point to the right crosses the ring an odd number of times."""
    x, y = point
    crossed = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            crossed = not crossed
    return crossed


def _polygons(rings: list[list]) -> list[list]:
    """Shells, each with its holes: a hole joins the smallest shell around it, in whatever order rings come.

    A shell runs clockwise (negative signed area), a hole the other way. A hole that no shell
    holds is taken as a shell.
    """
    shells = [[r] for r in rings if _signed_area2(r) <= 0]
    for hole in (r for r in rings if _signed_area2(r) > 0):
        around = [s for s in shells if 2 * sum(_ring_holds(s[0], p) for p in hole) > len(hole)]
        if around:
            min(around, key=lambda s: abs(_signed_area2(s[0]))).append(hole)
        else:
            shells.append([hole])
    return shells


def _shape_wkb(content: bytes) -> bytes | None:
    (shape_type,) = struct.unpack_from("<i", content, 0)
    if shape_type == 0:
        return None
    if shape_type in (1, 11, 21):
        x, y = struct.unpack_from("<dd", content, 4)
        return struct.pack("<BIdd", 1, 1, x, y)
    if shape_type in (8, 18, 28):
        (n,) = struct.unpack_from("<i", content, 36)
        pts = struct.unpack_from(f"<{2 * n}d", content, 40)
        return struct.pack("<BII", 1, 4, n) + b"".join(struct.pack("<BIdd", 1, 1, pts[2 * i], pts[2 * i + 1]) for i in range(n))
    if shape_type in (3, 13, 23, 5, 15, 25):
        n_parts, n_points = struct.unpack_from("<ii", content, 36)
        starts = list(struct.unpack_from(f"<{n_parts}i", content, 44)) + [n_points]
        flat = struct.unpack_from(f"<{2 * n_points}d", content, 44 + 4 * n_parts)
        rings = [[(flat[2 * i], flat[2 * i + 1]) for i in range(starts[k], starts[k + 1])] for k in range(n_parts)]
        if shape_type in (3, 13, 23):
            lines = [struct.pack("<BI", 1, 2) + _ring(r) for r in rings]
            return lines[0] if len(lines) == 1 else struct.pack("<BII", 1, 5, len(lines)) + b"".join(lines)
        polys = _polygons(rings)
        body = [struct.pack("<BII", 1, 3, len(p)) + b"".join(_ring(r) for r in p) for p in polys]
        return body[0] if len(body) == 1 else struct.pack("<BII", 1, 6, len(body)) + b"".join(body)
    raise ValueError(f"unsupported shape type {shape_type}")


def _value(text: str, kind: str, decimals: int):
    if kind == "L":
        return None if text in ("", "?") else text in ("Y", "y", "T", "t")
    if kind not in "NF":
        return text
    try:
        return (int(text) if decimals == 0 and "." not in text else float(text)) if text else None
    except ValueError:
        return None


def _attributes(path: str | None, encoding: str, first: int) -> Iterator[dict]:
    """The attributes of each record from the given one on."""
    if path is None:
        while True:
            yield {}
    with _open(path) as f:
        header, record = struct.unpack_from("<HH", f.read(32), 8)
        fields = []
        while (d := f.read(32)) and d[0] != 0x0D:
            fields.append((d[:11].split(b"\x00")[0].decode("ascii", "replace"), chr(d[11]), d[16], d[17]))
        f.seek(header + first * record)
        while len(row := f.read(record)) == record:
            out, at = {}, 1
            for name, kind, size, decimals in fields:
                out[name] = _value(row[at : at + size].decode(encoding, "replace").strip(), kind, decimals)
                at += size
            yield out
    raise ValueError("attributes are missing")


def _records(r) -> Iterator[tuple]:
    attributes = _attributes(r.dbf, r.encoding, int(r.first))
    srid = None if pd.isna(r.srid) else int(r.srid)
    with _open(r.path) as f:
        at, index = f.seek(int(r.start)), int(r.first)
        while at < r.stop:
            head = f.read(8)
            size = 2 * struct.unpack(">ii", head)[1] if len(head) == 8 else 0
            content = f.read(size)
            if len(head) < 8 or len(content) < size:
                raise ValueError("truncated record")
            yield r.path, index, json.dumps(next(attributes), sort_keys=True, default=str), srid, _shape_wkb(content), None
            at, index = at + 8 + size, index + 1


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ranges in batches:
        for r in ranges.itertuples():
            rows = []
            try:
                if r.error is not None:
                    raise ValueError(r.error)
                for row in _records(r):
                    rows.append(row)
                    if len(rows) >= BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=FEATURE_COLUMNS)
                        rows = []
            except Exception as e:
                rows = [(r.path, None, None, None, None, r.error or f"{type(e).__name__}: {e}")]
            if rows:
                yield pd.DataFrame(rows, columns=FEATURE_COLUMNS)


def read_shapefiles(files: DataFrame) -> DataFrame:
    """Feature rows of every shapefile in ``files`` (a ``path`` column), and an error row for each range that fails."""
    tasks = files.sparkSession.sparkContext.defaultParallelism
    ranges = files.select("path").repartition(tasks, "path").mapInPandas(_ranges, RANGE_SCHEMA)
    return ranges.repartition(4 * tasks, "path", "first").mapInPandas(_features, FEATURE_SCHEMA)
