"""Well-known binary (WKB) decoding and encoding as Arrow-batched column functions.

WKB is only the file-boundary format. Inside a job a geometry is the plain nested struct
``struct<kind, parts: array<array<array<struct<x, y>>>>>`` (part > ring > vertex), which Catalyst
can see into and every other operator of the package works on with built-in functions.

The decoders run on executors over Arrow record batches: a short walk over each value's
header and counts, with the coordinate blocks read by NumPy straight from the bytes. The
nested Arrow result is assembled from flat offset arrays, never from Python objects per vertex.
"""

from __future__ import annotations

import struct
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(VERTEX)
PART = T.ArrayType(RING)
PARTS = T.ArrayType(PART)
GEOMETRY = T.StructType([T.StructField("kind", T.StringType()), T.StructField("parts", PARTS)])

# WKB geometry type codes and their names, as in the OGC Simple Features specification.
TYPE_NAMES = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint", 5: "MultiLineString", 6: "MultiPolygon"}
TYPE_CODES = {name: code for code, name in TYPE_NAMES.items()}

_ARROW_VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_ARROW_GEOMETRY = pa.struct(
    [("kind", pa.string()), ("parts", pa.list_(pa.list_(pa.list_(_ARROW_VERTEX))))]
)


class WKBError(ValueError):
    """The bytes are not complete, well-formed WKB of a supported geometry type."""


class _Reader:
    """Walks one WKB value, appending rings and coordinates to shared builders."""

    __slots__ = ("buf", "pos", "end")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0
        self.end = len(buf)

    def header(self):
        if self.pos + 5 > self.end:
            raise WKBError("truncated header")
        order = self.buf[self.pos]
        if order not in (0, 1):
            raise WKBError("bad byte order")
        prefix = "<" if order == 1 else ">"
        code = struct.unpack_from(prefix + "I", self.buf, self.pos + 1)[0]
        self.pos += 5
        has_srid = bool(code & 0x20000000)
        dims = 2 + bool(code & 0x80000000) + bool(code & 0x40000000)
        code &= 0x0FFFFFFF
        if code >= 1000:
            iso = code // 1000
            if iso not in (1, 2, 3):
                raise WKBError(f"unsupported geometry type {code}")
            code %= 1000
            dims = 2 + {1: 1, 2: 1, 3: 2}[iso]
        if has_srid:
            self.count(prefix)
        if code not in TYPE_NAMES:
            raise WKBError(f"unsupported geometry type {code}")
        return prefix, code, dims

    def count(self, prefix: str) -> int:
        if self.pos + 4 > self.end:
            raise WKBError("truncated count")
        n = struct.unpack_from(prefix + "I", self.buf, self.pos)[0]
        self.pos += 4
        return n

    def coords(self, prefix: str, n: int, dims: int) -> np.ndarray:
        nbytes = 8 * dims * n
        if self.pos + nbytes > self.end:
            raise WKBError("truncated coordinates")
        arr = np.frombuffer(self.buf, dtype=np.dtype(prefix + "f8"), count=dims * n, offset=self.pos)
        self.pos += nbytes
        return arr.reshape(n, dims)[:, :2]


def _read_geometry(r: _Reader):
    """Returns (kind code, parts) with parts a list of lists of (n, 2) coordinate arrays."""
    prefix, code, dims = r.header()
    if code == 1:
        return code, [[r.coords(prefix, 1, dims)]]
    if code == 2:
        return code, [[r.coords(prefix, r.count(prefix), dims)]]
    if code == 3:
        return code, [_read_rings(r, prefix, dims)]
    n = r.count(prefix)
    parts = []
    want = code - 3
    for _ in range(n):
        sub_code, sub_parts = _read_geometry(r)
        if sub_code != want:
            raise WKBError("member type does not match its collection")
        parts.extend(sub_parts)
    return code, parts


def _read_rings(r: _Reader, prefix: str, dims: int):
    return [r.coords(prefix, r.count(prefix), dims) for _ in range(r.count(prefix))]


def parse_wkb(buf: bytes):
    """Decodes one complete WKB value into (type name, parts); raises WKBError otherwise."""
    r = _Reader(buf)
    code, parts = _read_geometry(r)
    if r.pos != r.end:
        raise WKBError("trailing bytes")
    return TYPE_NAMES[code], parts


_PLAIN = np.frombuffer(struct.pack("<BII", 1, 3, 1), np.uint8)  # a little-endian polygon of one ring


def _plain_polygons(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The complete polygons of one ring, as most buildings are: their rows, vertex counts, first bytes, and all bytes."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    rows = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
    if data is None or not len(rows):
        return rows[:0], rows[:0], rows[:0], np.empty(0, np.uint8)
    data = np.frombuffer(data, np.uint8)
    ends = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    rows = rows[np.diff(ends)[rows] >= 13]
    heads = data[ends[rows][:, None] + np.arange(13)]
    counts = np.ascontiguousarray(heads[:, 9:]).view("<u4").reshape(-1).astype(np.int64)
    plain = (heads[:, :9] == _PLAIN).all(axis=1) & (np.diff(ends)[rows] == 13 + 16 * counts)
    return rows[plain], counts[plain], ends[rows[plain]], data


def part_vertices(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All vertices of an array of WKB values, where each part of a shape begins among them, and that part's row.

    Values that don't decode and parts without vertices have none.
    """
    rows, counts, begins, data = _plain_polygons(values)
    chunks, sizes, owners = [], [], []
    for n in np.unique(counts[counts > 0]):
        of = counts == n
        chunks.append(data[begins[of][:, None] + np.arange(13, 13 + 16 * n)].view("<f8").reshape(-1, 2))
        sizes.append(np.full(of.sum(), n))
        owners.append(rows[of])
    others = np.setdiff1d(np.arange(len(values)), rows)
    for row, buf in zip(others.tolist(), values.take(pa.array(others)).to_pylist()):
        try:
            parts = parse_wkb(buf)[1] if buf is not None else []
        except (WKBError, struct.error, ValueError):
            continue
        for xy in (np.concatenate(rings) for rings in parts if sum(map(len, rings))):
            chunks.append(xy)
            sizes.append([len(xy)])
            owners.append([row])
    if not chunks:
        return np.empty((0, 2)), np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = np.concatenate(sizes)
    return np.concatenate(chunks), np.cumsum(sizes) - sizes, np.concatenate(owners)


def _decode_array(values: pa.Array) -> pa.Array:
    kinds, valid = [], []
    geom_offsets, part_offsets, ring_offsets = [0], [0], [0]
    chunks = []
    n_parts = n_rings = n_verts = 0
    for buf in values.to_pylist():
        ok = False
        if buf is not None:
            try:
                kind, parts = parse_wkb(buf)
                ok = True
            except (WKBError, struct.error, ValueError):
                ok = False
        if ok:
            for rings in parts:
                for ring in rings:
                    chunks.append(ring)
                    n_verts += len(ring)
                    ring_offsets.append(n_verts)
                n_rings += len(rings)
                part_offsets.append(n_rings)
            n_parts += len(parts)
            kinds.append(kind)
        else:
            kinds.append(None)
        valid.append(ok)
        geom_offsets.append(n_parts)
    xy = np.concatenate(chunks) if chunks else np.empty((0, 2))
    vertices = pa.StructArray.from_arrays(
        [pa.array(np.ascontiguousarray(xy[:, 0])), pa.array(np.ascontiguousarray(xy[:, 1]))],
        fields=list(_ARROW_VERTEX),
    )
    rings = pa.ListArray.from_arrays(pa.array(ring_offsets, pa.int32()), vertices)
    parts_arr = pa.ListArray.from_arrays(pa.array(part_offsets, pa.int32()), rings)
    geoms = pa.ListArray.from_arrays(pa.array(geom_offsets, pa.int32()), parts_arr)
    mask = pa.array([not v for v in valid])
    return pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), geoms], fields=list(_ARROW_GEOMETRY), mask=mask
    )


@F.arrow_udf(GEOMETRY)
def _decode_udf(values: pa.Array) -> pa.Array:
    return _decode_array(values)


def _decodes_array(values: pa.Array) -> pa.Array:
    out = np.full(len(values), None, object)
    plain = _plain_polygons(values)[0]
    out[plain] = True
    others = np.setdiff1d(np.arange(len(values)), plain)
    for row, buf in zip(others.tolist(), values.take(pa.array(others)).to_pylist()):
        if buf is None:
            continue
        try:
            parse_wkb(buf)
            out[row] = True
        except (WKBError, struct.error, ValueError):
            out[row] = False
    return pa.array(out, pa.bool_())


@F.arrow_udf(T.BooleanType())
def _decodes_udf(values: pa.Array) -> pa.Array:
    return _decodes_array(values)


def _encode_one(kind: str, parts) -> bytes:
    code = TYPE_CODES[kind]
    head = struct.Struct("<BI")
    cnt = struct.Struct("<I")

    def ring_bytes(ring):
        xy = np.asarray([(v["x"], v["y"]) for v in ring], dtype="<f8")
        return cnt.pack(len(ring)) + xy.tobytes()

    def poly_bytes(rings):
        return head.pack(1, 3) + cnt.pack(len(rings)) + b"".join(ring_bytes(r) for r in rings)

    if code == 1:
        v = parts[0][0][0]
        return head.pack(1, 1) + struct.pack("<dd", v["x"], v["y"])
    if code == 2:
        return head.pack(1, 2) + ring_bytes(parts[0][0])
    if code == 3:
        return poly_bytes(parts[0])
    members = []
    for rings in parts:
        if code == 4:
            v = rings[0][0]
            members.append(head.pack(1, 1) + struct.pack("<dd", v["x"], v["y"]))
        elif code == 5:
            members.append(head.pack(1, 2) + ring_bytes(rings[0]))
        else:
            members.append(poly_bytes(rings))
    return head.pack(1, code) + cnt.pack(len(members)) + b"".join(members)


def _encode_array(values: pa.Array) -> pa.Array:
    out = []
    for g in values.to_pylist():
        if g is None or g["kind"] is None:
            out.append(None)
        else:
            out.append(_encode_one(g["kind"], g["parts"]))
    return pa.array(out, pa.binary())


@F.arrow_udf(T.BinaryType())
def _encode_udf(values: pa.Array) -> pa.Array:
    return _encode_array(values)


# Declared non-deterministic so that Catalyst never copies a call when it pushes a filter
# or collapses projections: each value is decoded exactly once per row.
_decode_once = _decode_udf.asNondeterministic()
_decodes_once = _decodes_udf.asNondeterministic()
_encode_once = _encode_udf.asNondeterministic()


def from_wkb(col) -> Column:
    """Decodes a WKB column to the geometry struct; null when the value is null or does not decode."""
    return _decode_once(F.col(col) if isinstance(col, str) else col)


def wkb_decodes(col) -> Column:
    """True when a non-null WKB value decodes completely, false when it does not, null for null."""
    return _decodes_once(F.col(col) if isinstance(col, str) else col)


def to_wkb(col) -> Column:
    """Encodes a geometry struct column as little-endian WKB."""
    return _encode_once(F.col(col) if isinstance(col, str) else col)
