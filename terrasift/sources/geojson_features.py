"""GeoJSON features given as text: validity, attributes as they are written, and geometry.

Attributes keep how their values are written, with the narrowest of four types: ``bigint`` for a number
without point or exponent, ``double`` for any other number or one beyond 64 bits, ``boolean`` and ``string``.
Nested values count as strings of JSON. Null values have no attribute. A geometry that isn't a plain GeoJSON
shape with coordinates is null, as is a building id that isn't a whole number.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.sources.vector_files import geojson_wkb

KINDS = ("bigint", "double", "boolean", "string")
ATTRIBUTES = T.ArrayType(T.StructType().add("name", "string").add("kind", "integer").add("text", "string"))
FEATURE = T.StructType().add("valid", "boolean").add("building_id", "long").add("attributes", ATTRIBUTES).add("geometry", "binary")
ARROW = pa.struct(
    [
        ("valid", pa.bool_()),
        ("building_id", pa.int64()),
        ("attributes", pa.list_(pa.struct([("name", pa.string()), ("kind", pa.int32()), ("text", pa.string())]))),
        ("geometry", pa.binary()),
    ]
)


def not_json(name: str):
    raise ValueError(name)


# Numbers stay bytes, so that they can be told from strings and written as they were.
DECODER = json.JSONDecoder(parse_int=str.encode, parse_float=str.encode, parse_constant=not_json)


def plain(value):
    """A value with its numbers as numbers again."""
    if isinstance(value, bytes):
        return json.loads(value)
    if isinstance(value, list):
        return [plain(v) for v in value]
    return {k: plain(v) for k, v in value.items()} if isinstance(value, dict) else value


def attribute(name: str, value) -> dict:
    kind, text = 3, value
    if isinstance(value, bytes):
        text = value.decode()
        whole = text.lstrip("-").isdigit() and len(text) < 21 and -(2**63) <= int(text) < 2**63
        kind = 0 if whole else 1
    elif isinstance(value, bool):
        kind, text = 2, str(value).lower()
    elif not isinstance(value, str):
        text = json.dumps(plain(value), ensure_ascii=False)
    return {"name": name, "kind": kind, "text": text}


def whole_number(value) -> int | None:
    try:
        number = int(value)
        return number if not isinstance(value, bool) and -(2**63) <= number < 2**63 else None
    except (TypeError, ValueError):
        return None


def shape(geometry) -> bytes | None:
    try:
        return geojson_wkb(geometry)
    except (AttributeError, IndexError, KeyError, TypeError, ValueError):
        return None


def parse(text: str | None) -> dict:
    try:
        feature = DECODER.decode(text or "")
    except (ValueError, RecursionError):
        feature = None
    if not isinstance(feature, dict):
        return {"valid": False}
    own = feature.get("properties")
    own = own if isinstance(own, dict) else {}
    return {
        "valid": True,
        "building_id": whole_number(own.get("building_id")),
        "attributes": [attribute(k, v) for k, v in own.items() if v is not None],
        "geometry": shape(feature.get("geometry")),
    }


@F.arrow_udf(FEATURE)
def parsed(features: pa.Array) -> pa.Array:
    return pa.array([parse(f.as_py()) for f in features], ARROW)
