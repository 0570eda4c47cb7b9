"""GeoPackage export: one ``.gpkg`` file per partition, written by the executors.

A GeoPackage is an SQLite database with three metadata tables (spatial reference systems,
contents, geometry columns) and one feature table whose geometry column holds a short
GeoPackage header followed by standard WKB (OGC GeoPackage 1.3, clause 2.1.3). Desktop GIS
tools open each file as a layer with its coordinate system.

Each task writes its partition to ``<folder>/<layer>/part-<partition>.gpkg`` under a
temporary name and renames it when complete, so a retried task replaces its own file and a
reader never sees a half-written one. The folder must be a file system path every executor
can write to (SQLite writes files, not objects).
"""

from __future__ import annotations

import os
import sqlite3
import struct
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from terrasift.functions.crs import NAD83, PROJECTIONS, WGS84, Albers, LambertConformal, UnsupportedCRS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WRITTEN_SCHEMA = "layer string, path string, n_features long, srid int"

_GEOGCS_NAD83 = (
    'GEOGCS["NAD83",DATUM["North_American_Datum_1983",SPHEROID["GRS 1980",6378137,298.257222101]],'
    'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]]'
)
_GEOGCS_WGS84 = (
    'GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]],'
    'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]]'
)


def srs_definition(srid: int) -> tuple[str, str]:
    """(name, WKT) of a supported system, written from the parameters the projections use."""
    if srid == WGS84:
        return "WGS 84", _GEOGCS_WGS84[:-1] + ',AUTHORITY["EPSG","4326"]]'
    if srid == NAD83:
        return "NAD83", _GEOGCS_NAD83[:-1] + ',AUTHORITY["EPSG","4269"]]'
    p = PROJECTIONS.get(srid)
    if isinstance(p, Albers):
        name = "NAD83 / Conus Albers"
        params = [
            ("latitude_of_center", p.lat0),
            ("longitude_of_center", p.lon0),
            ("standard_parallel_1", p.lat1),
            ("standard_parallel_2", p.lat2),
            ("false_easting", p.x0),
            ("false_northing", p.y0),
        ]
        method = "Albers_Conic_Equal_Area"
    elif isinstance(p, LambertConformal):
        name = "NAD83 / Statistics Canada Lambert"
        params = [
            ("standard_parallel_1", p.lat1),
            ("standard_parallel_2", p.lat2),
            ("latitude_of_origin", p.lat0),
            ("central_meridian", p.lon0),
            ("false_easting", p.x0),
            ("false_northing", p.y0),
        ]
        method = "Lambert_Conformal_Conic_2SP"
    else:
        raise UnsupportedCRS(f"no GeoPackage definition for EPSG:{srid}")
    body = ",".join(f'PARAMETER["{k}",{v!r}]' for k, v in params)
    wkt = f'PROJCS["{name}",{_GEOGCS_NAD83},PROJECTION["{method}"],{body},UNIT["metre",1],AUTHORITY["EPSG","{srid}"]]'
    return name, wkt


def geometry_blob(wkb: bytes, srid: int) -> bytes:
    """GeoPackage geometry: magic, version 0, flags (little endian, no envelope), SRS id, WKB."""
    return b"GP" + bytes([0, 0x01]) + struct.pack("<i", srid) + wkb


def as_multi_polygon(wkb: bytes) -> bytes:
    """A Polygon as a MultiPolygon of one part; other shapes as they are."""
    order = "<" if wkb[0] else ">"
    (code,) = struct.unpack_from(f"{order}I", wkb, 1)
    return wkb[:1] + struct.pack(f"{order}II", code + 3, 1) + wkb if code % 1000 == 3 else wkb


def _sql_type(dt: T.DataType) -> str:
    if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.BooleanType)):
        return "INTEGER"
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "REAL"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "DATETIME"
    if isinstance(dt, T.DateType):
        return "DATE"
    return "TEXT"


def _create(con: sqlite3.Connection, layer: str, columns: list[tuple[str, str]], geometry_type: str, srid: int) -> None:
    name, wkt = srs_definition(srid)
    con.execute("PRAGMA application_id = 1196444487")  # 'GPKG'
    con.execute("PRAGMA user_version = 10300")
    con.execute(
        "CREATE TABLE gpkg_spatial_ref_sys (srs_name TEXT NOT NULL, srs_id INTEGER PRIMARY KEY,"
        " organization TEXT NOT NULL, organization_coordsys_id INTEGER NOT NULL, definition TEXT NOT NULL, description TEXT)"
    )
    con.executemany(
        "INSERT INTO gpkg_spatial_ref_sys VALUES (?, ?, ?, ?, ?, ?)",
        [
            ("Undefined cartesian SRS", -1, "NONE", -1, "undefined", None),
            ("Undefined geographic SRS", 0, "NONE", 0, "undefined", None),
            (name, srid, "EPSG", srid, wkt, None),
        ]
        + ([] if srid == WGS84 else [("WGS 84", WGS84, "EPSG", WGS84, srs_definition(WGS84)[1], None)]),
    )
    con.execute(
        "CREATE TABLE gpkg_contents (table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL,"
        " identifier TEXT UNIQUE, description TEXT DEFAULT '',"
        " last_change DATETIME NOT NULL DEFAULT (strftime('%Y-%m-%dT%H:%M:%fZ','now')),"
        " min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE, srs_id INTEGER REFERENCES gpkg_spatial_ref_sys(srs_id))"
    )
    con.execute(
        "CREATE TABLE gpkg_geometry_columns (table_name TEXT NOT NULL, column_name TEXT NOT NULL,"
        " geometry_type_name TEXT NOT NULL, srs_id INTEGER NOT NULL, z TINYINT NOT NULL, m TINYINT NOT NULL,"
        " PRIMARY KEY (table_name, column_name))"
    )
    attrs = "".join(f', "{c}" {t}' for c, t in columns)
    con.execute(f'CREATE TABLE "{layer}" (fid INTEGER PRIMARY KEY AUTOINCREMENT, geom BLOB{attrs})')
    con.execute("INSERT INTO gpkg_contents (table_name, data_type, identifier, srs_id) VALUES (?, 'features', ?, ?)", (layer, layer, srid))
    con.execute("INSERT INTO gpkg_geometry_columns VALUES (?, 'geom', ?, ?, 0, 0)", (layer, geometry_type.upper(), srid))


def _sqlite_value(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _local(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    if "://" in path:
        raise ValueError(f"GeoPackage files need a file system path, not {path}")
    return path


def write_geopackage(df: DataFrame, folder: str, layer: str, srid: int, geometry_type: str, geometry: str = "geometry") -> DataFrame:
    """Writes ``df`` (attributes and a WKB column) as GeoPackage files; one row per file written."""
    target = os.path.join(_local(folder), layer)
    os.makedirs(target, exist_ok=True)
    attrs = [(f.name, _sql_type(f.dataType)) for f in df.schema.fields if f.name != geometry]
    names = [c for c, _ in attrs]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        path = os.path.join(target, f"part-{part:05d}.gpkg")
        partial = f"{path}.partial-{TaskContext.get().attemptNumber()}"
        if os.path.exists(partial):
            os.remove(partial)
        con = sqlite3.connect(partial)
        _create(con, layer, attrs, geometry_type, srid)
        n = 0
        placeholders = ", ".join(["?"] * (len(names) + 1))
        cols = ", ".join(["geom"] + [f'"{c}"' for c in names])
        for pdf in batches:
            rows = []
            for g, *values in zip(*(pdf[c].tolist() for c in [geometry, *names])):
                shape = as_multi_polygon(bytes(g)) if g is not None and geometry_type == "MultiPolygon" else g
                blob = None if g is None else geometry_blob(bytes(shape), srid)
                rows.append((blob, *(_sqlite_value(v) for v in values)))
            con.executemany(f'INSERT INTO "{layer}" ({cols}) VALUES ({placeholders})', rows)
            n += len(rows)
        con.commit()
        con.close()
        if n == 0:
            os.remove(partial)  # an empty partition leaves no file
            return
        os.replace(partial, path)
        yield pd.DataFrame({"layer": [layer], "path": [path], "n_features": [n], "srid": [srid]})

    return df.select(*names, geometry).mapInPandas(write, WRITTEN_SCHEMA)
