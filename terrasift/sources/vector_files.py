"""Vector files read on the executors: GeoJSON, shapefiles and GeoPackages.

Every reader turns a listing of files (``list_files``) into one table of feature rows:

    source_file string, feature_index long, properties string (JSON), srid int,
    geometry binary (WKB), error string

A GeoJSON file or GeoPackage is read by one task, streaming through it with bounded memory, so a
listing of many files spreads over the cluster; shapefiles are split by their records. A file that cannot be read yields one row with ``error`` set
and no feature rows; ``split_errors`` separates the two, dropping every row of a failed file,
so a half-read file never contributes rows. Attributes travel as a JSON string because files
of one listing may disagree on their columns; ``with_properties`` types them with a schema.
"""

from __future__ import annotations

import json
import re
import sqlite3
import struct
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift.sources.shapefiles import FEATURE_SCHEMA, read_shapefiles

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 10_000
CHUNK_CHARS = 8 << 20


class NoInputFiles(RuntimeError):
    pass


def _local(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    return path


def list_files(spark: SparkSession, roots: list[str], glob: str, recursive: bool = True) -> DataFrame:
    """Files under several roots matching a name pattern: root, path, name, length, modified_at.

    Only file metadata is read (the binary content column is never selected). Stops when no
    root holds a matching file.
    """
    out = None
    for root in roots:
        df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", str(recursive).lower())
            .load(root)
            .select(
                F.lit(root).alias("root"),
                F.col("path"),
                F.regexp_extract("path", r"([^/]+)$", 1).alias("name"),
                F.col("length"),
                F.col("modificationTime").alias("modified_at"),
            )
        )
        out = df if out is None else out.unionByName(df)
    if out is None or out.isEmpty():
        raise NoInputFiles(f"no file matching {glob} under {roots}")
    return out


# GeoJSON geometry to WKB.


def _ring(coords) -> bytes:
    return struct.pack("<I", len(coords)) + b"".join(struct.pack("<dd", float(c[0]), float(c[1])) for c in coords)


def _head(code: int) -> bytes:
    return struct.pack("<BI", 1, code)


def geojson_wkb(g: dict | None) -> bytes | None:
    if g is None:
        return None
    kind, c = g.get("type"), g.get("coordinates")
    head = _head
    if kind == "Point":
        return head(1) + struct.pack("<dd", float(c[0]), float(c[1]))
    if kind == "LineString":
        return head(2) + _ring(c)
    if kind == "Polygon":
        return head(3) + struct.pack("<I", len(c)) + b"".join(_ring(r) for r in c)
    if kind == "MultiPoint":
        return head(4) + struct.pack("<I", len(c)) + b"".join(head(1) + struct.pack("<dd", float(p[0]), float(p[1])) for p in c)
    if kind == "MultiLineString":
        return head(5) + struct.pack("<I", len(c)) + b"".join(head(2) + _ring(r) for r in c)
    if kind == "MultiPolygon":
        polys = [head(3) + struct.pack("<I", len(p)) + b"".join(_ring(r) for r in p) for p in c]
        return head(6) + struct.pack("<I", len(polys)) + b"".join(polys)
    raise ValueError(f"unsupported geometry type {kind}")


_CRS_CODE = re.compile(r"EPSG:{1,2}(\d+)")


def crs_srid(crs: dict | None) -> int | None:
    if not crs:
        return None
    name = str((crs.get("properties") or {}).get("name", ""))
    if "CRS84" in name:
        return 4326
    m = _CRS_CODE.search(name)
    return int(m.group(1)) if m else None


def _features_geojson(path: str) -> Iterator[tuple]:
    """Yields (feature_index, properties JSON, srid, WKB) per feature, streaming the file.

    The file is read in chunks; ``raw_decode`` parses one feature at a time from the buffer,
    so memory holds one chunk and one feature, whatever the file size.
    """
    dec = json.JSONDecoder()
    with open(_local(path), encoding="utf-8") as f:
        buf = f.read(CHUNK_CHARS)
        eof = len(buf) < CHUNK_CHARS
        start = buf.find('"features"')
        while start < 0 and not eof:
            more = f.read(CHUNK_CHARS)
            eof = len(more) < CHUNK_CHARS
            buf += more
            start = buf.find('"features"')
        if start < 0:
            raise ValueError("not a FeatureCollection: no features member")
        srid = None
        m = re.search(r'"crs"\s*:', buf[:start])
        if m:
            crs, _ = dec.raw_decode(buf, buf.index("{", m.end()))
            srid = crs_srid(crs)
        pos = buf.index("[", start) + 1
        index = 0
        while True:
            while True:
                while pos < len(buf) and buf[pos] in " \t\r\n,":
                    pos += 1
                if pos < len(buf) or eof:
                    break
                buf, pos = f.read(CHUNK_CHARS), 0
                eof = len(buf) < CHUNK_CHARS
            if pos >= len(buf):
                raise ValueError("file ends inside the features array")
            if buf[pos] == "]":
                return
            try:
                feat, end = dec.raw_decode(buf, pos)
            except json.JSONDecodeError:
                if eof:
                    raise ValueError(f"incomplete feature {index}") from None
                more = f.read(CHUNK_CHARS)
                eof = len(more) < CHUNK_CHARS
                buf, pos = buf[pos:] + more, 0
                continue
            yield index, json.dumps(feat.get("properties"), sort_keys=True), srid, geojson_wkb(feat.get("geometry"))
            index += 1
            pos = end


# GeoPackage (OGC 12-128r18): features of one layer, geometry after the GeoPackage header.


def gpkg_wkb(blob: bytes | None) -> bytes | None:
    if blob is None:
        return None
    if blob[:2] != b"GP":
        raise ValueError("not a GeoPackage geometry")
    flags = blob[3]
    envelope = (0, 32, 48, 48, 64)[(flags >> 1) & 0x07]
    return bytes(blob[8 + envelope :])


def _features_geopackage(path: str, layer: str | None) -> Iterator[tuple]:
    con = sqlite3.connect(f"file:{_local(path)}?mode=ro", uri=True)
    try:
        if layer is None:
            layer = con.execute("SELECT table_name FROM gpkg_contents WHERE data_type = 'features' ORDER BY table_name LIMIT 1").fetchone()[0]
        geom_col, srid = con.execute(
            "SELECT column_name, srs_id FROM gpkg_geometry_columns WHERE table_name = ?", (layer,)
        ).fetchone()
        cur = con.execute(f'SELECT * FROM "{layer}"')
        names = [d[0] for d in cur.description]
        for index, row in enumerate(cur):
            rec = dict(zip(names, row))
            blob = rec.pop(geom_col)
            rec.pop("fid", None)
            yield index, json.dumps(rec, sort_keys=True, default=str), int(srid) if srid is not None else None, gpkg_wkb(blob)
    finally:
        con.close()


def read_features(files: DataFrame, kind: str, layer: str | None = None) -> DataFrame:
    """Feature rows of every file in ``files`` (a ``path`` column).

    ``kind`` is ``geojson``, ``shapefile`` or ``geopackage``. Shapefiles are split over tasks; a file of the other
    kinds is read by one.
    """
    if kind == "shapefile":
        return read_shapefiles(files)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["source_file", "feature_index", "properties", "srid", "geometry", "error"]
        for pdf in batches:
            for path in pdf["path"]:
                rows = []
                try:
                    gen = _features_geopackage(path, layer) if kind == "geopackage" else _features_geojson(path)
                    for index, props, srid, wkb in gen:
                        rows.append((path, index, props, srid, wkb, None))
                        if len(rows) >= BATCH_ROWS:
                            yield pd.DataFrame(rows, columns=cols)
                            rows = []
                except Exception as e:
                    rows = [(path, None, None, None, None, f"{type(e).__name__}: {e}")]
                if rows:
                    yield pd.DataFrame(rows, columns=cols)

    one_per_task = files.select("path").repartition(max(1, files.sparkSession.sparkContext.defaultParallelism), "path")
    return one_per_task.mapInPandas(read, FEATURE_SCHEMA)


def split_errors(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of files read completely, one error row per failed file)."""
    errors = features.filter(F.col("error").isNotNull()).select("source_file", "error")
    rows = features.filter(F.col("error").isNull()).join(errors.select("source_file"), "source_file", "left_anti")
    return rows.drop("error"), errors


def with_properties(features: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Expands the JSON properties into typed columns."""
    parsed = features.withColumn("_p", F.from_json("properties", schema))
    return parsed.select(*[c for c in features.columns if c != "properties"], "_p.*")


class NoReadableFile(RuntimeError):
    pass


def ingest_layers(files: DataFrame, kind: str, target_srid: int, layer: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Reads every file, drops failed files whole, and reprojects the rest to ``target_srid``.

    Returns (rows with ``geometry`` as WKB in the target system and ``srid`` set to it, one
    error row per failed file). A file whose system is unknown or unsupported is a failed
    file too. Stops when every file failed.
    """
    from terrasift.functions import crs
    from terrasift.functions.wkb import from_wkb, to_wkb

    rows, errors = split_errors(read_features(files, kind, layer))
    unknown = rows.filter(F.col("srid").isNull() | ~F.col("srid").isin(*crs.SUPPORTED_SRIDS)).select(
        "source_file", F.lit("unknown coordinate system").alias("error")
    ).distinct()
    errors = errors.unionByName(unknown)
    good = rows.join(unknown.select("source_file"), "source_file", "left_anti")
    moved = good.withColumn("_g", from_wkb("geometry")).withColumn(
        "geometry", F.when(F.col("_g").isNotNull(), to_wkb(crs.ensure_crs("_g", "srid", target_srid)))
    )
    out = moved.drop("_g").withColumn("srid", F.lit(target_srid))
    n_files = files.select("path").distinct().count()
    if errors.select("source_file").distinct().count() >= n_files:
        raise NoReadableFile(f"none of the {n_files} files could be read")
    return out, errors


def read_facility_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """A CSV with a header row, every value kept as text (codes keep their leading zeros)."""
    return spark.read.option("header", "true").option("encoding", encoding).option("inferSchema", "false").csv(path)


# GeoJSON coordinates nest differently per geometry type; each is parsed with its own shape.
_COORD_DEPTH = {"Point": 1, "LineString": 2, "MultiPoint": 2, "Polygon": 3, "MultiLineString": 3, "MultiPolygon": 4}


def _coords(text, depth: int):
    t: T.DataType = T.DoubleType()
    for _ in range(depth):
        t = T.ArrayType(t)
    return F.from_json(text, t)


def _vertex(c):
    return F.struct(c[0].alias("x"), c[1].alias("y"))


def geojson_geometry(geometry_json) -> F.Column:
    """The geometry struct of a GeoJSON geometry object given as JSON text, built in the JVM."""
    g = F.from_json(geometry_json, "type string, coordinates string")
    kind, text = g["type"], g["coordinates"]
    parts = (
        F.when(kind == "Point", F.array(F.array(F.array(_vertex(_coords(text, 1))))))
        .when(kind == "LineString", F.array(F.array(F.transform(_coords(text, 2), _vertex))))
        .when(kind == "MultiPoint", F.transform(_coords(text, 2), lambda p: F.array(F.array(_vertex(p)))))
        .when(kind == "Polygon", F.array(F.transform(_coords(text, 3), lambda r: F.transform(r, _vertex))))
        .when(kind == "MultiLineString", F.transform(_coords(text, 3), lambda r: F.array(F.transform(r, _vertex))))
        .when(kind == "MultiPolygon", F.transform(_coords(text, 4), lambda p: F.transform(p, lambda r: F.transform(r, _vertex))))
    )
    return F.when(kind.isin(*_COORD_DEPTH), F.struct(kind.alias("kind"), parts.alias("parts")))


def read_geojson_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Features of GeoJSON files that hold one feature per line (GeoJSON text sequences, or
    collections written a feature per line), split across tasks like any text file.

    Columns: source_file, properties (JSON text) and geometry (the geometry struct). Lines
    that are not features (the collection's opening and closing lines) are skipped.
    """
    lines = spark.read.text(paths).select(F.input_file_name().alias("source_file"), F.col("value"))
    body = F.regexp_replace(F.regexp_replace("value", r"^[\s\x1e]+", ""), r"[\s,]+$", "")
    features = lines.select("source_file", body.alias("line")).filter(F.col("line").rlike(r'^\{.*"type"\s*:\s*"Feature"'))
    parsed = features.select("source_file", F.from_json("line", "type string, properties string, geometry string").alias("f"))
    return parsed.filter(F.col("f.type") == "Feature").select(
        "source_file", F.col("f.properties").alias("properties"), geojson_geometry(F.col("f.geometry")).alias("geometry")
    )


def file_srids(features: DataFrame) -> DataFrame:
    """Per file: its coordinate system, the first known ``srid`` in feature order, else null."""
    srid = F.min_by(F.col("srid"), F.when(F.col("srid").isNotNull(), F.col("feature_index")))
    return features.groupBy("source_file").agg(srid.alias("srid"))


def layer_summary(features: DataFrame) -> DataFrame:
    """Feature rows, distinct systems and attribute names per file, and a total row (null file).

    Attribute names are the keys of each row's JSON properties; the count per file is of the
    distinct names over its rows.
    """
    keys = F.map_keys(F.from_json("properties", "map<string,string>"))
    rows = features.select("source_file", "srid", F.coalesce(keys, F.array().cast("array<string>")).alias("_k"))
    exploded = rows.select("source_file", "srid", F.explode_outer("_k").alias("_key"))
    per = features.rollup("source_file").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("srid").alias("n_srids"))
    cols = exploded.rollup("source_file").agg(F.count_distinct("_key").alias("n_columns"))
    return per.join(cols, per["source_file"].eqNullSafe(cols["source_file"])).select(
        per["source_file"], "n_rows", "n_columns", "n_srids"
    )
