"""Reading GeoJSON, shapefiles and GeoPackages on executors, from files the tests write."""

import json
import os
import struct
import tempfile

from terrasift.functions.wkb import parse_wkb
from terrasift.sources import shapefiles
from terrasift.sources import vector_files as V
from terrasift.sources.geopackage import write_geopackage


def _rows(df):
    return sorted((r.feature_index, json.loads(r.properties) if r.properties else None, r.srid, r.geometry, r.error) for r in df.collect())


def test_geojson_feature_collection(spark):
    folder = tempfile.mkdtemp(prefix="geojson-")
    square = [[[-75.0, 45.0], [-74.9, 45.0], [-74.9, 45.1], [-75.0, 45.1], [-75.0, 45.0]]]
    doc = {
        "type": "FeatureCollection",
        "crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::3857"}},
        "features": [
            {"type": "Feature", "properties": {"height": 7.5, "id": 1}, "geometry": {"type": "Polygon", "coordinates": square}},
            {"type": "Feature", "properties": {"id": 2}, "geometry": None},
            {"type": "Feature", "properties": {"id": 3}, "geometry": {"type": "MultiPolygon", "coordinates": [square, square]}},
        ],
    }
    with open(os.path.join(folder, "w075_n50_w070_n45.geojson"), "w") as f:
        json.dump(doc, f, indent=1)
    # A file cut off in the middle of a feature, made up for the test as a download in progress leaves it.
    with open(os.path.join(folder, "w080_n50_w075_n45.geojson"), "w") as f:
        f.write(json.dumps(doc)[:200])
    files = V.list_files(spark, [folder], "*.geojson")
    assert files.count() == 2
    rows, errors = V.split_errors(V.read_features(files, "geojson"))
    got = sorted((r.feature_index, r.srid, r.properties, r.geometry is None) for r in rows.collect())
    assert [g[0] for g in got] == [0, 1, 2] and {g[1] for g in got} == {3857}
    assert json.loads(got[0][2]) == {"height": 7.5, "id": 1} and got[1][3] is True
    first = rows.filter("feature_index = 0").first().geometry
    kind, parts = parse_wkb(bytes(first))
    assert kind == "Polygon" and parts[0][0].tolist()[1] == [-74.9, 45.0]
    assert [os.path.basename(r.source_file) for r in errors.collect()] == ["w080_n50_w075_n45.geojson"]


def _shp_polygon(rings):
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    starts, k = [], 0
    for r in rings:
        starts.append(k)
        k += len(r)
    body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    body += struct.pack(f"<{len(rings)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in pts)
    return body


def _write_shapefile(base, shapes, records, fields, prj):
    recs, index = b"", b""
    for i, content in enumerate(shapes, 1):
        index += struct.pack(">2i", (100 + len(recs)) // 2, len(content) // 2)
        recs += struct.pack(">2i", i, len(content) // 2) + content
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(recs)) // 2) + struct.pack("<2i", 1000, 5) + struct.pack("<8d", *([0.0] * 8))
    with open(base + ".shp", "wb") as f:
        f.write(header + recs)
    with open(base + ".shx", "wb") as f:
        f.write(header + index)
    rec_len = 1 + sum(size for _, _, size in fields)
    head_len = 32 + 32 * len(fields) + 1
    dbf = struct.pack("<B3BIHH20x", 3, 26, 1, 1, len(records), head_len, rec_len)
    for name, kind, size in fields:
        dbf += name.encode().ljust(11, b"\x00") + kind.encode() + b"\x00" * 4 + bytes([size, 0]) + b"\x00" * 14
    dbf += b"\x0d"
    for rec in records:
        dbf += b" " + b"".join(str(v).encode("latin-1").ljust(size)[:size] for v, (_, _, size) in zip(rec, fields))
    with open(base + ".dbf", "wb") as f:
        f.write(dbf + b"\x1a")
    with open(base + ".prj", "w") as f:
        f.write(prj)
    with open(base + ".CPG", "w") as f:
        f.write("ISO-8859-1")


def test_shapefile_polygons_with_holes(spark):
    # Blocks, ids and names below are made up for the test.
    folder = tempfile.mkdtemp(prefix="shp-")
    outer = [(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0), (0.0, 0.0)]  # clockwise
    hole = [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]  # counter-clockwise
    other = [(20.0, 20.0), (20.0, 21.0), (21.0, 21.0), (21.0, 20.0), (20.0, 20.0)]
    prj = 'GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",SPHEROID["GRS_1980",6378137.0,298.257222101]]]'
    _write_shapefile(
        os.path.join(folder, "blocks"),
        [_shp_polygon([outer, hole]), _shp_polygon([outer, hole, other])],
        [("060014001001000", "Montréal"), ("060014001001001", "B")],
        [("GEOID", "C", 15), ("NAME", "C", 20)],
        prj,
    )
    rows, errors = V.split_errors(V.read_features(V.list_files(spark, [folder], "*.shp"), "shapefile"))
    assert errors.count() == 0
    got = sorted(rows.collect(), key=lambda r: r.feature_index)
    assert [r.srid for r in got] == [4269, 4269]
    assert json.loads(got[0].properties) == {"GEOID": "060014001001000", "NAME": "Montréal"}
    kind0, parts0 = parse_wkb(bytes(got[0].geometry))
    kind1, parts1 = parse_wkb(bytes(got[1].geometry))
    assert (kind0, len(parts0), len(parts0[0])) == ("Polygon", 1, 2)
    assert (kind1, len(parts1), [len(p) for p in parts1]) == ("MultiPolygon", 2, [2, 1])


def test_shapefiles_are_split_by_records(spark, monkeypatch):
    monkeypatch.setattr(shapefiles, "RANGE_BYTES", 500)
    folder = tempfile.mkdtemp(prefix="shp-")
    squares = [[(x, 0.0), (x, 1.0), (x + 1.0, 1.0), (x + 1.0, 0.0), (x, 0.0)] for x in map(float, range(40))]
    shapes, names = [_shp_polygon([s]) for s in squares], [(f"{i:03d}",) for i in range(40)]
    for name in ("whole", "damaged"):
        _write_shapefile(os.path.join(folder, name), shapes, names, [("ID", "C", 3)], 'GEOGCS["GCS_WGS_1984"]')
    # The last record's type is overwritten with an unknown one, made up for the test.
    with open(os.path.join(folder, "damaged.shp"), "r+b") as f:
        f.seek(-len(shapes[-1]), os.SEEK_END)
        f.write(struct.pack("<i", 99))
    files = V.list_files(spark, [folder], "*.shp")
    ranges = files.select("path").mapInPandas(shapefiles._ranges, shapefiles.RANGE_SCHEMA).groupBy("path").count().collect()
    assert [r["count"] for r in ranges] == [11, 11]  # 40 records of 136 bytes
    rows, errors = V.split_errors(V.read_features(files, "shapefile"))
    got = sorted((r.feature_index, json.loads(r.properties)["ID"], parse_wkb(bytes(r.geometry))[1][0][0][0][0]) for r in rows.collect())
    assert got == [(i, f"{i:03d}", float(i)) for i in range(40)]
    assert [os.path.basename(r.source_file) for r in errors.collect()] == ["damaged.shp"]


def test_geopackage_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="gpkg-")
    wkb = struct.pack("<BIdd", 1, 1, 1.5, 2.5)
    df = spark.createDataFrame([("a", 1, wkb), ("b", 2, None)], "name string, n long, geometry binary").coalesce(1)
    written = write_geopackage(df, folder, "schools", 5070, "Point").collect()
    files = spark.createDataFrame([(w.path,) for w in written], "path string")
    rows, errors = V.split_errors(V.read_features(files, "geopackage"))
    got = sorted((json.loads(r.properties)["name"], r.srid, None if r.geometry is None else bytes(r.geometry)) for r in rows.collect())
    assert got == [("a", 5070, wkb), ("b", 5070, None)] and errors.count() == 0


def test_prj_names():
    assert shapefiles.prj_srid('PROJCS["NAD_1983_Contiguous_USA_Albers",GEOGCS["x"]]') == 5070
    assert shapefiles.prj_srid('GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984"]]') == 4326
    assert shapefiles.prj_srid('PROJCS["x",AUTHORITY["EPSG","3347"]]') == 3347
    assert shapefiles.prj_srid("") is None


def test_ingest_layers_isolates_bad_files(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    good = {
        "type": "FeatureCollection",
        "features": [{"type": "Feature", "properties": {"id": 1}, "geometry": {"type": "Point", "coordinates": [-96.0, 23.0]}}],
        "crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:OGC:1.3:CRS84"}},
    }
    with open(os.path.join(folder, "a.geojson"), "w") as f:
        f.write('{"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:OGC:1.3:CRS84"}}, "features": ')
        f.write(json.dumps(good["features"]) + "}")
    with open(os.path.join(folder, "b.geojson"), "w") as f:
        f.write('{"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {}, "geometry": {"type": "Point", "coordinates": [1, 2]}}]}')
    rows, errors = V.ingest_layers(V.list_files(spark, [folder], "*.geojson"), "geojson", 5070)
    got = rows.collect()
    assert len(got) == 1 and got[0].srid == 5070
    x, y = struct.unpack_from("<dd", bytes(got[0].geometry), 5)
    assert abs(x) < 1e-6 and abs(y) < 1e-6  # the Albers origin
    assert [os.path.basename(r.source_file) for r in errors.collect()] == ["b.geojson"]


def test_geojson_lines_parse_every_geometry_type(spark):
    folder = tempfile.mkdtemp(prefix="geojsonl-")
    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]
    geoms = [
        {"type": "Point", "coordinates": [1.0, 2.0]},
        {"type": "Polygon", "coordinates": square},
        {"type": "MultiPolygon", "coordinates": [square, square]},
        {"type": "MultiPoint", "coordinates": [[1.0, 2.0], [3.0, 4.0]]},
        None,
    ]
    with open(os.path.join(folder, "tile.geojson"), "w") as f:
        f.write('{"type": "FeatureCollection", "features": [\n')
        for i, g in enumerate(geoms):
            f.write(json.dumps({"type": "Feature", "properties": {"i": i}, "geometry": g}) + (",\n" if i < len(geoms) - 1 else "\n"))
        f.write("]}\n")
    from terrasift.functions import geometry as G

    df = V.read_geojson_lines(spark, [folder])
    got = sorted(
        (json.loads(r.properties)["i"], r.kind, r.n_parts, r.n_vertices)
        for r in df.select("properties", G.geometry_type("geometry").alias("kind"), G.n_parts("geometry").alias("n_parts"), G.n_vertices("geometry").alias("n_vertices")).collect()
    )
    assert got == [(0, "Point", 1, 1), (1, "Polygon", 1, 4), (2, "MultiPolygon", 2, 8), (3, "MultiPoint", 2, 2), (4, None, None, None)]


def test_file_srids_and_summary(spark):
    rows = [
        ("a", 0, '{"x": 1}', None, None, None),
        ("a", 1, '{"x": 2, "y": 3}', 4326, None, None),
        ("b", 0, "{}", 3857, None, None),
    ]
    df = spark.createDataFrame(rows, V.FEATURE_SCHEMA)
    assert sorted(tuple(r) for r in V.file_srids(df).collect()) == [("a", 4326), ("b", 3857)]
    got = sorted((r.source_file or "", r.n_rows, r.n_columns, r.n_srids) for r in V.layer_summary(df).collect())
    assert got == [("", 3, 2, 2), ("a", 2, 2, 1), ("b", 1, 0, 1)]
