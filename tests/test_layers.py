"""GeoPackage export and the growing layer."""

import os
import sqlite3
import struct
import tempfile

from terrasift.plans import building_layer
from terrasift.sources import tables
from terrasift.sources.geopackage import write_geopackage
from terrasift.sources.layer_files import append_layer, layer_srid, read_growing_layer, write_layer


def point_wkb(x, y):
    return bytes([1]) + struct.pack("<Idd", 1, x, y)


def test_geopackage_files_are_valid(spark):
    out = tempfile.mkdtemp(prefix="gpkg-")
    df = spark.createDataFrame(
        [("a", 1.5, point_wkb(1.0, 2.0)), ("b", None, point_wkb(3.0, 4.0)), ("c", 2.0, None)], "name string, v double, geometry binary"
    ).repartition(2)
    files = write_geopackage(df, out, "schools", 5070, "Point").collect()
    assert sum(f.n_features for f in files) == 3
    rows = []
    for f in files:
        con = sqlite3.connect(f.path)
        assert con.execute("PRAGMA application_id").fetchone()[0] == 0x47504B47
        assert con.execute("SELECT table_name, srs_id FROM gpkg_contents").fetchall() == [("schools", 5070)]
        assert con.execute("SELECT organization, organization_coordsys_id FROM gpkg_spatial_ref_sys WHERE srs_id = 5070").fetchone() == ("EPSG", 5070)
        rows += con.execute('SELECT name, v, geom FROM "schools"').fetchall()
    got = {}
    for name, v, geom in rows:
        if geom is not None:
            assert geom[:2] == b"GP" and struct.unpack("<i", geom[4:8])[0] == 5070
            geom = geom[8:]
        got[name] = (v, geom)
    assert got == {"a": (1.5, point_wkb(1.0, 2.0)), "b": (None, point_wkb(3.0, 4.0)), "c": (2.0, None)}


def test_layer_keeps_its_label(spark):
    out = tempfile.mkdtemp(prefix="layer-")
    df = spark.createDataFrame([("x", point_wkb(0.0, 0.0))], "geoid string, geometry binary")
    assert write_layer(df, out, "census_blocks", 3347).count() == 1
    assert layer_srid(spark, out, "census_blocks") == 3347


def test_growing_layer_widens_and_replaces(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="grow-"), "buildings")
    first = spark.createDataFrame([(1, "t1.geojson"), (2, "t1.geojson")], "building_id long, source_tile string")
    # A later file brings an attribute the first did not have (made up for the test).
    second = spark.createDataFrame([(3, "t2.geojson", "roof")], "building_id long, source_tile string, kind string")
    append_layer(first, path)
    append_layer(second, path)
    append_layer(first, path)  # the same file again replaces its rows
    rows = sorted(tuple(r) for r in read_growing_layer(spark, path).select("building_id", "source_tile", "kind").collect())
    assert rows == [(1, "t1.geojson", None), (2, "t1.geojson", None), (3, "t2.geojson", "roof")]


def test_grow_building_layer_from_footprints(spark, sf001):
    fp = tables.footprints(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="grow-"), "buildings")
    once = building_layer.grow_building_layer(spark, fp, path).count()
    again = building_layer.grow_building_layer(spark, fp, path).count()
    assert once == again > 0


def test_geometry_column_detection_order_and_case(spark):
    import pytest

    from terrasift.operators.cleaning import NoGeometryColumn, detect_geometry_column, normalize_geometry_column

    df = spark.createDataFrame([(1, b"a", b"b")], "id int, SHAPE binary, geom binary")
    assert detect_geometry_column(df) == "SHAPE"
    assert normalize_geometry_column(df).columns == ["id", "geometry", "geom"]
    assert detect_geometry_column(spark.createDataFrame([(b"x",)], "Wkb_Geometry binary")) == "Wkb_Geometry"
    with pytest.raises(NoGeometryColumn):
        detect_geometry_column(spark.createDataFrame([(1,)], "id int"))
