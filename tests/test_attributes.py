"""Attributes of tile files with differing types. All features are made up for the tests."""

import json

from terrasift.operators.widening import wider_type, widened_union
from terrasift.plans import attributes
from terrasift.sources import tables
from terrasift.sources.geojson_features import parse


def feature(**properties) -> str:
    return json.dumps({"type": "Feature", "properties": properties, "geometry": None})


def test_odd_features():
    assert parse(None) == parse("[1]") == parse('{"a": NaN}') == {"valid": False}
    shapes = [{}, {"type": "GeometryCollection", "geometries": []}, {"type": "Polygon"}, {"type": "Point", "coordinates": []}, 5]
    for shape in shapes:
        assert parse(json.dumps({"geometry": shape, "properties": {"building_id": "12"}})) | {"attributes": []} == {"valid": True, "building_id": 12, "attributes": [], "geometry": None}
    written = '{"properties": {"building_id": "x", "a": 1.50, "b": -0, "c": 1e3, "d": 99999999999999999999, "e": {"f": [1.5, null]}, "g": null, "h": "\\u0041 "}}'
    values = {a["name"]: (a["kind"], a["text"]) for a in parse(written)["attributes"]}
    assert values == {"building_id": (3, "x"), "a": (1, "1.50"), "b": (0, "-0"), "c": (1, "1e3"), "d": (1, "99999999999999999999"), "e": (3, '{"f": [1.5, null]}'), "h": (3, "A ")}


def test_merged_types_fit_every_file(spark):
    rows = [
        (1, "a", feature(levels=3, use="x", built=1990, on=True, Use=1)),
        (2, "a", feature(levels="3b", use="y", built=1990.5, on=None)),
        (3, "b", feature(levels=4, built=2000, on=False)),
        (4, "broken", feature(levels=4.5, on=1)),
        (5, "broken", feature(on=1)[:-5]),
    ]
    features = attributes.usable_features(spark.createDataFrame(rows, "feature_id long, source_tile string, feature string"))
    types = attributes.attribute_types(features)
    got = {r["name"]: (r["type"], r["n_files"], r["n_types"]) for r in types.collect()}
    assert got == {"levels": ("string", 2, 2), "use": ("string", 1, 1), "Use": ("bigint", 1, 1), "built": ("double", 2, 2), "on": ("boolean", 2, 1)}
    values = {(r["feature_id"], r["name"]): (r["number"], r["text"]) for r in attributes.merged_attributes(features, types).collect()}
    assert (values[1, "levels"], values[1, "built"], values[1, "on"], values[1, "Use"]) == ((None, "3"), (1990.0, None), (None, "true"), (1.0, None))
    wide = attributes.with_attribute_columns(features, [(n, t[0]) for n, t in got.items()])
    assert wide.dtypes == [("feature_id", "bigint"), ("source_tile", "string"), ("Use", "bigint"), ("built", "double"), ("levels", "string"), ("on", "boolean"), ("use_2", "string")]
    assert sorted(map(tuple, wide.collect()))[2] == (3, "b", None, 2000.0, "4", False, None)


def test_merged_attributes_of_a_delivery_equal_a_plain_merge(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        rows = tables.tile_features(spark, folder).collect()
        read = [(r["feature_id"], r["source_tile"], parse(r["feature"])) for r in rows]
        bad = {tile for _, tile, f in read if not f["valid"]}
        kinds, want = {}, {}
        for i, tile, f in read:
            for a in f.get("attributes", []) if tile not in bad else []:
                kinds.setdefault(a["name"], set()).add(("bigint", "double", "boolean", "string")[a["kind"]])
                want[i, a["name"]] = a["text"]
        got = attributes.merged_tile_attributes_job(spark, folder).collect()
        assert {(r["feature_id"], r["name"]) for r in got} == set(want) and len(got) == len(want)
        for r in got:
            text = want[r["feature_id"], r["name"]]
            assert r["type"] == wider_type(kinds[r["name"]])
            assert (r["number"], r["text"]) == ((float(text), None) if r["type"] in ("bigint", "double") else (None, text))


def test_tables_of_differing_types_are_united(spark):
    a = spark.createDataFrame([(1, 2, "x")], "id long, level int, Name string")
    b = spark.createDataFrame([(2, 2.5, True)], "id long, level double, flag boolean")
    c = spark.createDataFrame([(3, 7)], "id long, NAME int")
    united = widened_union([a, b, c])
    assert united.dtypes == [("id", "bigint"), ("level", "double"), ("Name", "string"), ("flag", "boolean")]
    assert sorted(map(tuple, united.collect())) == [(1, 2.0, "x", None), (2, 2.5, None, True), (3, None, "7", None)]
