"""GeoJSON collections split over tasks. All files are made up for the tests."""

import json
import os
import random
import tempfile

import pytest

from terrasift.sources import geojson_collections as gc

CRS = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::3857"}}


def feature(pick: random.Random, i: int) -> dict:
    text = "".join(pick.choice('{}[]",\\ \n"features":[é') for _ in range(pick.randint(0, 30)))
    inner = {"features": [{"a": 1}]} if i % 7 == 0 else {"type": "Point", "coordinates": [i, 0.5]}
    return {"type": "Feature", "properties": {"building_id": i, "note": text}, "geometry": inner}


def written(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture
def small_ranges(spark):
    """Byte ranges far shorter than the files, some shorter than a feature."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_collections_are_read_whole_by_many_tasks(spark, small_ranges):
    pick, folder = random.Random(3), tempfile.mkdtemp(prefix="collections-")
    features = [feature(pick, i) for i in range(60)]
    features[20]["properties"]["note"] = "x} " * 500  # longer than several ranges
    collection = {"type": "FeatureCollection", "features": features}
    written(folder, "line.geojson", json.dumps({"crs": CRS, **collection}, ensure_ascii=False))
    written(folder, "indented.geojson", json.dumps({**collection, "bbox": [0, 0, 1, 1], "crs": CRS}, indent=2) + "\r\n")
    written(folder, "nameless.geojson", json.dumps(collection))
    written(folder, "none.geojson", json.dumps({"crs": CRS, "features": []}))
    text = json.dumps({"crs": CRS, **collection})
    bad = {"cut.geojson": text[: len(text) // 2], "brace.geojson": text[:-1], "blank.geojson": "\n", "extra.geojson": text + "}", "other.geojson": '{"type": "Feature"}'}
    for name, content in bad.items():
        written(folder, name, content)

    found, files = gc.read_collections(spark, folder)
    status = {os.path.basename(r["file"]): (r["srid"], r["error"] is None) for r in files.collect()}
    assert status == {"line.geojson": (3857, True), "indented.geojson": (3857, True), "nameless.geojson": (None, True), "none.geojson": (3857, True), **{name: (None, False) for name in bad}}
    rows = found.orderBy("start", "at").collect()
    for name in ("line.geojson", "indented.geojson", "nameless.geojson"):
        own = [r for r in rows if r["file"].endswith("/" + name)]
        assert [json.loads(r["feature"]) for r in own] == features
        assert len({r["start"] for r in own}) > 10
    assert not [r for r in rows if r["file"].endswith("none.geojson")]


def test_random_cuts_leave_no_complete_collection(spark, small_ranges):
    pick, folder = random.Random(5), tempfile.mkdtemp(prefix="cuts-")
    text = json.dumps({"features": [feature(pick, i) for i in range(8)], "crs": CRS})
    for i in range(40):
        written(folder, f"{i}.geojson", text[: pick.randrange(1, len(text))])
    assert gc.read_collections(spark, folder)[1].where("error is null").count() == 0
