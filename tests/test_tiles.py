"""Tile names, covers, file names, manifests and the size estimate."""

import pytest
from pyspark.sql import functions as F

from terrasift.functions import tiles as T

BOX = "min_lon double, min_lat double, max_lon double, max_lat double"


def test_legacy_cover_misses_the_true_tile(spark):
    df = spark.createDataFrame([(-75.4, 44.2, -75.2, 44.3)], BOX)
    legacy = sorted(df.select(F.explode(T.legacy_cover("min_lon", "min_lat", "max_lon", "max_lat"))).toPandas().iloc[:, 0])
    exact = df.select(F.explode(T.exact_cover("min_lon", "min_lat", "max_lon", "max_lat")).alias("t")).select(
        T.exact_name("t.south", "t.west")
    ).first()[0]
    assert legacy == ["N40_W075", "N45_W075"]
    assert exact == "N40_W080"


@pytest.mark.parametrize(
    "tile,filename",
    [("N45_W075", "w075_n50_w070_n45.geojson"), ("N-15_W170", "w170_n-10_w165_n-15.geojson"), ("N10_W145", "w145_n15_w140_n10.geojson")],
)
def test_legacy_filename(spark, tile, filename):
    assert spark.createDataFrame([(tile,)], "t string").select(T.legacy_filename("t")).first()[0] == filename


@pytest.mark.parametrize(
    "south,west,name,filename",
    [
        (45, -75, "N45_W075", "w075_n50_w070_n45.geojson"),
        (-15, -175, "S15_W175", "w175_s10_w170_s15.geojson"),
        (10, 140, "N10_E140", "e140_n15_e145_n10.geojson"),
        (-5, -5, "S05_W005", "w005_n00_w000_s05.geojson"),
    ],
)
def test_exact_names(spark, south, west, name, filename):
    df = spark.createDataFrame([(south, west)], "s int, w int")
    r = df.select(T.exact_name("s", "w"), T.exact_filename("s", "w")).first()
    assert tuple(r) == (name, filename)


def test_legacy_names_south_and_east(spark):
    # A school at 144.9 E, 13.4 N and one at 170.7 W, 14.3 S.
    df = spark.createDataFrame([(144.9, 13.4, 144.9, 13.4), (-170.7, -14.3, -170.7, -14.3)], BOX)
    names = sorted(n for r in df.select(T.legacy_cover("min_lon", "min_lat", "max_lon", "max_lat")).collect() for n in r[0])
    assert names == ["N-15_W170", "N10_W140", "N10_W145"]


def test_format_size(spark):
    df = spark.createDataFrame([(1024**3,), (5 * 1024**2 + 5243,), (0,), (1536 * 1024**3,)], "b long")
    assert [r[0] for r in df.select(T.format_size("b")).collect()] == ["1.00 GB", "5.01 MB", "0.00 MB", "1536.00 GB"]
