"""The building match against a brute-force join, replay safety and stream restarts."""

import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from terrasift.functions.predicates import polygons_intersect
from terrasift.plans import buildings as B
from terrasift.plans import school_blocks as sb
from terrasift.sources import tables
from terrasift.streaming.building_stream import BuildingLayer, MatchCountStream
from terrasift.streaming.tile_completion import TileCompletionStream

KEY = ["building_id", "source_tile", "feature_index", "region", "geoid"]


@pytest.fixture(scope="module")
def blocks(spark, sf001):
    return sb.prepared_job_layer(spark, sf001)


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_pairs_equal_brute_force(spark, sf001, blocks):
    fp = tables.footprints(spark, sf001)
    got = bag(B.footprint_block_pairs(fp, blocks), KEY)
    probe = B._per_region(B.usable_footprints(fp), ["US", "CA"])
    layer = blocks.layer.select(F.col("region").alias("_br"), "geoid", "_geom")
    # Every footprint against every school block of its region, without any grid.
    brute = probe.crossJoin(layer).filter((F.col("region") == F.col("_br")) & polygons_intersect("_fgeom", "_geom"))
    assert got == bag(brute, KEY)
    assert sum(got.values()) > 0


def test_shuffled_blocks_give_the_same_pairs(spark, sf001, blocks, monkeypatch):
    fp = tables.footprints(spark, sf001)
    twice = fp.union(fp.limit(200))
    expected = bag(B.footprint_block_pairs(twice, blocks), KEY)
    monkeypatch.setattr(B, "BROADCAST_BYTES", 0)
    assert bag(B.footprint_block_pairs(twice, blocks), KEY) == expected


def test_outcomes_cover_every_file(spark, sf001, blocks):
    fp = tables.footprints(spark, sf001)
    out = B.tile_outcomes(fp, blocks)
    names = {r[0] for r in fp.select("source_tile").distinct().collect()}
    rows = out.collect()
    assert {r.name for r in rows} == names
    for r in rows:
        assert (r.status == "error") == (r.error is not None)
        assert r.n_rows >= 0 and ((r.status == "matched") == (r.n_rows > 0))


def test_layer_equals_plan_and_replay_adds_nothing(spark, sf001, blocks):
    fp = tables.footprints(spark, sf001)
    ledger = tables.ledger_lines(spark, sf001)
    expected = bag(B.buildings_near_schools(fp, blocks, ledger), B.OUTPUT_COLUMNS)
    root = tempfile.mkdtemp(prefix="layer-")
    layer = BuildingLayer(spark, root, blocks)
    assert layer.add_table(fp, ledger) > 0
    assert bag(layer.result(), B.OUTPUT_COLUMNS) == expected
    assert layer.add_table(fp, ledger) == 0  # nothing left to do
    # A crash after the rows were written and before the outcomes were recorded: the outcome
    # table made by this test is removed, and the files are processed again.
    shutil.rmtree(os.path.join(root, "outcomes"))
    layer.add_table(fp, ledger)
    assert bag(layer.result(), B.OUTPUT_COLUMNS) == expected


def _split(src, dst_folder, name, order_col, parts):
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(order_col)
    os.makedirs(os.path.join(dst_folder, f"{name}.parquet"), exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    out = []
    for i in range(parts):
        path = os.path.join(dst_folder, f"{name}.parquet", f"part-{i:03d}.parquet")
        out.append((path, table.slice(i * step, step)))
    return out


def test_running_counts_equal_batch(spark, sf001, blocks):
    stage = tempfile.mkdtemp(prefix="arrivals-")
    fp_parts = _split(sf001, stage, tables.FOOTPRINTS, "ingested_at", 2)
    schema = tables.footprints(spark, sf001).schema
    root = tempfile.mkdtemp(prefix="counts-")
    for upto in (1, 2):
        for path, part in fp_parts[:upto]:
            if not os.path.exists(path):
                pq.write_table(part, path)
        counts = MatchCountStream(spark, root, blocks, schema)
        counts.start(tables.stream_table(spark, stage, tables.FOOTPRINTS, 1)).awaitTermination()
    fp = tables.footprints(spark, sf001)
    cols = ["source_tile", "region", "pairs", "blocks", "buildings"]
    assert bag(counts.result(), cols) == bag(B.match_counts(fp, B.footprint_block_pairs(fp, blocks)), cols)


def test_height_reports_equal_pandas(spark, sf001, blocks):
    import math

    fp = tables.footprints(spark, sf001)
    pairs = B.footprint_matches(fp, blocks).select("building_id", "source_tile", "feature_index", "region", "geoid", "height")
    pdf = pairs.toPandas()

    def tallest(h, positive):
        h = h.dropna()
        h = h[h > 0] if positive else h
        return h.max() if len(h) else None

    per_building = pdf.groupby("building_id")["height"].apply(lambda h: tallest(h, True))
    want = {}
    for region, grp in pdf.groupby("region"):
        hs = [per_building[b] for b in grp["building_id"].unique()]
        known = [h for h in hs if h is not None and not math.isnan(h)]
        want[region] = (len(hs), len(known), round(sum(known) / len(known), 6) if known else None)
    got = {r.region: (r.n_buildings, r.n_known, None if r.mean_height is None else round(r.mean_height, 6)) for r in B.height_by_region(pairs).collect()}
    assert got == want

    tallest_any = pdf.groupby("building_id")["height"].apply(lambda h: tallest(h, False))
    blocks_want = {}
    for (region, geoid), grp in pdf.groupby(["region", "geoid"]):
        hs = [tallest_any[b] for b in grp["building_id"].unique()]
        known = [h for h in hs if h is not None and not math.isnan(h)]
        blocks_want[(region, geoid)] = (grp["building_id"].nunique(), len(grp), round(sum(known) / len(known), 6) if known else None)
    blocks_got = {
        (r.region, r.geoid): (r.n_buildings, r.n_pairs, None if r.mean_height is None else round(r.mean_height, 6))
        for r in B.buildings_per_school_block(pairs).collect()
    }
    assert blocks_got == blocks_want


def test_stream_error_and_ledger_files(spark, sf001, blocks):
    import pyarrow as pa

    fp_all = pq.read_table(os.path.join(sf001, "footprints.parquet"))
    outcomes = {r.name: r for r in B.tile_outcomes(tables.footprints(spark, sf001), blocks).collect()}
    matched = sorted(n for n, r in outcomes.items() if r.status == "matched")
    assert len(matched) >= 3
    good, broken, listed = matched[:3]
    stage = tempfile.mkdtemp(prefix="arrivals-")
    os.makedirs(os.path.join(stage, "footprints.parquet"))
    os.makedirs(os.path.join(stage, "tile_listing.parquet"))
    names = fp_all.column("source_tile").to_pylist()
    parts = []
    for name in (good, broken, listed):
        part = fp_all.filter(pa.array([n == name for n in names]))
        if name == broken:
            # The file's coordinate system is removed: made up for the test.
            part = part.set_column(part.schema.get_field_index("srid"), "srid", pa.nulls(part.num_rows, pa.int32()))
        parts.append(part)
    pq.write_table(pa.concat_tables(parts), os.path.join(stage, "footprints.parquet", "part-000.parquet"))
    # Two equal listings of 5,000 bytes admit each file (made-up listings).
    t0 = 1_770_000_000_000_000
    listing = pa.table(
        {
            "entry_id": pa.array(range(6), pa.int64()),
            "listed_at": pa.array([t0 + i * 15_000_000 for i in range(6)], pa.timestamp("us", tz="UTC")),
            "path": [f"/incoming/{n}" for n in (good, broken, listed) for _ in range(2)],
            "name": [n for n in (good, broken, listed) for _ in range(2)],
            "length": pa.array([5000] * 6, pa.int64()),
            "modified_at": pa.array([t0] * 6, pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(listing, os.path.join(stage, "tile_listing.parquet", "part-000.parquet"))
    ledger = spark.createDataFrame([(1, f"  {listed}\r"), (2, "   ")], "line_no long, line string")
    root = tempfile.mkdtemp(prefix="stream-")
    stream = TileCompletionStream(spark, root, blocks, ledger)
    arriving = [tables.stream_table(spark, stage, t) for t in (tables.FOOTPRINTS, tables.TILE_LISTING)]
    stream.start(*arriving).awaitTermination()
    got = {r.name: r.status for r in stream.finished().collect()}
    assert got == {good: "matched", broken: "error"}
    assert {r.source_tile for r in stream.result().select("source_tile").distinct().collect()} == {good}
    assert {r.name for r in stream.retirable().collect()} == {good}
    before = bag(stream.result(), B.OUTPUT_COLUMNS)
    # Adding the files again, as a batch that broke off does, leaves one copy of each row.
    rows = spark.read.parquet(os.path.join(stage, "footprints.parquet")).filter(F.col("source_tile").isin(good, broken))
    stream.layer.add_files(rows, B.tile_status(rows), batch_id=0)
    assert bag(stream.result(), B.OUTPUT_COLUMNS) == before


def test_sketches_within_their_error(spark, sf001, blocks):
    fp = tables.footprints(spark, sf001)
    pairs = B.footprint_matches(fp, blocks).select("building_id", "source_tile", "feature_index", "region", "geoid", "height")
    exact = {(r.source_tile, r.region): r.buildings for r in B.match_counts(fp, pairs).collect()}
    approx = {(r.source_tile, r.region): r.approx_buildings for r in B.approx_match_counts(fp, pairs).collect()}
    assert approx.keys() == exact.keys()
    close = [abs(approx[k] - v) <= 0.05 * v for k, v in exact.items()]
    assert sum(close) >= 0.95 * len(close)
    assert all(approx[k] == 0 for k, v in exact.items() if v == 0)
    heights = B.building_heights(pairs, positive_only=True).toPandas().dropna()
    for r in B.approx_height_quantiles(pairs).collect():
        h = sorted(heights[heights.region == r.region].height)
        n = len(h)
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i for i, x in enumerate(h, 1) if x == value]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("job", [B.buildings_per_school_block_job, B.buildings_per_school_job])
def test_reports_match_the_footprints_once(spark, sf001, job):
    """The reports read written pairs several times: no shape is decoded in their own plans."""
    report = job(spark, sf001)
    assert report.count() > 0
    assert "ArrowEvalPython" not in report._jdf.queryExecution().executedPlan().toString()
