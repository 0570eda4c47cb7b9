"""The building layer as files are added to it, and running match counts.

A tile file is the unit of work: it is matched whole against the school blocks, which are loaded once and reused.
Its rows are written to ``buildings/source_tile=<name>`` by dynamic partition overwrite, so a file processed again
replaces its rows instead of adding to them. Only after the rows are committed is the file's outcome (``matched``,
``empty`` or ``error``) appended to ``outcomes/``. An error file is recorded but never counted as done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift import session
from terrasift.functions import crs
from terrasift.operators.ledger import not_in_ledger
from terrasift.plans import buildings as B
from terrasift.plans import school_blocks as sb
from terrasift.sources import tables
from terrasift.sources.layer_files import write_label

ARRIVALS_SCHEMA = "name string, admitted_at timestamp, last_row_at timestamp, paths array<string>"
OUTCOME_SCHEMA = f"{ARRIVALS_SCHEMA}, status string, n_rows bigint, error string, n_input bigint, batch_id bigint"
LAYER_SCHEMA = "building_id bigint, source_tile string, feature_index bigint, height double, ingested_at timestamp, geometry binary"
COUNT_SCHEMA = "source_tile string, region string, pairs bigint, blocks bigint, buildings bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise


class Landing:
    """Footprint rows as they arrived: ``batch_id=N/source_tile=<file>/``, replay-safe.

    A replayed micro-batch overwrites its own folder. Reading the rows of some files prunes
    to those files' folders, so the work of a batch grows with the files it touches, not
    with everything landed so far.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._read_schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])

    def land(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("source_tile").parquet(f"{self.path}/batch_id={batch_id}")

    def rows(self, names: list[str] | None = None) -> DataFrame:
        """Landed rows, of the named files only when ``names`` is given."""
        try:
            df = self.spark.read.schema(self._read_schema).option("basePath", self.path).parquet(f"{self.path}/batch_id=*")
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], self.schema)
            raise
        if names is not None:
            df = df.filter(F.col("source_tile").isin(sorted(names)))
        # Landed batches are many small files, which a scan packs into few tasks.
        return tables.spread(df.select(*self.schema.fieldNames()), ["source_tile", "feature_index"])


class BuildingLayer:
    """The building layer of one output folder, with a record of every file's outcome."""

    def __init__(self, spark: SparkSession, root: str, blocks: sb.SchoolBlocks):
        self.spark = spark
        self.root = root.rstrip("/")
        self.blocks = blocks
        self.output_path = f"{self.root}/buildings"
        self.outcomes_path = f"{self.root}/outcomes"

    def outcomes(self) -> DataFrame:
        """The latest outcome per file name."""
        recorded = _read_or_empty(self.spark, self.outcomes_path, OUTCOME_SCHEMA)
        order = F.struct("batch_id", "n_input")
        latest = recorded.groupBy("name").agg(F.max_by(F.struct(*[c for c in recorded.columns if c != "name"]), order).alias("o"))
        return latest.select("name", "o.*")

    def add_table(self, footprints: DataFrame, ledger_lines: DataFrame | None = None) -> int:
        """Adds a table of complete files; returns how many of them weren't done yet.

        Files that the ledger names are skipped, and so are those recorded with all the rows they have now.
        """
        status = B.tile_status(footprints)
        if ledger_lines is not None:
            status = not_in_ledger(status, "source_tile", ledger_lines)
        done = self.outcomes().filter(F.col("status") != B.ERROR).select(F.col("name").alias("source_tile"), "n_input")
        status = session.materialize(status.join(done, ["source_tile", "n_input"], "left_anti"), session.run_folder(self.spark, "tile-status"))
        n = status.count()
        if n:
            self.add_files(footprints, status)
        return n

    def add_files(self, footprints: DataFrame, status: DataFrame, batch_id: int = -1, arrivals: DataFrame | None = None) -> None:
        """Matches the files of ``status``, replaces their part of the layer, then records their outcomes.

        ``arrivals`` holds what is known of the files' arrival: ``name``, ``admitted_at``, ``last_row_at``, ``paths``.
        """
        status = session.materialize(status, session.run_folder(self.spark, "tile-status"))
        matched = B.buildings_near_schools(footprints, self.blocks, status=status)
        # Rebalancing gives each file few output files, and a hot one several tasks.
        balanced = matched.hint("rebalance", "source_tile")
        balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_tile").parquet(self.output_path)
        if not session.stage_exists(self.spark, f"{self.output_path}.meta"):
            write_label(self.spark, self.output_path, "buildings", crs.WGS84)
        usable = status.filter(F.col("error").isNull()).select("source_tile")
        written = self._written().join(usable, "source_tile", "left_semi").groupBy("source_tile").agg(F.count(F.lit(1)).alias("_n"))
        n = F.coalesce("_n", F.lit(0))
        outcome = status.join(written, "source_tile", "left").select(
            F.col("source_tile").alias("name"),
            F.when(F.col("error").isNotNull(), F.lit(B.ERROR)).when(n > 0, F.lit(B.MATCHED)).otherwise(F.lit(B.EMPTY)).alias("status"),
            n.alias("n_rows"),
            "error",
            "n_input",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        if arrivals is None:
            arrivals = self.spark.createDataFrame([], ARRIVALS_SCHEMA)
        outcome.join(arrivals, "name", "left").write.mode("append").parquet(self.outcomes_path)

    def _written(self) -> DataFrame:
        return self.spark.read.schema(LAYER_SCHEMA).parquet(self.output_path)

    def result(self) -> DataFrame:
        """The building layer: matched rows of every processed file, in output column order."""
        if not session.stage_exists(self.spark, f"{self.output_path}.meta"):
            return self.spark.createDataFrame([], LAYER_SCHEMA)
        done = self.outcomes().filter(F.col("status") != B.ERROR).select(F.col("name").alias("source_tile"))
        return self._written().join(done, "source_tile", "left_semi").select(*B.OUTPUT_COLUMNS)


class MatchCountStream:
    """Running per-file, per-country match counts, fed by the footprint stream.

    Every batch lands its rows, then recounts each file the batch touched from all of that
    file's landed rows, and replaces the file's count rows, so replays never count twice.
    """

    def __init__(self, spark: SparkSession, root: str, blocks: sb.SchoolBlocks, footprint_schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.blocks = blocks
        self.landing = Landing(spark, f"{self.root}/landing", footprint_schema)
        self.counts_path = f"{self.root}/counts"

    def start(self, footprints: DataFrame, available_now: bool = True):
        writer = footprints.writeStream.foreachBatch(self._batch).option("checkpointLocation", f"{self.root}/_checkpoints/counts")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
        return writer.start()

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        names = sorted(r["source_tile"] for r in batch.select("source_tile").distinct().collect())
        self.landing.land(batch, batch_id)
        if not names:
            return
        rows = self.landing.rows(names)
        counts = B.match_counts(rows, B.footprint_block_pairs(rows, self.blocks))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_tile").parquet(
            self.counts_path
        )

    def result(self) -> DataFrame:
        out = _read_or_empty(self.spark, self.counts_path, COUNT_SCHEMA)
        return out.select("source_tile", "region", "pairs", "blocks", "buildings")
