"""Tile files finished one by one, whichever comes last: a file's rows or the listing that admits it.

Directory listings and footprint rows feed one stateful stream, keyed by file name. The state of a name holds
the last length seen per path, when a path was admitted, when the latest row arrived, and which input files
hold the rows. Whenever both sides are known and one of them changed, the name is emitted, so a file admitted
after its last row needs no further row. The state doesn't depend on which stream runs ahead or how the input is
cut into batches, as long as each stream is in its own order.

Footprint rows are summed up per Arrow batch before the shuffle: a name, a time and an input file travel, never a
shape. The rows of emitted names are then read from the input files themselves, not from a copy.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from terrasift import session
from terrasift.operators.ledger import not_in_ledger
from terrasift.plans import buildings as B
from terrasift.plans import school_blocks as sb
from terrasift.plans.downloads import MIN_BYTES, is_tile
from terrasift.streaming.building_stream import BuildingLayer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Times are microseconds since 1970, so that no time zone applies to them in Python.
ARRIVAL_SCHEMA = "name string, file string, row_at bigint"
FINISHED_SCHEMA = "name string, admitted_at bigint, last_row_at bigint, paths array<string>, files array<string>"
STATE_SCHEMA = "paths string, files string, last_row_at bigint"


def _arrivals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield rows.groupby(["name", "file"], as_index=False)["row_at"].max()


def _finish(min_bytes: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = state.get if state.exists else ("{}", "[]", None)
        paths, files, last_row = json.loads(stored[0]), set(json.loads(stored[1])), stored[2]
        changed, listings = False, []
        for events in batches:
            rows = events[events["file"].notna()]
            if len(rows):
                changed = True
                files.update(rows["file"])
                times = [t for t in (last_row, rows["row_at"].max()) if not pd.isna(t)]
                last_row = int(max(times)) if times else None
            listings.append(events[events["file"].isna()])
        listed = pd.concat(listings, ignore_index=True).sort_values(["listed_at", "entry_id"], kind="stable")
        for path, length, listed_at in zip(listed["path"], listed["length"], listed["listed_at"]):
            length = None if pd.isna(length) else int(length)
            before, admitted = paths.get(path, (None, None))
            if admitted is None and length is not None and length == before and length >= min_bytes:
                admitted, changed = int(listed_at), True
            paths[path] = (length, admitted)
        state.update((json.dumps(paths), json.dumps(sorted(files)), last_row))
        admitted = {path: at for path, (_, at) in paths.items() if at is not None}
        if changed and admitted and files:
            row = (key[0], min(admitted.values()), last_row, sorted(admitted), sorted(files))
            yield pd.DataFrame([row], columns=["name", "admitted_at", "last_row_at", "paths", "files"])

    return step


def finished_files(footprints: DataFrame, listing: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """A stream of tile files that have rows and an admitted path, again whenever more of either arrives.

    Rows without a time count as rows. Names and paths that are null are left out.
    """
    rows = footprints.filter(is_tile("source_tile")).select(
        F.col("source_tile").alias("name"), F.col("_metadata.file_path").alias("file"), F.unix_micros("ingested_at").alias("row_at")
    )
    listings = listing.filter(is_tile("name") & F.col("path").isNotNull()).select(
        "name", "path", "length", F.unix_micros("listed_at").alias("listed_at"), "entry_id"
    )
    events = rows.mapInPandas(_arrivals, ARRIVAL_SCHEMA).unionByName(listings, allowMissingColumns=True)
    return events.groupBy("name").applyInPandasWithState(
        _finish(min_bytes), FINISHED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


class TileCompletionStream:
    """The building layer below ``root``, grown by every tile file as soon as it is finished.

    A finished file's matches replace its part of the layer, and then its outcome is recorded, so a batch that
    breaks off and is run again neither loses nor repeats rows. Files that ``ledger_lines`` names are skipped.
    Nothing is deleted: ``retirable`` lists the paths whose rows and record are written.
    """

    def __init__(self, spark: SparkSession, root: str, blocks: sb.SchoolBlocks, ledger_lines: DataFrame | None = None):
        self.spark = spark
        self.layer = BuildingLayer(spark, root, blocks)
        self.ledger_lines = ledger_lines

    def start(self, footprints: DataFrame, listing: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Both streams must come from files; with ``available_now`` the query ends when these are used up."""
        schema = footprints.schema

        def process(finished: DataFrame, batch_id: int) -> None:
            self._process(finished, batch_id, schema)

        writer = finished_files(footprints, listing).writeStream.foreachBatch(process).option(
            "checkpointLocation", f"{self.layer.root}/_checkpoints/completion"
        )
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")).start()

    def _process(self, finished: DataFrame, batch_id: int, schema) -> None:
        if self.ledger_lines is not None:
            finished = not_in_ledger(finished, "name", self.ledger_lines)
        times = [F.timestamp_micros(c).alias(c) for c in ("admitted_at", "last_row_at")]
        # Written once: reading the stream's batch twice would run the state function twice.
        names = session.materialize(finished.select("name", *times, "paths", "files"), session.run_folder(self.spark, "finished-files"))
        # As many names as the batch has input files, which the file source lists on the driver too.
        files = [unquote(r["file"]) for r in names.select(F.explode("files").alias("file")).distinct().collect()]
        if files:
            rows = self.spark.read.schema(schema).parquet(*files)
            wanted = rows.join(names.select(F.col("name").alias("source_tile")), "source_tile", "left_semi")
            self.layer.add_files(wanted, B.tile_status(wanted), batch_id, names.drop("files"))

    def finished(self) -> DataFrame:
        """One row per finished file: when it was admitted, complete and finished, and its outcome."""
        return self.layer.outcomes().select(
            "name", "admitted_at", "last_row_at", F.greatest("admitted_at", "last_row_at").alias("finished_at"), "status", "n_rows", "error"
        )

    def result(self) -> DataFrame:
        return self.layer.result()

    def retirable(self) -> DataFrame:
        """Admitted paths of files that are done (matched or empty): safe to delete or archive."""
        done = self.layer.outcomes().filter(F.col("status") != B.ERROR)
        return done.select(F.explode("paths").alias("path"), "name", "status")
