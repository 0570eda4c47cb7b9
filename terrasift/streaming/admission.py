"""Admission of arriving tile files from a stream of directory listings.

Each listing row says how long a file was at one moment. A tile path is admitted at the
first listing whose length equals the length of the path's previous listing and is at
least ``MIN_BYTES``; it is admitted at most once. The state kept per path is two values
(the last length seen and whether the path is admitted), held by Spark's state store and
checkpointed with the query, so a stop and restart resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from terrasift.plans.downloads import MIN_BYTES, is_tile

ADMITTED_SCHEMA = "path string, name string, length bigint, admitted_at timestamp"
STATE_SCHEMA = "last_length bigint, admitted boolean"


def _admit(min_bytes: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, admitted = state.get if state.exists else (None, False)
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["listed_at", "entry_id"], kind="stable")
        out = []
        for name, length, listed_at in zip(rows["name"], rows["length"], rows["listed_at"]):
            length = int(length)
            if not admitted and last is not None and length == last and length >= min_bytes:
                admitted = True
                out.append((key[0], name, length, listed_at))
            last = length
        state.update((last, admitted))
        if out:
            yield pd.DataFrame(out, columns=["path", "name", "length", "admitted_at"])

    return step


def admissions(listing: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Streaming admissions: one row per tile path when it becomes admissible."""
    tiles = listing.filter(is_tile("name")).select("path", "name", "length", "listed_at", "entry_id")
    return tiles.groupBy("path").applyInPandasWithState(
        _admit(min_bytes), ADMITTED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_admission(listing: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, min_bytes: int = MIN_BYTES) -> StreamingQuery:
    """Writes admitted entries to a Parquet folder the processing stream reads.

    The file sink logs each committed batch under the output folder, so a replayed batch
    after a restart is not written twice.
    """
    writer = admissions(listing, min_bytes).writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start(out_path)


def read_admitted(spark, out_path: str) -> DataFrame:
    """Admitted entries written so far (empty before the first batch commits)."""
    try:
        return spark.read.schema(ADMITTED_SCHEMA).parquet(out_path)
    except Exception as e:  # the folder does not exist before the first commit
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], ADMITTED_SCHEMA)
        raise


def admitted_names(admitted: DataFrame) -> DataFrame:
    return admitted.select("name").distinct().filter(F.col("name").isNotNull())
