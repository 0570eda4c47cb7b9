"""GeoJSON feature collections of any size, each read by many tasks.

A collection may be one endless line, so it can't be split at line ends. Spark's text source splits it at
closing braces instead, and hands out the records between them in byte ranges. What a brace means depends on
all text before it, so a file's ranges are read in three steps:

1. each range after a file's first reports how it changes the state of the text, which is the open brackets and
   whether it is inside a string; both for a start inside and outside one;
2. one pass over these reports, a row a range, gives each range the state that it really starts in;
3. each range then cuts out the features that lie in it whole. Pieces of features that cross its borders are put
   together afterwards, and so is the frame: what is left of the file when its features are taken out.

A file is good when its frame is a JSON object with an array ``features`` and every feature is a JSON object.
A file that breaks off has an incomplete frame. Features are returned with their file and byte order; the caller
drops the rows of bad files. Memory holds one batch of records, and one feature.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasift import session
from terrasift.sources.vector_files import crs_srid

TOKENS = re.compile(r'"features"\s*:\s*\[|"(?:[^"\\]|\\.)*("?)|[{}\[\]]', re.S)
STRING_END = re.compile(r'(?:[^"\\]|\\.)*"', re.S)
#: Open brackets around a feature: the collection, and its array of features.
AROUND = "{F"
FRAME_FEATURES = re.compile(r"\{\}(?:\s*,\s*\{\})+")

CHANGE = "struct<closed: int, opened: string, inside: boolean>"
REPORT = f"file string, start bigint, outside {CHANGE}, within {CHANGE}"
PIECES = "file string, start bigint, at bigint, kind string, text string, bytes bigint"
FACTS = T.StructType().add("srid", "integer").add("error", "string")
FEATURE, HEAD, TAIL, FRAME = "feature", "head", "tail", "frame"


class Text:
    """The state of a JSON text that is read in parts: brackets closed from before, brackets opened, inside a string."""

    def __init__(self, opened: str = "", inside: bool = False):
        self.closed, self.opened, self.inside = 0, opened, inside

    def brackets(self, text: str) -> Iterator[tuple[int, str]]:
        """(end, bracket) of each bracket outside strings; the state is that after the bracket."""
        at = 0
        if self.inside:
            end = STRING_END.match(text)
            if end is None:
                return
            self.inside, at = False, end.end()
        for token in TOKENS.finditer(text, at):
            bracket = token[0][-1]
            if token[1] is not None:  # a string, complete or not
                self.inside = not token[1]
                continue
            if bracket in "{[":
                self.opened += "F" if len(token[0]) > 1 else bracket
            elif self.opened:
                self.opened = self.opened[:-1]
            else:
                self.closed += 1
            yield token.end(), bracket


def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes, pa.RecordBatch]]:
    """(file, start, text, first row) for each run of records of one byte range in a batch; braces are put back."""
    for batch in batches:
        files, starts = batch["file"].to_pylist(), batch["start"].to_pylist()
        at = 0
        for end in range(1, len(files) + 1):
            if end == len(files) or starts[end] != starts[at] or files[end] != files[at]:
                data = b"}".join([*batch["value"].slice(at, end - at).to_pylist(), b""])
                yield files[at], starts[at], data, batch.slice(at, 1)
                at = end


def state_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each range changes the state, for both kinds of start."""
    found: dict[tuple[str, int], tuple[Text, Text]] = {}
    for file, start, data, _ in ranges(batches):
        for state in found.setdefault((file, start), (Text(), Text(inside=True))):
            for _ in state.brackets(data.decode(errors="replace")):
                pass
    rows = [{"file": f, "start": s} | {k: {"closed": t.closed, "opened": t.opened, "inside": t.inside} for k, t in zip(("outside", "within"), own, strict=True)} for (f, s), own in found.items()]
    change = pa.struct([("closed", pa.int32()), ("opened", pa.string()), ("inside", pa.bool_())])
    yield pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.string()), ("start", pa.int64()), ("outside", change), ("within", change)]))


def joined_states(reports: pa.Table) -> pa.Table:
    """The state in which each range of a file starts, from the reports of all its ranges."""
    rows, opened, inside = [], "", False
    for report in reports.sort_by("start").to_pylist():
        rows.append({"file": report["file"], "start": report["start"], "opened": opened, "inside": inside})
        change = report["within" if inside else "outside"]
        opened = opened[: max(len(opened) - change["closed"], 0)] + change["opened"]
        inside = change["inside"]
    return pa.Table.from_pylist(rows, pa.schema([("file", pa.string()), ("start", pa.int64()), ("opened", pa.string()), ("inside", pa.bool_())]))


class Cutter:
    """Cuts a byte range into whole features, pieces of features at its borders, and the frame around them."""

    def __init__(self, opened: str, inside: bool):
        self.state = Text(opened, inside)
        self.kind = HEAD if self.in_feature() else None
        self.piece: list[str] = []
        self.frame: list[str] = []
        self.bytes = 0

    def in_feature(self) -> bool:
        return self.state.opened.startswith(AROUND + "{")

    def cut(self, data: bytes) -> Iterator[tuple[str, str]]:
        text = data.decode()
        self.bytes += len(data)
        done = 0
        for end, bracket in self.state.brackets(text):
            if self.kind is None and bracket == "{" and self.state.opened == AROUND + "{":
                self.frame.append(text[done : end - 1] + "{}")
                self.kind, done = FEATURE, end - 1
            elif self.kind and bracket == "}" and self.state.opened == AROUND:
                self.piece.append(text[done:end])
                yield self.kind, "".join(self.piece)
                self.piece, self.kind, done = [], None, end
        (self.piece if self.kind else self.frame).append(text[done:])
        if len(self.frame) > 1000:
            self.frame = [self.short_frame()]

    def short_frame(self) -> str:
        return FRAME_FEATURES.sub("{}", "".join(self.frame))

    def rest(self) -> Iterator[tuple[str, str]]:
        if self.kind:
            yield TAIL if self.kind == FEATURE else HEAD, "".join(self.piece)
        yield FRAME, self.short_frame()


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("at", pa.int64()), ("kind", pa.string()), ("text", pa.string()), ("bytes", pa.int64())])
    now, cutter, at, broken = None, None, 0, False

    def rows(found: Iterator[tuple[str, str]]) -> list[dict]:
        nonlocal at
        out = []
        for kind, text in found:
            out.append({"file": now[0], "start": now[1], "at": at, "kind": kind, "text": text, "bytes": cutter.bytes})
            at += 1
        return out

    for file, start, data, first in ranges(batches):
        if now != (file, start):
            if cutter and not broken:
                yield pa.RecordBatch.from_pylist(rows(cutter.rest()), schema)
            now, at, broken = (file, start), 0, False
            cutter = Cutter(first["opened"][0].as_py() or "", first["inside"][0].as_py() or False)
        if not broken:
            try:
                found = rows(cutter.cut(data))
            except UnicodeDecodeError:  # its frame stays incomplete
                broken = True
                continue
            yield pa.RecordBatch.from_pylist(found, schema)
    if cutter and not broken:
        yield pa.RecordBatch.from_pylist(rows(cutter.rest()), schema)


@F.arrow_udf(FACTS)
def frame_facts(frames: pa.Array) -> pa.Array:
    """The coordinate system that a collection names, and what is wrong with it."""
    rows = []
    for text in frames:
        try:
            frame = json.loads(text.as_py() or "")
            good = isinstance(frame, dict) and isinstance(frame.get("features"), list)
            rows.append({"srid": crs_srid(frame.get("crs")), "error": None} if good else {"srid": None, "error": "not a feature collection"})
        except (ValueError, AttributeError):
            rows.append({"srid": None, "error": "not valid JSON"})
    return pa.array(rows, pa.struct([("srid", pa.int32()), ("error", pa.string())]))


def read_collections(spark: SparkSession, folder: str, glob: str = "*.geojson") -> tuple[DataFrame, DataFrame]:
    """Features (file, start, at, feature) and files (file, srid, error) of the collections in a folder.

    ``start`` and ``at`` order a file's features. ``error`` is null for a complete collection; its features still
    have to be parsed. Spark doesn't list files of no bytes at all. Both tables are written once to the shared work folder.
    """
    meta = "_metadata"
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select(F.col(f"{meta}.file_path").alias("file"), "length")
    records = spark.read.option("lineSep", "}").option("pathGlobFilter", glob).text(folder)
    records = records.select(
        F.col(f"{meta}.file_path").alias("file"),
        F.col(f"{meta}.file_block_start").alias("start"),
        (F.col(f"{meta}.file_block_length") < F.col(f"{meta}.file_size")).alias("shared"),
        F.col("value").cast("binary").alias("value"),
    )
    reports = records.where("shared").select("file", "start", "value").mapInArrow(state_changes, REPORT)
    states = reports.groupBy("file").applyInArrow(joined_states, "file string, start bigint, opened string, inside boolean")
    states = session.materialize(states, session.run_folder(spark, "json-states"))
    # One short row for each range of a file that has several; a shuffle would lose the order of records.
    started = records.select("file", "start", "value").join(F.broadcast(states), ["file", "start"], "left")
    found = session.materialize(started.mapInArrow(pieces, PIECES), session.run_folder(spark, "json-pieces"))

    order = Window.partitionBy("file").orderBy("start", "at")
    borders = found.where(F.col("kind").isin(HEAD, TAIL)).withColumn("feature", F.count_if(F.col("kind") == TAIL).over(order))
    crossing = borders.groupBy("file", "feature").agg(F.min("start").alias("start"), F.min_by("at", "start").alias("at"), F.sort_array(F.collect_list(F.struct("start", "at", "text"))).alias("own"))
    crossing = crossing.select("file", "start", "at", F.array_join("own.text", "").alias("feature"))
    features = found.where(F.col("kind") == FEATURE).select("file", "start", "at", F.col("text").alias("feature")).unionByName(crossing)

    frames = found.where(F.col("kind") == FRAME).groupBy("file").agg(F.sum("bytes").alias("bytes"), F.sort_array(F.collect_list(F.struct("start", "text"))).alias("own"))
    frames = files.join(frames, "file", "left").select("file", "length", "bytes", F.array_join("own.text", "").alias("frame"))
    # A brace was put back after every record, but a file that ends otherwise has none after its last.
    frame = F.when(F.col("bytes") > F.col("length"), F.expr("left(frame, length(frame) - 1)")).otherwise(F.col("frame"))
    facts = frames.select("file", frame_facts(frame).alias("f")).select("file", "f.*")
    return features, session.materialize(facts, session.run_folder(spark, "json-files"))
