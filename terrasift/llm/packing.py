"""Packs tokenised documents into fixed-length training rows, as binary id matrices.

Documents are encoded with an end id and, when longer than a row, cut into pieces of a row's
length; no token is lost. Pieces are packed best fit, longest first: a segment tree over the free
capacities finds the fullest row that still takes a piece. Each task packs ``TOKENS_AT_ONCE``
tokens at a time, so memory is bounded, no shuffle is needed and rows are filled all but the last few.

Each output row is one line of the id matrix: ``token_ids`` (little-endian uint16 or uint32,
padded with ``pad_id``), ``cumulative_lengths`` (0 and the end of every segment), ``position_ids``
(restarting at 0 with every segment, same integer type) and ``segments`` (document, piece number).

Null texts count as empty and give the end id alone; repeated rows are packed each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from terrasift.llm.sentencepiece_codec import model_bytes

ROW_LENGTH = 2048
TOKENS_AT_ONCE = 4_000_000
PAD_ID = 0


class FreeCapacities:
    """Segment tree over capacities 0 to ``most``: finds the smallest open one that suffices."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.open = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def _count(self, capacity: int, change: int) -> None:
        at = capacity + self.size
        while at:
            self.open[at] += change
            at //= 2

    def take(self, wanted: int) -> tuple[int, int] | None:
        """Removes and returns (capacity, row) of the best fit for ``wanted``, if there is one."""
        at = wanted + self.size
        while not self.open[at]:
            while at & 1:  # nothing to the right below this parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        capacity = at - self.size
        self._count(capacity, -1)
        return capacity, self.rows[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Indices of the pieces in each row."""
    free, rows = FreeCapacities(row_length), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = free.take(length)
        if found is None:
            found = (row_length, len(rows))
            rows.append([])
        capacity, row = found
        rows[row].append(i)
        if capacity > length:
            free.add(capacity - length, row)
    return rows


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row_length: int = ROW_LENGTH, pad_id: int = PAD_ID, model_path: str | None = None) -> DataFrame:
    """The packed rows of ``docs``."""
    model = model_bytes(model_path)
    id_type = dict(docs.dtypes)[doc_id]

    def packed(pieces: list[tuple[object, int, np.ndarray]], kind: np.dtype, out: pa.Schema) -> pa.RecordBatch:
        columns: dict[str, list] = {name: [] for name in out.names}
        steps = np.arange(row_length, dtype=kind)
        for row in best_fit_decreasing(np.array([len(ids) for _, _, ids in pieces]), row_length):
            parts = [pieces[i][2] for i in row]
            ends = np.cumsum([0, *map(len, parts)])
            line = np.full(row_length, pad_id, dtype=kind)
            line[: ends[-1]] = np.concatenate(parts)
            places = np.zeros(row_length, dtype=kind)
            places[: ends[-1]] = np.concatenate([steps[: len(p)] for p in parts])
            columns["token_ids"].append(line.tobytes())
            columns["cumulative_lengths"].append(ends.tolist())
            columns["position_ids"].append(places.tobytes())
            columns["segments"].append([{"doc_id": pieces[i][0], "piece": pieces[i][1]} for i in row])
        return pa.RecordBatch.from_pydict(columns, schema=out)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, pieces, held = sentencepiece.SentencePieceProcessor(model_proto=model), [], 0
        kind = np.dtype("<u2" if max(own.get_piece_size(), row_length) <= 1 << 16 else "<u4")
        out = None
        for batch in batches:
            out = out or pa.schema(
                [
                    ("token_ids", pa.binary()),
                    ("cumulative_lengths", pa.list_(pa.int32())),
                    ("position_ids", pa.binary()),
                    ("segments", pa.list_(pa.struct([("doc_id", batch.schema.field(0).type), ("piece", pa.int32())]))),
                ]
            )
            for doc, content in zip(batch.column(0), batch.column(1), strict=True):
                encoded = own.encode(content.as_py() or "", add_eos=True)
                ids = np.fromiter(encoded, kind, len(encoded))
                pieces += [(doc.as_py(), k, ids[at : at + row_length]) for k, at in enumerate(range(0, len(ids), row_length))]
                held += len(ids)
                if held >= TOKENS_AT_ONCE:
                    yield packed(pieces, kind, out)
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces, kind, out)

    schema = f"token_ids binary, cumulative_lengths array<int>, position_ids binary, segments array<struct<doc_id: {id_type}, piece: int>>"
    return docs.select(doc_id, text).mapInArrow(pack_partition, schema)


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
