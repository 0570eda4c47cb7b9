"""SentencePiece BPE encoding by backtracking, and decoding, of a text column.

A merge-type encoding of a text is the only sequence of pieces in which every two neighbours
survive being merged again together. The encoder uses that: an Aho-Corasick automaton finds
all pieces at every position, a search places the longest piece that is compatible with the
one before it, and positions found to lead nowhere are remembered in a bitfield, so each is
left for good at most once. Results equal those of the sentencepiece library.

Null texts count as empty: they encode to the end id alone and decode to an empty text. Repeated
rows are encoded each on its own; further columns stay as they are.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.batches import few_rows

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"
# Entries of some 250 bytes, kept for the life of a Python worker.
CACHED_CHUNKS = 1 << 18
CACHED_PAIRS = 1 << 17


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model, given as the model file's bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.ids, self.scores = {}, {}
        self.automaton = ahocorasick.Automaton()
        for i in range(lib.get_piece_size()):
            if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i):
                continue
            piece = lib.id_to_piece(i)
            self.ids[piece], self.scores[piece] = i, lib.get_score(i)
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end_id = lib.eos_id()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), "") for p in self.ids}
        self.chunks = self._chunk_pattern()
        self.chunk_ids = lru_cache(CACHED_CHUNKS)(self._chunk_ids)
        self.compatible = lru_cache(CACHED_PAIRS)(self._compatible)

    def _chunk_pattern(self) -> re.Pattern:
        """Cuts a text into chunks that no piece of the vocabulary spans: encoded one by one, they give the same ids.

        A chunk is spaces, then either letters or other characters. Letters that some piece holds
        beside another kind of character count as other characters.
        """
        beside = re.compile(r"(?=([^\W\d_])[^\w▁]|([^\W\d_])[\d_]|[^\w▁]([^\W\d_])|[\d_]([^\W\d_]))")
        mixed = re.escape("".join(sorted({c for p in self.ids for m in beside.findall(p) for c in m})))
        chunks = re.compile(f"{SPACE}*(?:[^\\W\\d_{mixed}]+|(?:[^{SPACE}\\w]|[\\d_{mixed}])+)|{SPACE}+")
        return chunks if all(len(chunks.findall(p)) == 1 for p in self.ids) else re.compile("(?s).+")

    def merge(self, text: str) -> list[str]:
        """Plain merging: join the best-scored neighbours, the leftmost on a tie, until none is left."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def pieces(self, text: str) -> list[str]:
        """The pieces of a normalised text; a character that no piece holds stands alone."""
        # Matches come by their end, so what stays for a start is its longest piece.
        longest = {end - length: length for end, length in self.automaton.iter(text)}
        failed = bytearray(len(text) // 8 + 1)
        compatible, shorter, size = self.compatible, self.shorter, len(text)
        path, at, before = [""], 0, ""
        piece = text[: longest.get(-1, 1)]
        while at < size:
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and compatible(before, piece):
                    path.append(piece)
                    at, before = end, piece
                    piece = text[at : at + longest.get(at - 1, 1)]
                    break
                piece = shorter.get(piece, "")
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = path.pop()
                at, before = at - len(piece), path[-1]
                piece = shorter.get(piece, "")
        return path[1:]

    def _chunk_ids(self, chunk: str) -> bytes:
        out: list[int] = []
        for piece in self.pieces(chunk):
            known = self.ids.get(piece)
            if known is None:
                out += [self.byte_ids[b] for b in piece.encode("utf-8")]
            else:
                out.append(known)
        return array("i", out).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text (int32), without an end id."""
        chunks = self.chunks.findall(self.library.normalize(text))
        return np.frombuffer(b"".join(map(self.chunk_ids, chunks)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(1)
def codec(model: bytes) -> PieceCodec:
    """One codec for each Python worker."""
    return PieceCodec(model)


def model_bytes(path: str | None = None) -> bytes:
    """The model file, by default that of the folder ``TOKENIZER_DIR`` names; sent to the executors with the task."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)).read_bytes()


def id_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def encode_and_decode(docs: DataFrame, text: str = "text", model_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (ending in the end id) and ``decoded_text``, in place of columns so named."""
    model = model_bytes(model_path)

    @F.arrow_udf("struct<token_ids: array<int>, decoded_text: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for texts in few_rows(batches):
            ids, back = [], []
            for t in texts:
                row = np.append(own.encode(t.as_py() or ""), np.int32(own.end_id))
                ids.append(row)
                back.append(own.decode(row))
            yield pa.StructArray.from_arrays([id_lists(ids), pa.array(back, pa.string())], ["token_ids", "decoded_text"])

    out = docs.withColumn("_coded", coded(F.col(text)))
    return out.withColumns({"token_ids": F.col("_coded.token_ids"), "decoded_text": F.col("_coded.decoded_text")}).drop("_coded")


def encoded_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
