"""Short digests of whole texts that stay alike when the text changes a little.

Every byte triplet of a text, ``SPACING`` bytes apart, is hashed to one of ``BUCKETS`` buckets. The digest
holds the text's length on a logarithmic scale, then for each bucket the quartile of its count among all
buckets, in two bits. Texts that share most of their wording have most buckets in the same quartiles,
however long they are, and the digest doesn't tell where the change is.

``likeness`` is 1 for equal digests and falls with the difference of quartiles and lengths to 0, the least
that it gives.

Texts count as if padded at both ends, so that the shortest have triplets too. A null text counts as empty;
two empty texts are alike, an empty and another text aren't. Equal texts have equal digests. Long texts are
counted in pieces, with bounded memory. Both functions work on columns, so other columns and rows stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from terrasift.llm.batches import few_rows

BUCKETS = 256
SPACING = 4
PIECE = 1 << 20
LENGTH_STEPS = 8  # per doubling of the length
LENGTH_WEIGHT = 2
#: The difference of two texts without anything in common: that of two random quartiles in each bucket.
UNRELATED = 1.25 * BUCKETS


def bucket_counts(data: bytes) -> np.ndarray:
    """How many of the triplets fall in each bucket."""
    reach = 2 * SPACING
    padded = np.frombuffer(bytes(reach) + data + bytes(reach), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(padded) - reach if data else 0, PIECE):
        piece = padded[at : at + PIECE + reach].astype(np.uint32)
        triplets = piece[:-reach] | piece[SPACING:-SPACING] << 8 | piece[reach:] << 16
        mixed = triplets * np.uint32(0x9E3779B1)
        mixed = (mixed ^ mixed >> 15) * np.uint32(0x85EBCA77)
        counts += np.bincount(mixed >> 24, minlength=BUCKETS)
    return counts


def fingerprint(text: str | None) -> str:
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = bucket_counts(data)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quartiles @ np.array([64, 16, 4, 1], dtype=np.uint8)
    length = min(255, round(LENGTH_STEPS * np.log2(1 + len(data))))
    return f"{length:02x}{packed.tobytes().hex()}"


def unpacked(digests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(lengths, quartiles by bucket) of many digests."""
    data = np.frombuffer(bytes.fromhex("".join(digests)), dtype=np.uint8).reshape(-1, 1 + BUCKETS // 4)
    quartiles = data[:, 1:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8) & 3
    return data[:, 0].astype(np.int64), quartiles.reshape(len(data), BUCKETS).astype(np.int64)


def likeness_of(a: list[str], b: list[str]) -> np.ndarray:
    (len_a, in_a), (len_b, in_b) = unpacked(a), unpacked(b)
    apart = np.abs(in_a - in_b).sum(axis=1) + LENGTH_WEIGHT * np.abs(len_a - len_b)
    # Short texts fill few buckets; they can't differ in more than those.
    most = np.clip(np.maximum(in_a, in_b).sum(axis=1), 1, UNRELATED)
    return np.clip(1 - apart / most, 0.0, 1.0)


def fingerprints(text: Column) -> Column:
    """The digest of each text."""

    @F.arrow_udf("string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in few_rows(batches):
            yield pa.array([fingerprint(t.as_py()) for t in texts], pa.string())

    return digests(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike the texts behind two digests are, from 0 to 1; null where a digest is missing."""

    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        known = [x is not None and y is not None for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True)]
        mask = pa.array(known, pa.bool_())
        found = iter(likeness_of(left.filter(mask).to_pylist(), right.filter(mask).to_pylist()).tolist())
        return pa.array([next(found) if k else None for k in known], pa.float64())

    return compared(a, b)

