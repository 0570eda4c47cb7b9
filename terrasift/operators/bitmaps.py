"""A filter of fixed size that keeps rows from being shuffled when nothing can match them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26  # 8 MB


def possible_matches(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """The rows whose ``keys`` may be among those of ``wanted``.

    ``wanted`` is known by a bitmap of hashes. It never loses a match; with very many keys it lets more rows pass.
    """
    place = F.shiftrightunsigned(F.xxhash64(*keys), 64 - BITS) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.element_at(F.lit([1 << k for k in range(8)]), (at % 8 + 1).cast("int"))) > 0
    return rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_part").where(marked).drop("_part", "_bits")
