"""A manifest that proves a dataset unchanged: hash trees over documents, one per group, and one over the groups.

A leaf is the digest of a document's columns. Within a group the leaves stand in order; every ``RUN``
neighbours become their digest, level by level, until one is left: the group's root. The group roots,
ordered by group, become the dataset's root in the same way. Whoever holds a document and the digests
beside its path can recompute the root without the other documents.

Levels are strings of hexadecimal digests put together. An aligned block of ``RUN ** BLOCK_LEVELS``
nodes keeps each of its levels as one such string: parents are hashes of its substrings of fixed width,
and the digests beside a path are the substrings on both sides of a node. The roots of the blocks are the
nodes of the next level of blocks. So no task holds more than a block, however large a group is.

Null is a group of its own and comes first; groups are ordered by their UTF-8 bytes. Null columns have
their own mark in a leaf, distinct from an empty text. Rows with equal order keys are ordered by digest,
and repeated rows are leaves of their own. An empty table gives no rows. Very long texts are only hashed.
Input columns named like an added one (``subroot``, ``root``, ``path``) are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.session import materialize, run_folder

RUN = 3
BLOCK_LEVELS = 6
BLOCK = RUN**BLOCK_LEVELS
HEX = 64
SEGMENTS = "array<struct<left: binary, right: binary>>"


def digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, or a dash for null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def digest_of_path(path: Column) -> Column:
    """Digest of all digests beside a path, from leaf to root and left to right."""
    return digest(F.aggregate(path, F.lit("").cast("binary"), lambda text, s: F.concat(text, s["left"], s["right"])))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda node, s: digest(F.concat(s["left"], node.cast("binary"), s["right"])))


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's ``place`` in its ``tree``, and ``total``, the tree's nodes; a large tree is spread over tasks."""
    spark = nodes.sparkSession
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The upper bits of the id are the partition, so ids ascend over the whole table.
    rows = materialize(ordered.withColumn("id", F.monotonically_increasing_id()), run_folder(spark, "ordered-nodes"))
    rows = rows.withColumn("part", F.shiftright("id", 33))
    pieces = rows.groupBy("tree", "part").agg(F.min("id").alias("start"), F.count("*").alias("n"))
    offsets = materialize(
        pieces.selectExpr(
            "tree",
            "part",
            "start - (sum(n) over (partition by tree order by part) - n) as shift",
            "sum(n) over (partition by tree) as total",
        ),
        run_folder(spark, "node-offsets"),
    )
    return rows.join(offsets, ["tree", "part"]).withColumn("place", F.col("id") - F.col("shift")).drop("id", "part", "shift")


def parents(level: Column) -> Column:
    """The next level: the digest of every run of neighbours."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * HEX)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: digest(F.substring(level, i * RUN * HEX + 1, F.lit(RUN * HEX)))), "").cast("binary")


def blocks_of(nodes: DataFrame) -> DataFrame:
    """Per aligned block: its nodes' rows in order, its levels as strings, and the digest that is left of it."""
    own = F.sort_array(F.collect_list(F.struct("place", "digest", "row")))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.first("total").alias("total"), own.alias("nodes"))
    blocks = blocks.select("tree", "block", "total", F.col("nodes.row").alias("rows"), F.array_join("nodes.digest", "").cast("binary").alias("level0"))
    for k in range(BLOCK_LEVELS):
        level = F.col(f"level{k}")
        # A tree with one node left is complete.
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("total") > RUN**k, parents(level)).otherwise(level))
    height = reduce(Column.__add__, [(F.col("total") > RUN**k).cast("int") for k in range(BLOCK_LEVELS)])
    levels = F.slice(F.array(*[f"level{k}" for k in range(BLOCK_LEVELS)]), F.lit(1), height)
    return blocks.select("tree", "block", "total", "rows", levels.alias("levels"), F.col(f"level{BLOCK_LEVELS}").cast("string").alias("digest"))


def segments(levels: Column, place: Column) -> Column:
    """The digests left and right of a node's path within its block, for each level."""

    def beside(level: Column, k: Column) -> Column:
        node = F.floor(place / F.get(F.lit([RUN**i for i in range(BLOCK_LEVELS)]), k)).cast("int")
        at = node % RUN
        left = F.substring(level, (node - at) * HEX + 1, at * HEX)
        return F.struct(left.alias("left"), F.substring(level, (node + 1) * HEX + 1, (RUN - 1 - at) * HEX).alias("right"))

    return F.transform(levels, beside)


def with_paths(nodes: DataFrame, grouped: bool) -> DataFrame:
    """(row, subroot, root, path) of each node of every tree; ``grouped`` trees get a tree over their roots."""
    spark = nodes.sparkSession
    blocks = materialize(blocks_of(nodes), run_folder(spark, "tree-blocks"))
    if blocks.where(F.col("total") > BLOCK).isEmpty():  # each tree is one block
        if grouped:
            roots = blocks.select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"))
            crown = with_paths(numbered(roots, ["row"]), grouped=False).select("row.tree", "root", "path")
            blocks = blocks.join(crown, "tree").withColumn("subroot", F.col("digest"))
        else:
            blocks = blocks.select("*", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(SEGMENTS).alias("path"))
    else:
        parts = F.ceil(F.col("total") / BLOCK).alias("total")
        above = with_paths(blocks.select("tree", F.col("block").alias("place"), parts, "digest", F.struct("tree", "block").alias("row")), grouped)
        blocks = blocks.join(above.select("row.*", "subroot", "root", "path"), ["tree", "block"])
    found = F.transform("rows", lambda row, i: F.struct(row.alias("row"), F.concat(segments(F.col("levels"), i), F.col("path")).alias("path")))
    return blocks.select(F.explode(found).alias("found"), "subroot", "root").select("found.row", "subroot", "root", "found.path")


def with_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with their group's root ``subroot``, the dataset's ``root``, and ``path``, the digests beside the way there."""
    added = ("subroot", "root", "path")
    # Null groups come before the empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    proven = with_paths(numbered(rows, ["key", "digest"]).drop("key"), grouped=True)
    return proven.select(*[F.col("row")[c].alias(c) for c in leaves.columns if c.lower() not in added], *added)
