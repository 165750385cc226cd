"""Shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards.  It starts as one bucket; a bucket
above the byte limit splits on the next hash bit, and only such buckets do, so
shards differ in depth but each fits the limit.  Bucket sizes come from sums
per hash prefix, so no step sees more of a bucket than its totals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.operators.joins import broadcast_if_small
from decanter.session import checkpoint_root

HASH_BITS = 62
# Directory bits beyond those that an even spread would need, and bits added
# for buckets that are still too large at the end of the directory.
SPARE_BITS = 4
DEEPER_BITS = 8


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("__hash", HASH_BITS - bits)


def _bucket_totals(rows: DataFrame, low: int, high: int) -> DataFrame:
    """Bytes, rows and hash range of every prefix of ``low`` to ``high`` bits."""
    cells = rows.groupBy(_prefix(high).alias("cell")).agg(
        F.sum("__bytes").alias("bytes"), F.count("*").alias("docs"),
        F.min("__hash").alias("first"), F.max("__hash").alias("last"))
    deep = cells.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
    return deep.groupBy("depth", F.expr(f"shiftright(cell, {high} - depth)").alias("prefix")).agg(
        F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"),
        F.min("first").alias("first"), F.max("last").alias("last"))


def assign_shards(docs: DataFrame, limit_bytes: int, text: str = "text",
                  keys: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Add ``shard``, ``shard_depth``, ``shard_bytes`` and ``shard_docs`` to every row.

    ``shard`` is the bucket's hash prefix written as bits ('' while one shard
    holds everything).  A row weighs its text's UTF-8 bytes, a null text 0.
    Rows equal in all ``keys`` (repeated rows) cannot be told apart and share a
    shard; only such a group or a single text longer than the limit makes a
    shard exceed it.  Null keys hash by the remaining keys.  An empty table
    gives an empty result; input columns of the added names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    plain = docs.drop("shard", "shard_depth", "shard_bytes", "shard_docs")
    rows = plain.withColumns({
        "__hash": F.shiftrightunsigned(F.xxhash64(*keys), 64 - HASH_BITS),
        "__bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long")})
    narrow = rows.select("__hash", "__bytes")
    total = narrow.agg(F.sum("__bytes")).first()[0] or 0
    low, high = 0, min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit_bytes)))) + SPARE_BITS)
    shard_columns = ["shard", "shard_depth", "shard_bytes", "shard_docs"]
    found = None
    while True:
        totals = _bucket_totals(narrow, low, high).withColumn(
            "whole", (F.col("bytes") <= limit_bytes) | (F.col("first") == F.col("last"))).checkpoint()
        parents = totals.where(~F.col("whole")).select(
            (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"), F.lit(True).alias("split"))
        shards = (totals.where("whole").withColumn("parent", F.shiftright("prefix", 1))
                  .join(parents, ["depth", "parent"], "left")
                  .where((F.col("depth") == low) | F.col("split")))
        # One directory entry per prefix of full length; a shallow shard owns several.
        entries = shards.select(
            F.explode(F.expr(f"sequence(shiftleft(prefix, {high} - depth), shiftleft(prefix + 1, {high} - depth) - 1)"))
            .alias("__entry"),
            F.struct(F.expr("right(lpad(bin(prefix), 64, '0'), depth)").alias("shard"),
                     F.col("depth").cast("int").alias("shard_depth"),
                     F.col("bytes").alias("shard_bytes"), F.col("docs").alias("shard_docs")).alias("__found"))
        rows = rows.withColumn("__entry", _prefix(high)).join(broadcast_if_small(entries), "__entry", "left")
        found = F.col("__found") if found is None else F.coalesce("__shard", "__found")
        rows = rows.withColumn("__shard", found).drop("__entry", "__found")
        open_cells = totals.where((F.col("depth") == high) & ~F.col("whole")).select(F.col("prefix").alias("__cell"))
        if high == HASH_BITS or open_cells.isEmpty():
            break
        narrow = narrow.withColumn("__cell", _prefix(high)).join(
            broadcast_if_small(open_cells), "__cell", "left_semi").select("__hash", "__bytes")
        # Buckets open at this depth are known to be too large, so the next round starts one bit deeper.
        low, high = high + 1, min(HASH_BITS, high + DEEPER_BITS)
    return rows.select(*[F.col(f"`{c}`") for c in plain.columns], *[F.col(f"__shard.{c}") for c in shard_columns])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet folder per shard under a new ``path``."""
    sharded.write.partitionBy("shard").parquet(path)
