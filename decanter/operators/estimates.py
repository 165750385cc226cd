"""Approximate aggregates and sampling for analysis at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.operators.reports import with_dimension

_HASH_BITS = 53


def approx_distinct_items_per_county(facts: DataFrame, store_dim: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct item_key per county (mergeable, one pass)."""
    placed = with_dimension(facts.select("store_key", "item_key"), store_dim, "store_key", ["county"])
    return placed.groupBy("county").agg(
        F.approx_count_distinct("item_key", rsd).cast("double").alias("items_estimate"))


def approx_bottle_price_quantiles(facts: DataFrame, item_dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50 and p90 of average_bottle_price per category (Greenwald-Khanna sketches, rank error 1/accuracy)."""
    sold = facts.filter(F.col("total_bottles_sold") > 0).select("item_key", "average_bottle_price")
    placed = with_dimension(sold, item_dim, "item_key", ["category_name"], how="inner")
    q = F.percentile_approx(F.col("average_bottle_price").cast("double"), [0.5, 0.9], accuracy)
    return placed.groupBy("category_name").agg(q.alias("__q")).select(
        "category_name", F.col("__q")[0].cast("double").alias("p50"), F.col("__q")[1].cast("double").alias("p90"))


def top_items_by_lines(facts: DataFrame, k: int = 20) -> DataFrame:
    """The k item_keys on the most fact lines, with their counts.

    Counts per item are combined map-side, so only one row per item is
    shuffled; the top k is then taken from that much smaller table.  The
    counts are exact, which is within any approximation bound.
    """
    counts = facts.groupBy("item_key").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.desc("est_count"), F.asc("item_key")).limit(k)


def sample_lines(lines: DataFrame, fraction: float = 0.1, seed: int = 42, id_col: str = "line_id") -> DataFrame:
    """Keep each line independently with probability ``fraction``.

    The decision is a hash of (line id, seed), so the same seed gives the
    same sample however the data is partitioned or ordered.
    """
    u = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << _HASH_BITS)) / float(1 << _HASH_BITS)
    return lines.filter(u < fraction)
