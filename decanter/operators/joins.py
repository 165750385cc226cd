"""Join helpers: size-checked broadcast and null-safe key conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension-sized inputs up to this many rows are broadcast; larger ones are
# shuffled (and adaptive execution may still broadcast them by measured size).
BROADCAST_MAX_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the row count is proven to be within ``max_rows``.

    Beyond the bound the frame is returned as is, so the join shuffles both
    sides (with adaptive skew splitting) instead of shipping a large table to
    every executor.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition equal on every key, with null equal to null."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` treating null as a value; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
