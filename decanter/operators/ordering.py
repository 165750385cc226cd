"""Order-dependent operators that stay distributed.

Staging order is (processed_timestamp, file_name, line_id).  Positions and
ranks are computed without a single-partition window: rows are range
partitioned on the order, numbered inside each partition, and shifted by the
row counts of the partitions before them (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.operators.joins import join_null_safe
from decanter.schemas import STAGING_ORDER
from decanter.session import checkpoint_root, shuffle_partitions

# A group with more rows than this is "hot": it is ranked by the distributed
# position method instead of a window, so no task holds a whole hot group.
HOT_GROUP_ROWS = 1_000_000

# At most this many hot groups (the heaviest) are handled by broadcast lookups;
# any further large groups take the ordinary path, where adaptive execution
# splits skewed join partitions.
MAX_HOT_GROUPS = 10_000

# Share of rows sampled to find hot groups.
HOT_SAMPLE_FRACTION = 0.01
HOT_SAMPLE_SEED = 17

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def order_struct(order: list[str] = STAGING_ORDER) -> Column:
    """A struct that compares like the order columns, for min/max aggregates."""
    return F.struct(*[F.col(c) for c in order])


def with_positions(df: DataFrame, order: list[str], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N, the row's place in ascending ``order`` (order must be unique)."""
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
    ranged = ranged.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    tagged = ranged.withColumn("__id", F.monotonically_increasing_id()).withColumns({
        "__part": F.shiftright(F.col("__id"), _LOCAL_BITS),
        "__local": F.col("__id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    # Range boundaries come from a sample that differs between evaluations, so
    # the numbered rows are materialized once (a reliable checkpoint in the
    # shared checkpoint folder) and both the counts and the rows read that copy.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    # One row per partition: how many rows come before it.
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    out = tagged.join(F.broadcast(offsets), "__part")
    return out.withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("bigint")).drop(
        "__id", "__part", "__local", "__offset")


def group_sizes(df: DataFrame, keys: list[str], name: str = "__n") -> DataFrame:
    """Rows per key (null is a key value).  Aggregated map-side first, so skew-safe."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def hot_keys(df: DataFrame, keys: list[str], threshold: int = HOT_GROUP_ROWS) -> DataFrame | None:
    """Keys whose groups probably exceed ``threshold`` rows, as a small broadcast frame, or None.

    Candidates come from a sample (so finding them never aggregates every
    key), scaled up and compared with half the threshold.  Results do not
    depend on which keys are picked, only the work split does.  At most
    :data:`MAX_HOT_GROUPS` of the heaviest candidates are kept and built into
    a local frame, so the set is fixed for the whole plan.
    """
    sampled = df.select(*keys).sample(fraction=HOT_SAMPLE_FRACTION, seed=HOT_SAMPLE_SEED)
    scaled = F.count(F.lit(1)) / HOT_SAMPLE_FRACTION
    candidates = (sampled.groupBy(*keys).agg(scaled.alias("__est"))
                  .filter(F.col("__est") > threshold / 2)
                  .orderBy(F.desc("__est")).limit(MAX_HOT_GROUPS).drop("__est").collect())
    if not candidates:
        return None
    schema = df.select(*keys).schema
    return F.broadcast(df.sparkSession.createDataFrame(candidates, schema))


def split_hot(df: DataFrame, keys: list[str], hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of hot groups, other rows); ``hot`` is small and joined by broadcast."""
    flagged = join_null_safe(df, hot.select(*keys).withColumn("__hot", F.lit(True)), keys, "left")
    hot_rows = flagged.filter(F.col("__hot").isNotNull()).drop("__hot")
    cold_rows = flagged.filter(F.col("__hot").isNull()).drop("__hot")
    return hot_rows, cold_rows


def with_group_rank(df: DataFrame, keys: list[str], order: list[str] = STAGING_ORDER,
                    name: str = "rank", threshold: int = HOT_GROUP_ROWS) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each key group in ascending ``order``.

    Ordinary groups use a window partitioned by the key.  Hot groups (more than
    ``threshold`` rows) are numbered by :func:`with_positions` over (key, order)
    and shifted by the group's first position, so their sort is spread over
    many tasks.
    """
    by_key = Window.partitionBy(*keys).orderBy(*order)
    hot = hot_keys(df, keys, threshold=threshold)
    if hot is None:
        return df.withColumn(name, F.row_number().over(by_key))
    hot_rows, cold_rows = split_hot(df, keys, hot)
    ranked_cold = cold_rows.withColumn(name, F.row_number().over(by_key))
    placed = with_positions(hot_rows, keys + order, name="__pos")
    starts = placed.groupBy(*keys).agg(F.min("__pos").alias("__start"))
    # One row per hot key, so at most MAX_HOT_GROUPS rows.
    starts = F.broadcast(starts)
    ranked_hot = join_null_safe(placed, starts, keys).withColumn(
        name, (F.col("__pos") - F.col("__start") + 1).cast("int")).drop("__pos", "__start")
    return ranked_cold.unionByName(ranked_hot)


def with_group_size(df: DataFrame, keys: list[str], name: str = "group_size",
                    threshold: int = HOT_GROUP_ROWS, min_size: int = 1) -> DataFrame:
    """Add ``name`` = rows in the row's key group, keeping groups of at least ``min_size`` rows.

    Sizes are aggregated map-side and filtered before they are joined back,
    so with ``min_size=2`` only repeated groups reach the join.  Rows of hot
    groups get their size by a broadcast lookup (the sizes of at most
    MAX_HOT_GROUPS keys), the rest by a join on the key, so no task receives
    a hot group's rows through a key exchange.
    """
    sizes = group_sizes(df, keys, name).filter(F.col(name) >= min_size)
    hot = hot_keys(df, keys, threshold)
    if hot is None:
        return join_null_safe(df, sizes, keys)
    hot_rows, cold_rows = split_hot(df, keys, hot)
    hot_sizes = F.broadcast(join_null_safe(sizes, hot, keys))
    return join_null_safe(cold_rows, sizes, keys).unionByName(join_null_safe(hot_rows, hot_sizes, keys))


def first_n(df: DataFrame, n: int, order: list[str] = STAGING_ORDER) -> DataFrame:
    """The first ``n`` rows in ascending ``order`` (all rows if fewer)."""
    return _edge_rows(df, n, order, descending=False)


def last_n(df: DataFrame, n: int, order: list[str] = STAGING_ORDER) -> DataFrame:
    """The last ``n`` rows in ascending ``order`` (all rows if fewer)."""
    return _edge_rows(df, n, order, descending=True)


def _edge_rows(df: DataFrame, n: int, order: list[str], descending: bool) -> DataFrame:
    # Narrow the scan before the top-n: count rows per value of the leading
    # order column (an aggregate), find the value where the running count
    # reaches n, and keep only rows on the near side of it.  The top-n sort
    # then sees about n rows instead of the whole table.
    lead = order[0]
    per_value = df.groupBy(lead).agg(F.count(F.lit(1)).alias("__rows"))
    direction = F.desc(lead) if descending else F.asc(lead)
    running = per_value.withColumn(
        "__running", F.sum("__rows").over(Window.orderBy(direction).rowsBetween(Window.unboundedPreceding, 0)))
    cutoff_row = running.filter(F.col("__running") >= n).orderBy(direction).select(lead).limit(1).collect()
    narrowed = df
    if cutoff_row:
        cutoff = cutoff_row[0][0]
        narrowed = df.filter(F.col(lead) >= cutoff) if descending else df.filter(F.col(lead) <= cutoff)
    sort_cols = [F.desc(c) if descending else F.asc(c) for c in order]
    return narrowed.orderBy(*sort_cols).limit(n)


def split_batches(df: DataFrame, size: int, first: int, last: int,
                  order: list[str] = STAGING_ORDER) -> DataFrame:
    """Number rows 1..N in ``order``; row k is in batch ceil(k / size); keep batches first..last."""
    placed = with_positions(df, order, "position")
    batch = F.floor((F.col("position") - 1) / size).cast("bigint") + 1
    return placed.withColumn("batch", batch).filter(F.col("batch").between(first, last))
