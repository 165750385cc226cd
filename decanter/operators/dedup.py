"""Repeated invoice lines: superseded first occurrences, copies and key repeats.

All of these group by a key in which null equals null (Spark's grouping
semantics).  Counts and first rows come from aggregates, which combine on the
map side, so a key holding a large share of the lines never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions.keys import row_digest
from decanter.operators.ordering import hot_keys, order_struct, split_hot, with_group_rank, with_group_size
from decanter.schemas import BUSINESS_KEY, RAW_COLUMNS, STAGING_ORDER
from decanter.session import checkpoint_root, shuffle_partitions

# Ids of superseded lines are sent to every task up to this many, about 200 MB.
MAX_SENT_IDS = 20_000_000

# Ids that share a row when they are sent; each row is searched from its start.
IDS_PER_PACK = 16

# Whole lines that a task compares.
PART_ROWS = 250_000


def key_first_rows(lines: DataFrame, keys: list[str] = BUSINESS_KEY,
                   order: list[str] = STAGING_ORDER) -> DataFrame:
    """One row per key: its size ``n`` and the line_id of its first line in ``order``."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(order_struct(order)).getField("line_id").alias("first_line_id"),
    )


def drop_superseded(lines: DataFrame, keys: list[str] = BUSINESS_KEY,
                    order: list[str] = STAGING_ORDER) -> DataFrame:
    """Drop the first line of every repeated key; keep unique lines and later repeats.

    A key seen 1, 2 or 3 times keeps 1, 1 or 2 lines.  The lines to drop are
    found by an aggregate and removed by an anti-join on the unique line_id,
    so the exchange is keyed on line_id, never on a possibly hot business key.
    """
    first = key_first_rows(lines, keys, order).filter(F.col("n") > 1).select(
        F.col("first_line_id").alias("line_id"))
    return lines.join(first, "line_id", "left_anti")


def flag_superseded(lines: DataFrame, keys: list[str] = BUSINESS_KEY,
                    order: list[str] = STAGING_ORDER) -> DataFrame:
    """Add ``superseded``: whether a line is the first of a repeated key.

    Whole lines are wide, so they stay in place and the ids to flag are sent
    to them, packed into few rows.  Only more than :data:`MAX_SENT_IDS` ids
    are met by shuffling the lines.
    """
    checkpoint_root(lines.sparkSession)
    first = key_first_rows(lines, keys, order).filter(F.col("n") > 1).select(
        F.col("first_line_id").alias("line_id")).checkpoint()
    count = first.count()
    if count > MAX_SENT_IDS:
        flagged = lines.join(first.withColumn("superseded", F.lit(True)), "line_id", "left")
        return flagged.fillna(False, subset=["superseded"])
    pack = F.pmod(F.hash("line_id"), F.lit(1 + count // IDS_PER_PACK))
    packs = first.groupBy(pack.alias("__pack")).agg(F.collect_list("line_id").alias("__ids"))
    sent = lines.withColumn("__pack", pack).join(F.broadcast(packs), "__pack", "left")
    return sent.withColumn("superseded", F.coalesce(F.array_contains("__ids", F.col("line_id")), F.lit(False))).drop(
        "__pack", "__ids")


def first_row_per_key(lines: DataFrame, keys: list[str] = BUSINESS_KEY,
                      order: list[str] = STAGING_ORDER) -> DataFrame:
    """line_id and key of the first line of each key (one aggregate)."""
    return key_first_rows(lines, keys, order).select(
        F.col("first_line_id").alias("line_id"), *keys)


def key_duplicates(lines: DataFrame, keys: list[str] = BUSINESS_KEY) -> DataFrame:
    """Every line whose key occurs more than once, with ``occurrences``."""
    sized = with_group_size(lines.select("line_id", *keys), keys, "occurrences", min_size=2)
    return sized.select("line_id", *keys, "occurrences")


def later_occurrences(lines: DataFrame, keys: list[str] = BUSINESS_KEY,
                      order: list[str] = STAGING_ORDER) -> DataFrame:
    """Second and later lines of each key, with ``occurrence`` = rank in staging order."""
    narrow = lines.select("line_id", *keys, *[c for c in order if c not in keys + ["line_id"]])
    ranked = with_group_rank(narrow, keys, order, "occurrence")
    return ranked.filter(F.col("occurrence") > 1).select(
        "line_id", *keys, F.col("occurrence").cast("int"))


def exact_duplicates(lines: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Lines whose values in ``columns`` equal another line's (null equals null), with ``copies``.

    Lines meet on a digest of their values, so the values themselves aren't shuffled.
    """
    sized = with_group_size(lines.select("line_id", row_digest(columns).alias("digest")), ["digest"], "copies", min_size=2)
    return sized.select("line_id", "copies")


def distinct_rows(lines: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Whole-row distinct over ``columns`` (lineage columns are not compared).

    Copies meet by a digest of their values, in parts of at most about
    :data:`PART_ROWS` lines, so a task needs no more memory for more lines.
    Values with very many copies are first reduced where they lie.
    """
    tagged = lines.select(*columns, row_digest(columns).alias("__digest"))
    parts = max(shuffle_partitions(lines.sparkSession), 1 + lines.count() // PART_ROWS)

    def once(rows: DataFrame) -> DataFrame:
        return rows.repartition(parts, "__digest").dropDuplicates(["__digest"]).select(*columns)

    hot = hot_keys(tagged, ["__digest"], PART_ROWS)
    if hot is None:
        return once(tagged)
    many, few = split_hot(tagged, ["__digest"], hot)
    return once(few).unionByName(many.select(*columns).distinct())


def duplicate_summary(lines: DataFrame, columns: list[str] = RAW_COLUMNS,
                      keys: list[str] = BUSINESS_KEY) -> DataFrame:
    """One row: copy_rows, copied_values, key_rows, repeated_keys.

    Sizes of repeated groups under both groupings are tagged, unioned and
    summed in one final aggregate; nothing is joined back.
    """
    def repeated(group_cols: list[str], kind: str) -> DataFrame:
        sizes = lines.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
        return sizes.select(F.lit(kind).alias("__kind"), "__n")

    both = repeated(columns, "copy").unionByName(repeated(keys, "key"))
    is_copy, is_key = F.col("__kind") == "copy", F.col("__kind") == "key"
    return both.agg(
        F.coalesce(F.sum(F.when(is_copy, F.col("__n"))), F.lit(0)).cast("bigint").alias("copy_rows"),
        F.count(F.when(is_copy, 1)).cast("bigint").alias("copied_values"),
        F.coalesce(F.sum(F.when(is_key, F.col("__n"))), F.lit(0)).cast("bigint").alias("key_rows"),
        F.count(F.when(is_key, 1)).cast("bigint").alias("repeated_keys"),
    )
