"""Fact building: key resolution, value coercion, rejects.

Key maps hold one row per natural key (active versions counted), so a
lookup never multiplies facts: a key with several active versions resolves
to null and the line is rejected.  Key maps are dimension-sized and joined
by a size-checked broadcast, so the clean lines are never shuffled for a
lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.functions import coerce_int, to_decimal_exact, to_money, whole_number
from decanter.functions.keys import mixed_id
from decanter.functions.measures import sales_measures
from decanter.operators.cleaning import CLEAN_COLUMNS
from decanter.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from decanter.schemas import FACT_COLUMNS, FACT_MONEY_COLUMNS, MONEY_LIMIT

MARGIN_LIMIT = 999.99

# dimension -> (natural key column, surrogate key column)
LOOKUPS = {
    "store": ("store_id", "store_key"),
    "item": ("itemno", "item_key"),
    "vendor": ("vendor_no", "vendor_key"),
}


def date_key_map(date_dim: DataFrame) -> DataFrame:
    """date -> date_key, repeated rows counted once."""
    return (date_dim.filter(F.col("date").isNotNull() & F.col("date_key").isNotNull())
            .groupBy("date").agg(F.min("date_key").alias("date_key")))


def active_key_map(dim: DataFrame, natural: str, surrogate: str) -> DataFrame:
    """natural key -> (count of active versions, surrogate key of the only one or null)."""
    per_key = dim.filter(F.col("is_active") & F.col(natural).isNotNull()).groupBy(natural).agg(
        F.count(F.lit(1)).alias("active_versions"), F.min(surrogate).alias("__key"))
    return per_key.select(natural, "active_versions",
                          F.when(F.col("active_versions") == 1, F.col("__key")).alias(surrogate))


def line_lookup_keys(lines: DataFrame, store_rule: str = "truncate") -> DataFrame:
    """Add the natural lookup keys of clean lines: store_id (number), itemno, vendor_no as sent."""
    store_id = coerce_int("store") if store_rule == "truncate" else whole_number("store")
    return lines.withColumn("store_id", store_id)


def _small(df: DataFrame, rows: int | None) -> DataFrame:
    """Broadcast when a known row count (an upper bound) is small, else check the size."""
    if rows is not None:
        return F.broadcast(df) if rows <= BROADCAST_MAX_ROWS else df
    return broadcast_if_small(df)


def _month(day: Column | str) -> Column:
    """Number of a day's month, counted through the years."""
    return F.year(day) * 12 + F.month(day)


def key_map_by_day(history: DataFrame, natural: str, surrogate: str, last: dt.date | None) -> DataFrame:
    """natural key -> surrogate key and the days from ``__from`` to before ``__to`` on which that version was the active one.

    A version has a row for each ``__month`` up to the day ``last`` in which it
    was active, so that a lookup meets the versions of one month only, however
    long the history is.
    """
    months = F.sequence(_month("start_date"), _month(F.coalesce("end_date", F.lit(last).cast("date"))))
    return history.filter(F.col(natural).isNotNull()).select(
        natural, F.lit(1).cast("bigint").alias("active_versions"), surrogate,
        F.col("start_date").alias("__from"), F.col("end_date").alias("__to"), F.explode(months).alias("__month"))


def resolve_keys(lines: DataFrame, dims: dict[str, DataFrame], date_dim: DataFrame,
                 known_rows: dict[str, int | None] | None = None, store_rule: str = "truncate",
                 day: str | None = None) -> DataFrame:
    """Add date_key, store_key, item_key, vendor_key and ``<dim>_versions`` to dated clean lines.

    A miss gives -1; a key with two or more active versions gives null.
    ``known_rows`` may give each dimension's row count (a bound on its key
    map), which saves the size check before broadcasting.  With ``day``, a
    date column of the lines, each line gets the versions active on that day;
    the dimensions then hold one active version of a key for any day.
    """
    known_rows = known_rows or {}
    last = lines.agg(F.max(day)).first()[0] if day else None
    out = line_lookup_keys(lines, store_rule).join(_small(date_key_map(date_dim), known_rows.get("date")), "date", "left")
    out = out.withColumn("date_key", F.coalesce(F.col("date_key"), F.lit(-1).cast("bigint")))
    for name, (natural, surrogate) in LOOKUPS.items():
        versions = key_map_by_day(dims[name], natural, surrogate, last) if day else active_key_map(dims[name], natural, surrogate)
        kmap = versions.withColumnRenamed(
            "active_versions", f"{name}_versions").withColumnRenamed(natural, "__natural")
        found = F.col(natural) == F.col("__natural")
        if day:
            found = found & (_month(day) == F.col("__month")) & (F.col(day) >= F.col("__from")) & (F.col("__to").isNull() | (F.col(day) < F.col("__to")))
        out = out.join(_small(kmap, known_rows.get(name)), found, "left").drop("__natural", "__from", "__to", "__month").withColumn(
            surrogate,
            F.when(F.col(f"{name}_versions").isNull(), F.lit(-1).cast("bigint")).otherwise(F.col(surrogate)))
    return out


def fact_values() -> dict[str, Column]:
    """Decimal and integer fact columns from the double measures."""
    margin = F.coalesce(F.col("profit_margin"), F.lit(-1.0))
    margin = F.least(F.greatest(margin, F.lit(-MARGIN_LIMIT)), F.lit(MARGIN_LIMIT))
    values = {c: to_money(c) for c in FACT_MONEY_COLUMNS}
    values["profit_margin"] = to_decimal_exact(margin, 5, 2)
    values["total_bottles_sold"] = F.coalesce(F.col("total_bottles_sold").try_cast("bigint"),
                                              F.lit(-1).cast("bigint"))
    return values


def reject_reasons() -> Column:
    """Sorted, distinct reasons a measured, key-resolved line cannot load."""
    overflow = F.lit(False)
    for c in FACT_MONEY_COLUMNS:
        # Only amounts near the limit are rounded to cents to see whether they fit.
        overflow = overflow | F.when(F.abs(c) >= MONEY_LIMIT - 1, to_money(c).isNull()).otherwise(F.lit(False))
    reasons = [
        F.when(F.col("date").isNull(), F.lit("undated")),
        F.when(F.col("store_key").isNull(), F.lit("store_fanout")),
        F.when(F.col("item_key").isNull(), F.lit("item_fanout")),
        F.when(F.col("vendor_key").isNull(), F.lit("vendor_fanout")),
        F.when(overflow, F.lit("overflow")),
    ]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))


def measured_lines(clean: DataFrame, dims: dict[str, DataFrame], date_dim: DataFrame,
                   known_rows: dict[str, int | None] | None = None, store_rule: str = "truncate",
                   day: str | None = None) -> DataFrame:
    """Clean lines with measures, resolved keys (dated lines only get keys) and reject reasons."""
    measured = sales_measures(clean)
    resolved = resolve_keys(measured, dims, date_dim, known_rows, store_rule, day)
    return resolved.withColumn("reasons", reject_reasons())


def without_loaded_text(measured: DataFrame) -> DataFrame:
    """``measured`` with the text that facts don't need kept for rejected lines only."""
    spare = [c for c in CLEAN_COLUMNS if c not in ("line_id", "invoice_line_no", "store", "date")]
    return measured.withColumns({c: F.when(F.size("reasons") > 0, F.col(c)) for c in spare})


def to_facts(measured: DataFrame, run_time: Column, *keep: str) -> DataFrame:
    """Fact rows of lines with no reject reason, stamped with ``run_time``, with the columns ``keep`` besides."""
    good = measured.filter(F.size("reasons") == 0)
    values = fact_values()
    return good.select(
        mixed_id("line_id").alias("sales_key"),
        "invoice_line_no",
        coerce_int("store").alias("store"),
        "date_key", "store_key", "item_key", "vendor_key",
        *[values[c].alias(c) for c in ("revenue", "profit", "cost", "total_bottles_sold",
                                       "total_volume_sold_in_liters", "profit_margin",
                                       "average_bottle_price", "volume_per_bottle_sold")],
        run_time.cast("timestamp_ntz").alias("processed_timestamp"), *keep,
    ).select(*FACT_COLUMNS, *keep)


def build_facts(clean: DataFrame, dims: dict[str, DataFrame], date_dim: DataFrame, run_time: Column) -> DataFrame:
    """Clean lines -> fact rows (undated, fan-out and overflow lines are left out)."""
    return to_facts(measured_lines(clean, dims, date_dim), run_time)


def fanout_keys(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Natural keys of dated clean lines whose dimension holds two or more active versions."""
    dated = clean.filter(F.col("date").isNotNull()).withColumn("store_id", whole_number("store"))
    parts = []
    for name, (natural, surrogate) in LOOKUPS.items():
        kmap = active_key_map(dims[name], natural, surrogate).filter(F.col("active_versions") > 1)
        per_key = dated.groupBy(natural).agg(F.count(F.lit(1)).alias("lines"))
        hit = per_key.join(broadcast_if_small(kmap), natural)
        parts.append(hit.select(F.lit(name).alias("dimension"),
                                F.col(natural).cast("string").alias("natural_key"),
                                F.col("active_versions").cast("bigint"), F.col("lines").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def referenced_stores(clean: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Active store versions whose store_id is the number of some clean line's all-digit store text."""
    ids = clean.filter(F.col("store").rlike("^[0-9]+$")).select(
        F.col("store").try_cast("bigint").alias("store_id")).distinct()
    return store_dim.filter(F.col("is_active")).join(ids, "store_id", "left_semi").select("store_key", "store_id")


def distinct_batch_keys(clean: DataFrame) -> DataFrame:
    """kind, value (text) and lines for each distinct date, store, item and vendor of a batch."""
    kinds = F.array(
        F.struct(F.lit("date").alias("kind"), F.date_format("date", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("store").alias("kind"), F.col("store").alias("value")),
        F.struct(F.lit("item").alias("kind"), F.col("itemno").alias("value")),
        F.struct(F.lit("vendor").alias("kind"), F.col("vendor_no").alias("value")),
    )
    exploded = clean.select(F.inline(kinds)).filter(F.col("value").isNotNull())
    return exploded.groupBy("kind", "value").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
