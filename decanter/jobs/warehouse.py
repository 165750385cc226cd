"""Jobs over dimensions and facts: updates, key resolution, audits and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.jobs.common import date_literal, default_run_time, dims, ts_literal
from decanter.jobs.staging import clean, staged
from decanter.operators import dimensions as D
from decanter.operators import facts as FX
from decanter.operators import quality as Q
from decanter.operators import reports as R
from decanter.sources.tables import read_raw_table, read_table


def _as_of(spark: SparkSession, root: str, as_of: dt.date | None) -> F.Column:
    return date_literal(as_of if as_of is not None else default_run_time(staged(spark, root)))


# ---------------------------------------------------------------- dimensions

def date_dimension_update(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows for the batch's sale dates that the date dimension does not hold yet."""
    return D.new_dates(clean(spark, root), read_table(spark, root, "date_dim"))


def store_dimension_update(spark: SparkSession, root: str, as_of: dt.date | None = None,
                           change: str = "any") -> DataFrame:
    """The next store dimension after applying the batch's latest store attributes as type 2 history."""
    incoming = D.incoming_stores(clean(spark, root))
    return D.scd2_update(read_table(spark, root, "store_dim"), incoming, D.STORE,
                         _as_of(spark, root, as_of), change)


def store_dimension_update_all_changed(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The strict store update: a version opens only when every tracked attribute changed."""
    return store_dimension_update(spark, root, as_of, change="all")


def item_dimension_update(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The next item dimension; description changes alone open no version, overflowing prices are rejected."""
    incoming = D.incoming_items(clean(spark, root)).filter(~F.col("price_overflow"))
    return D.scd2_update(read_table(spark, root, "item_dim"), incoming, D.ITEM, _as_of(spark, root, as_of))


def vendor_dimension_update(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The next vendor dimension after applying the batch's vendor names as type 2 history."""
    incoming = D.incoming_vendors(clean(spark, root))
    return D.scd2_update(read_table(spark, root, "vendor_dim"), incoming, D.VENDOR, _as_of(spark, root, as_of))


def classify_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    """Each store as batch-only, in both batch and current dimension, or current-only, with a change flag."""
    incoming = D.incoming_stores(clean(spark, root))
    return D.classify_members(incoming, read_table(spark, root, "store_dim"), D.STORE)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stable 64-bit keys for every store version, derived from store_id and version number."""
    return D.assign_surrogate_keys(read_table(spark, root, "store_dim"), D.STORE)


def add_missing_members(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Placeholder store rows for whole-number stores of the batch that have no active version."""
    return D.add_missing_stores(clean(spark, root), read_table(spark, root, "store_dim"),
                                _as_of(spark, root, as_of))


def repair_duplicate_versions(spark: SparkSession, root: str) -> DataFrame:
    """The store dimension with only the earliest of several active versions kept per store."""
    return D.repair_duplicate_versions(read_table(spark, root, "store_dim"), D.STORE)


def current_dimension_versions(spark: SparkSession, root: str) -> DataFrame:
    """The active store versions, i.e. the rows key lookups use."""
    return D.current_versions(read_table(spark, root, "store_dim"))


def item_price_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Items whose latest incoming price does not fit decimal(10,2)."""
    return D.price_overflow_items(clean(spark, root))


# ---------------------------------------------------------------- facts

def resolve_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Date, store, item and vendor surrogate keys of every dated clean line (-1 miss, null fan-out)."""
    dated = clean(spark, root).filter(F.col("date").isNotNull())
    resolved = FX.resolve_keys(dated, dims(spark, root), read_table(spark, root, "date_dim"))
    return resolved.select("line_id", "date_key", "store_key", "item_key", "vendor_key")


def build_sales_facts(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Fact rows of all clean lines against the current dimensions, stamped with the run time."""
    lines = staged(spark, root)
    t = default_run_time(lines, run_time)
    return FX.build_facts(clean(spark, root), dims(spark, root), read_table(spark, root, "date_dim"),
                          ts_literal(t))


def lookup_fanout_check(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys of the batch whose dimension holds several active versions, with line counts."""
    return FX.fanout_keys(clean(spark, root), dims(spark, root))


def referenced_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    """Active store versions referred to by some clean line's all-digit store text."""
    return FX.referenced_stores(clean(spark, root), read_table(spark, root, "store_dim"))


def distinct_batch_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dates, stores, items and vendors of the clean lines, with line counts."""
    return FX.distinct_batch_keys(clean(spark, root))


# ---------------------------------------------------------------- audits

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per staged column: type, present and missing counts (null tokens count as missing)."""
    return Q.null_profile(staged(spark, root))


def invalid_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Malformed store, item and vendor numbers and prices, one row per line and column."""
    return Q.invalid_values(staged(spark, root))


def dimension_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys held by more than one current dimension row (all rows for dates)."""
    return Q.duplicate_dimension_keys(dims(spark, root), read_table(spark, root, "date_dim"))


def unmatched_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact surrogate keys other than -1 that match no dimension row, with fact counts."""
    return Q.unmatched_fact_keys(read_table(spark, root, "sales_fact"), dims(spark, root),
                                 read_table(spark, root, "date_dim"))


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing or mistyped required columns of the staging and fact tables."""
    return Q.schema_problems(spark, read_raw_table(spark, root, "staged_lines").schema,
                             read_raw_table(spark, root, "sales_fact").schema)


def dimension_validity_check(spark: SparkSession, root: str) -> DataFrame:
    """Broken type 2 validity: missing or extra current versions, overlaps, inverted ranges, flag mismatches."""
    return Q.dimension_validity(dims(spark, root))


def store_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Address changes between consecutive store versions."""
    return Q.store_address_history(read_table(spark, root, "store_dim"))


def item_cost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cost changes between consecutive item versions, with percentage change."""
    return Q.item_cost_changes(read_table(spark, root, "item_dim"))


def facts_with_store_as_of_sale(spark: SparkSession, root: str) -> DataFrame:
    """Each fact with the store version valid on its sale date instead of the one active at load."""
    return Q.facts_with_store_as_of_sale(read_table(spark, root, "sales_fact"),
                                         read_table(spark, root, "store_dim"), read_table(spark, root, "date_dim"))


# ---------------------------------------------------------------- reports

def _facts(spark, root):
    return read_table(spark, root, "sales_fact")


def warehouse_quarterly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit, bottles and fact count per calendar quarter of the loaded facts."""
    return R.warehouse_quarterly_sales(_facts(spark, root), read_table(spark, root, "date_dim"))


def county_revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and bottles per county and quarter, by the store version each fact points to."""
    return R.county_revenue_by_quarter(_facts(spark, root), read_table(spark, root, "store_dim"),
                                       read_table(spark, root, "date_dim"))


def category_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Bottles, litres and revenue per product category and month."""
    return R.category_sales_by_month(_facts(spark, root), read_table(spark, root, "item_dim"),
                                     read_table(spark, root, "date_dim"))


def top_vendors_by_profit(spark: SparkSession, root: str) -> DataFrame:
    """The ten most profitable vendors of each year."""
    return R.top_vendors_by_profit(_facts(spark, root), read_table(spark, root, "vendor_dim"),
                                   read_table(spark, root, "date_dim"))


def top_items_per_county(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling items by bottles in each county."""
    return R.top_items_per_county(_facts(spark, root), read_table(spark, root, "store_dim"),
                                  read_table(spark, root, "item_dim"))


def store_returns_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store with returns: return lines, bottles and revenue returned, and share of its lines."""
    return R.store_returns_summary(_facts(spark, root))


def category_growth_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category and year with growth against the previous year."""
    return R.category_growth(_facts(spark, root), read_table(spark, root, "item_dim"),
                             read_table(spark, root, "date_dim"))


def vendor_share_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's share of its county's revenue."""
    return R.vendor_share_by_county(_facts(spark, root), read_table(spark, root, "store_dim"),
                                    read_table(spark, root, "vendor_dim"))


def county_revenue_as_of_sale(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and bottles per county and quarter, using the store version valid on the sale date."""
    return Q.county_revenue_as_of_sale(read_table(spark, root, "sales_fact"), read_table(spark, root, "store_dim"),
                                       read_table(spark, root, "date_dim"))
