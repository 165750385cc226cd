"""Period reports over cleaned lines and over the loaded fact table.

Fact reports join small dimensions by a size-checked broadcast, so the fact
scan, the join and the partial aggregate run in one stage and only the
aggregated rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions import quarter_label, to_money
from decanter.functions.numbers import SUM_PRECISION
from decanter.functions.measures import sales_measures
from decanter.operators.joins import broadcast_if_small


def quarterly_profit(clean: DataFrame) -> DataFrame:
    """Profit and bottles per calendar quarter of the sale date, over clean lines.

    Each line's profit counts as a two-place decimal (-1.00 when null) and its
    bottles truncated (-1 when null); the sentinels are summed like any value,
    and so are profits too large for the fact table.  Rows sort by year and quarter.
    """
    valued = sales_measures(clean).filter(F.col("date").isNotNull()).select(
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        to_money("profit", precision=SUM_PRECISION).alias("profit"),
        F.coalesce(F.col("total_bottles_sold").try_cast("bigint"), F.lit(-1).cast("bigint")).alias("bottles"),
    )
    per_quarter = valued.groupBy("year", "quarter").agg(
        F.sum("profit").alias("total_profit"), F.sum("bottles").alias("total_bottles"))
    return per_quarter.select(
        F.col("year").cast("int"), F.col("quarter").cast("int"),
        quarter_label("year", "quarter").alias("period"),
        F.col("total_profit").cast("decimal(20,2)"), F.col("total_bottles").cast("bigint"),
    ).orderBy("year", "quarter")


def unique_dates(date_dim: DataFrame) -> DataFrame:
    """date_dim with repeated rows counted once and the null row left out."""
    return date_dim.filter(F.col("date_key").isNotNull()).dropDuplicates(["date_key"])


def dated_facts(facts: DataFrame, date_dim: DataFrame, *date_cols: str) -> DataFrame:
    """Facts with calendar columns from date_dim; facts with an unknown date_key drop out."""
    dates = broadcast_if_small(unique_dates(date_dim).select("date_key", *date_cols))
    return facts.join(dates, "date_key")


def with_dimension(facts: DataFrame, dim: DataFrame, key: str, columns: list[str],
                   how: str = "left") -> DataFrame:
    """Attach ``columns`` of the dimension row with the fact's surrogate ``key`` (any version)."""
    lookup = dim.filter(F.col(key).isNotNull()).dropDuplicates([key]).select(key, *columns)
    return facts.join(broadcast_if_small(lookup), key, how)


def warehouse_quarterly_sales(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    dated = dated_facts(facts, date_dim, "year", "quarter")
    agg = dated.groupBy("year", "quarter").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.sum("total_bottles_sold").alias("bottles"), F.count(F.lit(1)).alias("facts"))
    return agg.select(
        "year", "quarter", quarter_label("year", "quarter").alias("period"),
        F.col("revenue").cast("decimal(20,2)"), F.col("profit").cast("decimal(20,2)"),
        F.col("bottles").cast("bigint"), F.col("facts").cast("bigint"),
    ).orderBy("year", "quarter")


def county_revenue_by_quarter(facts: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    dated = dated_facts(facts.select("date_key", "store_key", "revenue", "total_bottles_sold"),
                        date_dim, "year", "quarter")
    placed = with_dimension(dated, store_dim, "store_key", ["county"])
    return placed.groupBy("county", "year", "quarter").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("total_bottles_sold").cast("bigint").alias("bottles"))


def category_sales_by_month(facts: DataFrame, item_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    dated = dated_facts(
        facts.select("date_key", "item_key", "revenue", "total_bottles_sold", "total_volume_sold_in_liters"),
        date_dim, "year", "month")
    placed = with_dimension(dated, item_dim, "item_key", ["category_name"])
    return placed.groupBy("category_name", "year", "month").agg(
        F.sum("total_bottles_sold").cast("bigint").alias("bottles"),
        F.sum("total_volume_sold_in_liters").cast("decimal(20,2)").alias("liters"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def top_vendors_by_profit(facts: DataFrame, vendor_dim: DataFrame, date_dim: DataFrame,
                          k: int = 10) -> DataFrame:
    dated = dated_facts(facts.select("date_key", "vendor_key", "profit"), date_dim, "year")
    placed = with_dimension(dated, vendor_dim, "vendor_key", ["vendor_no"], how="inner")
    per_vendor = placed.groupBy("year", "vendor_no").agg(F.sum("profit").cast("decimal(20,2)").alias("profit"))
    w = Window.partitionBy("year").orderBy(F.desc("profit"), F.asc("vendor_no"))
    ranked = per_vendor.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int"), "vendor_no", "profit")


def top_items_per_county(facts: DataFrame, store_dim: DataFrame, item_dim: DataFrame, k: int = 5) -> DataFrame:
    narrow = facts.select("store_key", "item_key", "total_bottles_sold")
    placed = with_dimension(with_dimension(narrow, store_dim, "store_key", ["county"], how="inner"),
                            item_dim, "item_key", ["itemno"], how="inner")
    per_item = placed.groupBy("county", "itemno").agg(
        F.sum("total_bottles_sold").cast("bigint").alias("bottles"))
    w = Window.partitionBy("county").orderBy(F.desc("bottles"), F.asc("itemno"))
    ranked = per_item.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("county", F.col("rank").cast("int"), "itemno", "bottles")


def store_returns_summary(facts: DataFrame) -> DataFrame:
    is_return = F.col("total_bottles_sold") < 0
    per_store = facts.groupBy("store").agg(
        F.count(F.when(is_return, 1)).alias("return_lines"),
        F.sum(F.when(is_return, -F.col("total_bottles_sold"))).alias("bottles_returned"),
        F.sum(F.when(is_return, -F.col("revenue"))).alias("revenue_returned"),
        F.count(F.lit(1)).alias("all_lines"),
    ).filter(F.col("return_lines") > 0)
    return per_store.select(
        "store", F.col("return_lines").cast("bigint"), F.col("bottles_returned").cast("bigint"),
        F.col("revenue_returned").cast("decimal(20,2)"),
        (F.col("return_lines") / F.col("all_lines")).cast("double").alias("share"))


def category_growth(facts: DataFrame, item_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    dated = dated_facts(facts.select("date_key", "item_key", "revenue"), date_dim, "year")
    placed = with_dimension(dated, item_dim, "item_key", ["category_name"])
    yearly = placed.groupBy("category_name", "year").agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    prev = yearly.select(F.col("category_name").alias("p_category"), (F.col("year") + 1).alias("p_year"),
                         F.col("revenue").alias("prev_revenue"))
    cond = (F.col("year") == F.col("p_year")) & F.col("category_name").eqNullSafe(F.col("p_category"))
    joined = yearly.join(prev, cond, "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
    return joined.select("category_name", "year", "revenue", "prev_revenue", growth.alias("growth"))


def vendor_share_by_county(facts: DataFrame, store_dim: DataFrame, vendor_dim: DataFrame) -> DataFrame:
    narrow = facts.select("store_key", "vendor_key", "revenue")
    placed = with_dimension(with_dimension(narrow, store_dim, "store_key", ["county"], how="inner"),
                            vendor_dim, "vendor_key", ["vendor_no"], how="inner")
    per_vendor = placed.groupBy("county", "vendor_no").agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    county_total = F.sum("revenue").over(Window.partitionBy("county"))
    return per_vendor.select(
        "county", "vendor_no", "revenue",
        F.when(county_total != 0, F.col("revenue").cast("double") / county_total.cast("double")).alias("share"))


def flat_sales(facts: DataFrame, date_dim: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per fact with the attributes of the dimension versions it points to, null where none matches."""
    dates = unique_dates(date_dim).select("date_key", F.col("date").alias("sale_date"), "year", "quarter", "month", "weekday")
    flat = with_dimension(facts, dates, "date_key", dates.columns[1:])
    flat = with_dimension(flat, dims["store"], "store_key", ["city", "county"])
    flat = with_dimension(flat, dims["item"], "item_key", ["itemno", "im_desc", "category_name"])
    flat = with_dimension(flat, dims["vendor"], "vendor_key", ["vendor_no", "vendor_name"])
    return flat.select(
        "sales_key", "sale_date", "year", "quarter", "month", "weekday", "store", "city", "county", "itemno", "im_desc",
        "category_name", "vendor_no", "vendor_name", "revenue", "cost", "profit", F.col("total_bottles_sold").alias("bottles"),
        F.col("total_volume_sold_in_liters").alias("liters"))
