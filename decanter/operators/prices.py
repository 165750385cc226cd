"""How sales of an item moved after each change of its retail price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.operators.joins import broadcast_if_small
from decanter.operators.reports import dated_facts

CHANGE = ["item_key", "changed_on", "old_price", "new_price"]


def price_changes(item_dim: DataFrame) -> DataFrame:
    """item_key, itemno, changed_on, old_price, new_price of versions whose retail price differs from the one before."""
    price, history = F.col("state_bottle_retail"), Window.partitionBy("itemno").orderBy("start_date", "item_key")
    return item_dim.where("itemno is not null").select(
        "item_key", "itemno", F.col("start_date").alias("changed_on"), F.lag(price).over(history).alias("old_price"),
        price.alias("new_price")).where("old_price <> new_price")


def price_change_effect(facts: DataFrame, item_dim: DataFrame, date_dim: DataFrame, days: int = 90) -> DataFrame:
    """Bottles sold in the ``days`` before and from each price change, and the elasticity.

    Sales are first added up per item and day.  Each change then sets three
    marks among its item's days, and the running totals at the marks give both
    sums, however many changes overlap.  Changes whose days end after the latest
    sale are left out; elasticity is null when nothing was sold before or the
    old price is 0.
    """
    items = item_dim.where("itemno is not null").select("item_key", "itemno").distinct()
    dated = dated_facts(facts.select("item_key", "date_key", "total_bottles_sold"), date_dim, "date").where("date is not null")
    latest = dated.agg(F.max("date")).first()[0]
    daily = dated.join(broadcast_if_small(items), "item_key").groupBy("itemno", "date").agg(F.sum("total_bottles_sold").alias("bottles"))

    changes = price_changes(item_dim).where(F.date_add("changed_on", days - 1) <= F.lit(latest))
    marks = changes.select("itemno", F.struct(*CHANGE).alias("change"), F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("mark")).select(
        "itemno", F.date_add(F.col("change.changed_on"), F.col("mark") * days).alias("date"), F.lit(0).cast("bigint").alias("bottles"), "change", "mark")
    # A mark comes before the sales of its day.
    order = Window.partitionBy("itemno").orderBy("date", F.col("mark").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    totals = marks.unionByName(daily, allowMissingColumns=True).withColumn("total", F.sum("bottles").over(order)).where("mark is not null")

    def until(mark: int):
        return F.max(F.when(F.col("mark") == mark, F.col("total")))

    sums = totals.groupBy("itemno", "change").agg((until(0) - until(-1)).alias("bottles_before"), (until(1) - until(0)).alias("bottles_after"))
    old, new, before, after = (F.col(c).cast("double") for c in ("old_price", "new_price", "bottles_before", "bottles_after"))
    elasticity = F.when((before != 0) & (old != 0), ((after - before) / before) / ((new - old) / old))
    return sums.select("change.*", "itemno", "bottles_before", "bottles_after").select(
        "item_key", "itemno", *CHANGE[1:], "bottles_before", "bottles_after", elasticity.alias("elasticity"))
