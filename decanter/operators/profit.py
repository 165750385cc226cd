"""How profit moved: since a quarter was published, and from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.operators.reports import unique_dates, with_dimension

# Publication comes one month after a quarter's end, so four months after its start.
PUBLISHED_AFTER_MONTHS = 4


def quarter_restatements(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Profit of each quarter when it was published, what came late, what corrections changed, and profit now.

    A quarter is published one month after its end.  Of each invoice line in a
    store the latest fact known at a time counts, in the quarter of its own
    sale date; facts without a load time are always known.  Late is what lines
    bring of which nothing was known at publication.  Quarters published after
    the latest load are left out.
    """
    line = ["invoice_line_no", "store"]
    dates = unique_dates(date_dim).select("date_key", F.trunc("date", "quarter").alias("starts"))
    dated = with_dimension(facts, dates, "date_key", ["starts"])
    # The first publication that a fact can count in; of facts that become known for the same one, the last counts.
    known = F.add_months(F.trunc(F.add_months(F.trunc("processed_timestamp", "month"), -1), "quarter"), PUBLISHED_AFTER_MONTHS)
    last = F.max(F.struct("processed_timestamp", "sales_key", "starts", F.coalesce("profit", F.lit(0)).alias("profit")))
    steps = dated.groupBy(*line, known.alias("known")).agg(last.alias("fact"))

    order = Window.partitionBy(*line).orderBy(F.asc_nulls_first("known"))
    published_on = F.add_months("fact.starts", PUBLISHED_AFTER_MONTHS)
    seen = steps.select(
        F.col("fact.starts").alias("starts"), F.col("fact.profit").alias("profit"), published_on.alias("published_on"), "known",
        F.lead("known").over(order).alias("replaced"), F.first("known").over(order).alias("first_known")).where("starts is not null")
    parts = seen.withColumns({
        "then": F.expr("coalesce(known <= published_on, true) and coalesce(replaced > published_on, true)"),
        "now": F.col("replaced").isNull(),
        "late": F.expr("replaced is null and coalesce(first_known > published_on, false)"),
    }).where("then or now")
    latest = facts.agg(F.max("processed_timestamp")).scalar()

    def total(which: str):
        return F.sum(F.when(F.col(which), F.col("profit")).otherwise(0)).cast("decimal(20,2)")

    sums = parts.groupBy("starts", "published_on").agg(
        total("then").alias("profit_published"), total("late").alias("profit_late"), total("now").alias("profit_now"))
    return sums.where(F.col("published_on") <= latest).select(
        F.year("starts").cast("bigint").alias("year"), F.quarter("starts").cast("bigint").alias("quarter"), "published_on",
        "profit_published", "profit_late",
        (F.col("profit_now") - F.col("profit_published") - F.col("profit_late")).cast("decimal(20,2)").alias("profit_corrected"),
        "profit_now")


def profit_change_drivers(facts: DataFrame, item_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Each category's profit against the year before, split by what moved it.

    Items sold in both years count towards ``volume_effect`` (more or fewer
    bottles at the old profit per bottle) and ``margin_effect`` (the change in
    profit per bottle).  Items that came, went or were mostly returned count
    towards ``range_effect``.  The three add up to the change.
    """
    dates = unique_dates(date_dim).select("date_key", F.col("year").cast("bigint").alias("year")).where("year is not null")
    narrow = facts.select("date_key", "item_key", "profit", "total_bottles_sold")
    dated = with_dimension(narrow, dates, "date_key", ["year"], how="inner")
    placed = with_dimension(dated, item_dim, "item_key", ["itemno", "category_name"], how="inner")
    yearly = placed.groupBy("category_name", "itemno", "year").agg(
        F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(20,2)").alias("profit"),
        F.coalesce(F.sum("total_bottles_sold"), F.lit(0)).alias("bottles"))

    # Every year's figures count once as that year's and once as the year before of the next.
    sides = yearly.select("category_name", "itemno", "profit", "bottles", F.inline(F.array(
        F.struct(F.col("year"), F.lit(True).alias("after")), F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("after")))))

    def side(column: str, after: bool):
        return F.coalesce(F.max(F.when(F.col("after") == after, F.col(column))), F.lit(0))

    items = sides.groupBy("category_name", "itemno", "year").agg(
        side("profit", False).alias("p0"), side("profit", True).alias("p1"), side("bottles", False).alias("b0"),
        side("bottles", True).alias("b1"), F.bool_or(~F.col("after")).alias("had"), F.bool_or("after").alias("has"))
    both = F.expr("b0 > 0 and b1 > 0")
    p0, p1, b0, b1 = (F.col(c).cast("double") for c in ("p0", "p1", "b0", "b1"))
    # A positive divisor either way, as both branches may be computed.
    each0, each1 = p0 / F.greatest(b0, F.lit(1.0)), p1 / F.greatest(b1, F.lit(1.0))

    def effect(value, where):
        return F.round(F.sum(F.when(where, value).otherwise(0.0)), 4)

    return items.groupBy("category_name", "year").agg(
        F.sum("p0").cast("decimal(20,2)").alias("profit_before"), F.sum("p1").cast("decimal(20,2)").alias("profit_after"),
        effect((b1 - b0) * each0, both).alias("volume_effect"), effect((each1 - each0) * b1, both).alias("margin_effect"),
        effect(p1 - p0, ~both).alias("range_effect"), F.bool_or("had").alias("had"), F.bool_or("has").alias("has"),
    ).where("had and has").drop("had", "has")
