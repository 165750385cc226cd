"""Monthly demand forecast per category and county from the fact history.

For each (category, county) series of monthly bottles (months without facts
count as 0), a least-squares trend over the whole history is fitted with plain
aggregates (covariance and variance per group), and the next
``horizon`` months are extrapolated, floored at zero.  Every step is a
grouped aggregate or a join, so series are fitted in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.operators.reports import dated_facts, with_dimension


def monthly_series(facts: DataFrame, item_dim: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """category_name, county, month (first day), bottles; dense from each series' first month."""
    dated = dated_facts(facts.select("date_key", "item_key", "store_key", "total_bottles_sold"),
                        date_dim, "year", "month")
    placed = with_dimension(with_dimension(dated, item_dim, "item_key", ["category_name"]),
                            store_dim, "store_key", ["county"])
    monthly = placed.groupBy("category_name", "county", F.make_date("year", "month", F.lit(1)).alias("month")).agg(
        F.sum("total_bottles_sold").alias("bottles"))
    last = monthly.agg(F.max("month")).collect()[0][0]  # one value: the latest month with facts
    if last is None:
        return monthly.select("category_name", "county", "month", F.col("bottles").cast("double"))
    spans = monthly.groupBy("category_name", "county").agg(F.min("month").alias("first_month"))
    grid = spans.select(
        "category_name", "county",
        F.explode(F.sequence("first_month", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    keys = ["category_name", "county", "month"]
    actual = monthly.select(*[F.col(k).alias(f"a_{k}") for k in keys], F.col("bottles").alias("a_bottles"))
    cond = [F.col(k).eqNullSafe(F.col(f"a_{k}")) for k in keys]
    return grid.join(actual, cond, "left").select(
        *keys, F.coalesce(F.col("a_bottles"), F.lit(0)).cast("double").alias("bottles"))


def forecast(series: DataFrame, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of the next ``horizon`` months for every series."""
    last = series.agg(F.max("month")).collect()[0][0]  # one value: the latest month
    last_month = F.lit(last).cast("date")
    dated = series.withColumn("t", F.months_between("month", last_month).cast("int"))
    fit = dated.groupBy("category_name", "county").agg(
        F.avg("t").alias("t_mean"), F.avg("bottles").alias("y_mean"),
        F.coalesce(F.covar_pop("t", "bottles") / F.nullif(F.var_pop("t"), F.lit(0.0)), F.lit(0.0)).alias("slope"),
        F.count(F.lit(1)).alias("months_used"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    value = F.col("y_mean") + F.col("slope") * (F.col("step") - F.col("t_mean"))
    return ahead.select(
        "category_name", "county",
        F.add_months(last_month, F.col("step")).alias("month"),
        F.greatest(value, F.lit(0.0)).alias("forecast_bottles"),
        "slope", F.col("months_used").cast("int"))
