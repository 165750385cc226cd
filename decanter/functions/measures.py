"""The eight sales measures of a clean line, in double arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.functions.numbers import round2

MEASURES = [
    "revenue", "cost", "profit", "total_bottles_sold", "total_volume_sold_in_liters",
    "profit_margin", "average_bottle_price", "volume_per_bottle_sold",
]


def measure_columns() -> dict[str, Column]:
    """Expressions over the parsed price and sale columns of a clean line.

    Profit is (retail - cost) x bottles, not revenue - cost.  Ratios are 0 when
    their guard (revenue or bottles) is null or not positive; a null input
    under a positive guard stays null.
    """
    dollars, bottles, liters = F.col("sale_dollars"), F.col("sale_bottles"), F.col("sale_liters")
    cost_each, retail_each = F.col("state_bottle_cost"), F.col("state_bottle_retail")
    profit = (retail_each - cost_each) * bottles
    return {
        "revenue": dollars,
        "cost": cost_each * bottles,
        "profit": profit,
        "total_bottles_sold": bottles,
        "total_volume_sold_in_liters": liters,
        "profit_margin": F.when(dollars > 0, round2(F.try_divide(profit, dollars) * 100)).otherwise(F.lit(0.0)),
        "average_bottle_price": F.when(bottles > 0, round2(F.try_divide(dollars, bottles))).otherwise(F.lit(0.0)),
        "volume_per_bottle_sold": F.when(bottles > 0, round2(F.try_divide(liters, bottles))).otherwise(F.lit(0.0)),
    }


def sales_measures(clean: DataFrame) -> DataFrame:
    """Add the eight measures to clean lines (one ``withColumns``)."""
    return clean.withColumns(measure_columns())
