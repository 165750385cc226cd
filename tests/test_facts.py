"""Fact values against independent SQL, and the hand-worked measure cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from decanter.functions import round2, to_decimal_exact
from decanter.jobs import sql as reference
from decanter.jobs import warehouse
from decanter.operators import facts as FX
from tests.compare import diff, duck, rows_of, rows_of_duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_values_match_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = warehouse.build_sales_facts(spark, root)
    assert got.select("sales_key").distinct().count() == got.count()
    a = rows_of(got.drop("sales_key"))
    b = rows_of_duck(duck(root), reference.load("_build_sales_facts_values"))
    assert a == b, diff(a, b)


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "x double")
    out = df.select(to_decimal_exact("x").alias("stored"), round2("x").alias("ratio")).collect()
    assert [r["stored"] for r in out] == [Decimal("0.12"), Decimal("1.01"), Decimal("2.67")]
    assert [r["ratio"] for r in out] == [0.12, 1.01, 2.68]


def test_measures_of_hand_worked_lines(spark):
    from decanter.functions.measures import sales_measures
    # made-up lines: cost, retail, bottles, dollars, litres
    rows = [(1, 10.0, 15.0, 2.0, 30.0, 1.5), (2, 10.0, 15.0, 0.0, 0.0, 0.0), (3, 10.0, 15.0, 2.0, None, 1.5),
            (4, None, 15.0, 2.0, 30.0, 1.5), (5, 10.0, 15.0, 2.0, 0.5, 1.5), (6, 10.0, 15.0, -2.0, -30.0, -1.5)]
    df = spark.createDataFrame(rows, "line_id int, state_bottle_cost double, state_bottle_retail double, "
                                     "sale_bottles double, sale_dollars double, sale_liters double")
    m = {r["line_id"]: r for r in sales_measures(df).collect()}
    assert (m[1]["revenue"], m[1]["cost"], m[1]["profit"], m[1]["profit_margin"]) == (30.0, 20.0, 10.0, 33.33)
    assert (m[1]["average_bottle_price"], m[1]["volume_per_bottle_sold"]) == (15.0, 0.75)
    assert (m[2]["profit_margin"], m[2]["average_bottle_price"]) == (0.0, 0.0)
    assert m[3]["revenue"] is None and m[3]["profit_margin"] == 0.0 and m[3]["average_bottle_price"] is None
    assert m[4]["cost"] is None and m[4]["profit"] is None and m[4]["profit_margin"] is None
    assert m[5]["profit_margin"] == 2000.0
    assert (m[6]["profit_margin"], m[6]["average_bottle_price"], m[6]["profit"]) == (0.0, 0.0, -10.0)


def test_fact_keys_are_a_reversible_mix_of_line_ids(spark):
    from decanter.functions.keys import mixed_id

    def undo(x, shift, left):
        found = x
        for _ in range(64 // shift + 1):
            found = x ^ ((found << shift) % (1 << 64) if left else found >> shift)
        return found

    ids = [1, 2, 3, 2**40, 2**63 - 1, -5]
    keys = [r[0] % (1 << 64) for r in spark.createDataFrame([(i,) for i in ids], "id long").select(mixed_id("id")).collect()]
    assert [undo(undo(undo(k, 17, True), 7, False), 13, True) for k in keys] == [i % (1 << 64) for i in ids]


def test_large_profits_count_in_the_quarterly_report(spark):
    import datetime as dt
    from decimal import Decimal

    from decanter.operators.reports import quarterly_profit

    lines = spark.createDataFrame(
        [(dt.date(2024, 1, 5), 120e6, 1.0, 0.0, 1.0, 1.0), (dt.date(2024, 1, 6), 1.0, 2.0, 1.0, 1.0, 1.0)],
        "date date, state_bottle_retail double, sale_bottles double, state_bottle_cost double, sale_dollars double, "
        "sale_liters double")
    assert [r["total_profit"] for r in quarterly_profit(lines).collect()] == [Decimal("120000000.00")]


def test_a_lookup_by_day_meets_the_versions_of_one_month_only(spark):
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(d) for d in range(100)]  # one item changes daily, the other never
    history = spark.createDataFrame(
        [("10", i, day, days[i + 1] if i < 99 else None) for i, day in enumerate(days)] + [("20", 500, first, None)],
        "itemno string, item_key bigint, start_date date, end_date date")
    last = dt.date(2024, 6, 15)
    found = FX.key_map_by_day(history, "itemno", "item_key", last)
    assert found.groupBy("itemno", "__month").count().agg({"count": "max"}).first()[0] <= 32

    stores = spark.createDataFrame([], "store_id bigint, store_key bigint, start_date date, end_date date")
    vendors = spark.createDataFrame([], "vendor_no string, vendor_key bigint, start_date date, end_date date")
    dates = spark.createDataFrame([], "date date, date_key bigint")
    lines = spark.createDataFrame([(item, "1", "1", day, day) for item in ("10", "20", "30") for day in (*days, last)],
                                  "itemno string, store string, vendor_no string, date date, run_date date")
    keys = FX.resolve_keys(lines, {"item": history, "store": stores, "vendor": vendors}, dates, day="run_date")
    assert sorted((r.itemno, r.run_date, r.item_key) for r in keys.collect()) == [
        *(("10", day, i) for i, day in enumerate(days)), ("10", last, 99),
        *(("20", day, 500) for day in (*days, last)), *(("30", day, -1) for day in (*days, last))]
