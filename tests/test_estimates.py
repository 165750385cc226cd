"""Approximate aggregates, sampling, positions and category prediction against exact answers."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F
from decanter.operators import estimates as E
from decanter.operators.ordering import with_group_rank, with_group_size, with_positions
from decanter.sources.tables import read_table


def test_sample_is_reproducible_and_unbiased(spark):
    lines = spark.range(0, 200_000).withColumnRenamed("id", "line_id").withColumn(
        "store", F.when(F.col("line_id") % 10 == 0, "4471").otherwise("other"))  # made-up lines
    a = E.sample_lines(lines, 0.1, 7)
    b = E.sample_lines(lines.repartition(13), 0.1, 7)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    n, f = 200_000, 0.1
    k = a.count()
    assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    share = a.filter("store = '4471'").count() / k
    assert abs(share - 0.1) <= 0.01


def test_positions_and_hot_group_ranks_match_windows(spark, sf001):
    s = read_table(spark, sf001, "staged_lines").select("line_id", "processed_timestamp", "file_name", "store")
    order = ["processed_timestamp", "file_name", "line_id"]
    got = with_positions(s, order)
    want = s.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    # a tiny hot threshold forces the distributed path for the big stores
    ranked = with_group_rank(s, ["store"], order, threshold=500)
    expect = s.withColumn("rank", F.row_number().over(Window.partitionBy("store").orderBy(*order)))
    assert ranked.exceptAll(expect.select(*ranked.columns)).count() == 0
    sized = with_group_size(s, ["store"], "n", threshold=500)
    expect_n = s.withColumn("n", F.count("*").over(Window.partitionBy("store")))
    assert sized.exceptAll(expect_n.select(*sized.columns)).count() == 0


def test_category_prediction_beats_majority_on_held_out_lines(spark, sf001):
    from decanter.operators import categories as C
    from decanter.operators.cleaning import normalize_tokens
    lines = normalize_tokens(read_table(spark, sf001, "staged_lines")).filter(
        F.col("category_name").isNotNull() & F.col("im_desc").isNotNull())
    train = lines.filter(F.xxhash64("line_id") % 5 != 0)
    held = lines.filter(F.xxhash64("line_id") % 5 == 0)
    model = C.train(train)
    scored = C.predict(model, held.withColumnRenamed("category_name", "truth"))
    accuracy = scored.filter(F.col("predicted_category") == F.col("truth")).count() / scored.count()
    majority = held.groupBy("category_name").count().agg(F.max("count")).collect()[0][0] / held.count()
    assert accuracy > 0.8 and accuracy > majority


def test_forecast_recovers_a_linear_series(spark):
    from decanter.operators.forecast import forecast
    import datetime as dt
    rows = [("RUM", "STORY", dt.date(2023, m, 1), float(10 * m)) for m in range(1, 13)]  # made-up series
    series = spark.createDataFrame(rows, "category_name string, county string, month date, bottles double")
    out = {r["month"]: r["forecast_bottles"] for r in forecast(series, 3).collect()}
    assert out == {dt.date(2024, 1, 1): 130.0, dt.date(2024, 2, 1): 140.0, dt.date(2024, 3, 1): 150.0}


def test_forecast_fits_the_whole_history(spark):
    from decanter.operators.forecast import forecast
    import datetime as dt
    # Made-up series: level for a year, then level at a higher value.
    bottles = [0.0] * 12 + [24.0] * 12
    rows = [("RUM", "STORY", dt.date(2022 + i // 12, i % 12 + 1, 1), b) for i, b in enumerate(bottles)]
    series = spark.createDataFrame(rows, "category_name string, county string, month date, bottles double")
    first = forecast(series, 1).collect()[0]
    slope, intercept = statistics.linear_regression(range(24), bottles)
    assert first["months_used"] == 24
    assert math.isclose(first["forecast_bottles"], intercept + slope * 24)


def test_every_line_without_a_category_is_returned(spark):
    from decanter.operators.categories import fill_missing_categories
    rows = [(1, "dark rum", "RUM", "10"), (2, "dry gin", "GIN", "20"), (3, "spiced rum", None, None), (4, None, None, None)]  # made up
    lines = spark.createDataFrame(rows, "line_id long, im_desc string, category_name string, category string")
    found = {r["line_id"]: r for r in fill_missing_categories(lines).collect()}
    assert (found[3]["category_name"], found[3]["category"]) == ("RUM", "10")
    assert found.keys() == {3, 4} and found[4]["category_name"] is None and found[4]["confidence"] is None
