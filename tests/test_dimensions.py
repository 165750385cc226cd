"""Type 2 dimension updates on small hand-built stores (made-up rows for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from decanter.operators import dimensions as D
from decanter.schemas import STORE_DIM

FIRST_LOAD = dt.date(2024, 1, 31)
SECOND_LOAD = dt.date(2024, 2, 29)

ATTRS = ["address", "city", "zipcode", "county_number", "county"]


def store_rows(spark, rows):
    return spark.createDataFrame(rows, "store_id bigint, address string, city string, zipcode string, "
                                       "county_number string, county string")


def first_load(spark):
    incoming = store_rows(spark, [
        (10, "1 MAIN", "Ames", "50010", "85", "STORY"),
        (11, "2 MAIN", "Ames", "50010", "85", "STORY"),
        (12, "3 MAIN", "Ames", "50010", "85", "STORY"),
        (13, "4 MAIN", "Ames", "50010", "85", "STORY"),
    ])
    empty = spark.createDataFrame([], STORE_DIM)
    return D.scd2_update(empty, incoming, D.STORE, F.lit(FIRST_LOAD))


def second_batch(spark):
    return store_rows(spark, [
        (10, "1 OAK", "Ames", "50010", "85", "STORY"),       # address differs
        (11, "9 ELM", "Boone", "50036", "08", "BOONE"),      # all five differ
        (12, "3 MAIN", "Ames", "50010", "85", "STORY"),      # identical
        (14, "5 MAIN", "Ames", "50010", "85", "STORY"),      # new
    ])


def summary(dim):
    rows = dim.collect()
    return len(rows), sum(1 for r in rows if r["is_active"])


def test_change_any_opens_versions(spark):
    dim = first_load(spark)
    nxt = D.scd2_update(dim, second_batch(spark), D.STORE, F.lit(SECOND_LOAD), change="any")
    assert summary(nxt) == (7, 5)
    closed = {r["store_id"] for r in nxt.filter(~F.col("is_active")).collect()}
    assert closed == {10, 11}
    assert nxt.filter(~F.col("is_active")).select("end_date").distinct().collect()[0][0] == SECOND_LOAD


def test_change_all_needs_every_attribute(spark):
    nxt = D.scd2_update(first_load(spark), second_batch(spark), D.STORE, F.lit(SECOND_LOAD), change="all")
    assert summary(nxt) == (6, 5)
    assert {r["store_id"] for r in nxt.filter(~F.col("is_active")).collect()} == {11}


def test_reapplying_a_batch_changes_nothing(spark):
    once = D.scd2_update(first_load(spark), second_batch(spark), D.STORE, F.lit(SECOND_LOAD))
    twice = D.scd2_update(once, second_batch(spark), D.STORE, F.lit(SECOND_LOAD))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_surrogate_keys_unique_and_stable(spark):
    a = D.scd2_update(first_load(spark), second_batch(spark), D.STORE, F.lit(SECOND_LOAD))
    b = D.scd2_update(first_load(spark), second_batch(spark), D.STORE, F.lit(SECOND_LOAD))
    keys = [r[0] for r in a.select("store_key").collect()]
    assert len(keys) == len(set(keys)) and -1 not in keys
    assert sorted(a.collect()) == sorted(b.collect())


def test_null_to_null_is_no_change_and_null_to_value_is(spark):
    base = store_rows(spark, [(20, None, "Ames", "50010", "85", "STORY"), (21, None, "Ames", "50010", "85", "STORY")])
    dim = D.scd2_update(spark.createDataFrame([], STORE_DIM), base, D.STORE, F.lit(FIRST_LOAD))
    batch = store_rows(spark, [(20, None, "Ames", "50010", "85", "STORY"), (21, "7 PINE", "Ames", "50010", "85", "STORY")])
    nxt = D.scd2_update(dim, batch, D.STORE, F.lit(SECOND_LOAD))
    versions = {r["store_id"]: r["n"] for r in nxt.groupBy("store_id").agg(F.count("*").alias("n")).collect()}
    assert versions == {20: 1, 21: 2}


def test_a_to_b_to_a_gives_three_versions(spark):
    a = store_rows(spark, [(30, "A", "Ames", "1", "1", "X")])
    b = store_rows(spark, [(30, "B", "Ames", "1", "1", "X")])
    dim = D.scd2_update(spark.createDataFrame([], STORE_DIM), a, D.STORE, F.lit(FIRST_LOAD))
    dim = D.scd2_update(dim, b, D.STORE, F.lit(SECOND_LOAD))
    dim = D.scd2_update(dim, a, D.STORE, F.lit(dt.date(2024, 3, 31)))
    rows = dim.orderBy("start_date").collect()
    assert [r["address"] for r in rows] == ["A", "B", "A"]
    assert len({r["store_key"] for r in rows}) == 3
    assert [r["is_active"] for r in rows] == [False, False, True]


def test_description_change_alone_opens_no_item_version(spark):
    schema = ("itemno string, im_desc string, category string, category_name string, pack double, "
              "bottle_volume_ml double, state_bottle_cost decimal(10,2), state_bottle_retail decimal(10,2)")
    from decimal import Decimal
    first = spark.createDataFrame([("100", "OLD", "1", "RUM", 12.0, 750.0, Decimal("10.00"), Decimal("15.00"))], schema)
    renamed = spark.createDataFrame([("100", "NEW", "1", "RUM", 12.0, 750.0, Decimal("10.00"), Decimal("15.00"))], schema)
    from decanter.schemas import ITEM_DIM
    dim = D.scd2_update(spark.createDataFrame([], ITEM_DIM), first, D.ITEM, F.lit(FIRST_LOAD))
    nxt = D.scd2_update(dim, renamed, D.ITEM, F.lit(SECOND_LOAD))
    assert nxt.count() == 1
