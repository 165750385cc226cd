"""Whole lines are moved, compared and written no more than needed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from decanter.operators import dedup
from decanter.operators.cleaning import annotate_lines
from decanter.plans import loads as L
from decanter.plans.warehouse import Warehouse
from decanter.schemas import RAW_COLUMNS, STAGED_LINES

# A made-up sales line.
LINE = dict(zip(RAW_COLUMNS, [
    "INV-1", "2024-01-15", "10", "Shop", "1 MAIN", "Ames", "50010", None, "85", "STORY", "1", "RUM",
    "60", "Vendor", "100", "Rum 750", "12", "750", "10.00", "15.00", "2", "30.00", "1.50", "0.40"]))


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    """Made-up lines: one invoice line comes three times, one without a store twice, one with too high a price."""
    changes = [{}, {"sale_bottles": "3"}, {"invoice_line_no": "INV-2", "store": None}, {"invoice_line_no": "INV-3"}, {},
               {"invoice_line_no": "INV-2", "store": "NA"}, {"invoice_line_no": "INV-4", "state_bottle_cost": "99999999.999"}]
    rows = [(i, *{**LINE, **change}.values(), "a.csv", dt.datetime(2024, 2, 1)) for i, change in enumerate(changes)]
    folder = tmp_path_factory.mktemp("wide")
    spark.createDataFrame(rows, STAGED_LINES).write.parquet(str(folder / "staged_lines.parquet"))
    return str(folder)


def test_loads_write_the_text_of_loaded_lines_once(spark, seed, tmp_path):
    wh = Warehouse(spark, str(tmp_path), seed=seed, seed_tables={"staged_lines"})
    run = L.LoadRun.plan(wh)
    assert run.execute().count() == 3
    assert {(r.line_id, r.address) for r in run.measured().collect()} == {(1, None), (3, None), (4, None), (6, "1 MAIN")}
    assert [(r.line_id, r.address, r.reasons) for r in wh.quarantined().collect()] == [(6, "1 MAIN", ["overflow"])]


def test_distinct_lines_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(dedup, "PART_ROWS", 100)
    lines = spark.range(3000).select((F.col("id") % 1500).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    found = dedup.distinct_rows(lines, ["a", "b"])
    assert found.rdd.getNumPartitions() > 30 and sorted(int(r.a) for r in found.collect()) == list(range(1500))
    copies = lines.withColumn("a", F.when(F.col("a") < "2", F.col("a")))
    assert sorted(dedup.distinct_rows(copies, ["a", "b"]).collect(), key=str) == sorted(copies.distinct().collect(), key=str)
