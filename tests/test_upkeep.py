"""A warehouse that lasts between runs, and its corrections; input files and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from decanter.jobs import loads
from decanter.jobs.loads import seeded_warehouse
from decanter.operators.cleaning import clean_lines
from decanter.operators.dimensions import STORE, scd2_update
from decanter.plans import loads as L
from decanter.plans.warehouse import Warehouse
from decanter.schemas import  STORE_DIM
from decanter.sources.files import MissingColumnsError

TABLES = ["staged_lines", "file_ledger", "sales_fact", "store_dim", "item_dim", "vendor_dim", "date_dim"]


def counts(wh):
    """Rows of every table, as a new reader of the folder finds them."""
    wh = Warehouse(wh.spark, wh.root, wh.seed)
    tables = [wh.staged(), wh.ledger(), wh.facts(), *(wh.dimension(d) for d in ("store", "item", "vendor", "date"))]
    return {name: t.count() for name, t in zip(TABLES, tables)}


def invoices(df):
    return sorted(r.invoice_line_no for r in df.select("invoice_line_no").collect())


def test_staging_table_without_a_column_stops_the_load(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/staged_lines.parquet").drop("sale_bottles").write.parquet(str(tmp_path / "staged_lines.parquet"))
    with pytest.raises(MissingColumnsError, match="staged_lines has no column sale_bottles"):
        L.incremental_load(seeded_warehouse(spark, str(tmp_path), "missing-column"))


def test_a_plain_session_needs_no_checkpoint_folder(sf001):
    code = ("import sys; from pyspark.sql import SparkSession; from decanter.jobs.loads import incremental_warehouse_load;"
            "s = SparkSession.builder.master('local[4]').config('spark.ui.enabled', 'false').getOrCreate();"
            "print('facts', incremental_warehouse_load(s, sys.argv[1]).count())")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = subprocess.run([sys.executable, "-c", code, sf001], cwd=root, capture_output=True, text=True)
    assert found.stdout.startswith("facts "), found.stderr[-2000:]


def test_lines_that_cannot_load_are_set_aside_or_stop_the_load(spark, sf001):
    rejected = loads.quarantine_bad_lines(spark, sf001)
    assert rejected.count() > 0
    with pytest.raises(L.RejectedLinesError):
        loads.quarantine_bad_lines(spark, sf001, strict=True)


def test_keys_of_removed_versions_are_not_given_out_again(spark):
    def update(dim, city, day):
        store = spark.createDataFrame([(1, *[city] * 5)], ["store_id", *STORE.tracked])
        return scd2_update(dim, store, STORE, F.lit(day).cast("date"))

    empty = spark.createDataFrame([], STORE_DIM)
    two = update(update(empty, "Ames", dt.date(2024, 1, 1)), "Boone", dt.date(2024, 2, 1))
    removed = two.where("city = 'Boone'").first().store_key
    three = update(two.where("city <> 'Boone'"), "Clive", dt.date(2024, 3, 1))
    assert three.count() == 2 and removed not in {r.store_key for r in three.collect()}
