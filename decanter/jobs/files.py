"""Jobs over the input bucket listing, the ledger and table files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from decanter.jobs.common import dims, ts_literal
from decanter.jobs.loads import seeded_warehouse
from decanter.operators.reports import flat_sales
from decanter.plans import ingest as I
from decanter.plans.warehouse import DIMENSIONS
from decanter.session import new_work_dir
from decanter.sources import export as X
from decanter.sources import files as FS
from decanter.sources.tables import read_table


def list_input_files(spark: SparkSession, root: str, prefix: str = FS.INPUT_PREFIX) -> DataFrame:
    """CSV objects waiting under the input prefix of the bucket listing."""
    return FS.list_csv_files(read_table(spark, root, "landed_files"), prefix)


def new_files_to_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Listed CSV files whose base name and path are not yet in the processed-files ledger."""
    csv = FS.list_csv_files(read_table(spark, root, "landed_files"))
    return FS.new_files(csv, read_table(spark, root, "file_ledger"))


def ingested_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ledger names with their first processing time and number of entries; none without a ledger."""
    return FS.ledger_names(seeded_warehouse(spark, root, "ledger").ledger())


def ledger_rows_for_run(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The ledger rows an ingest run appends for the files it stages."""
    listing = read_table(spark, root, "landed_files")
    csv = FS.list_csv_files(listing)
    new = FS.new_files(csv, read_table(spark, root, "file_ledger"))
    if run_time is None:
        wh = seeded_warehouse(spark, root, "ledger-rows")
        run_time = I.default_ingest_time(new.join(listing.select("path", "landed_at"), "path"), wh)
    return FS.ledger_rows(new, ts_literal(run_time))


def ingest_new_files(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Stage the new files of the bucket listing into a warehouse seeded from ``root``."""
    wh = seeded_warehouse(spark, root, "ingest")
    landed = read_table(spark, root, "landed_lines")
    return I.ingest(wh, read_table(spark, root, "landed_files"),
                    lambda paths: landed, run_time)


def export_staged_csv(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines written as headered CSV, read back as text."""
    folder = os.path.join(new_work_dir(spark, "export"), "staged_csv")
    return X.export_staged_csv(read_table(spark, root, "staged_lines"), folder)


def cluster_facts_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """The fact table rewritten clustered by its four dimension keys, read back."""
    folder = os.path.join(new_work_dir(spark, "cluster"), "sales_fact")
    return X.cluster_facts(read_table(spark, root, "sales_fact"), folder)


def dashboard_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """The flat sales table of a dashboard, written and read back: every fact with its dimension attributes."""
    folder = os.path.join(new_work_dir(spark, "dashboard"), "sales")
    flat_sales(read_table(spark, root, "sales_fact"), read_table(spark, root, "date_dim"), dims(spark, root)).write.parquet(folder)
    return spark.read.parquet(folder)


def create_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the empty tables that replace those of a warehouse started from ``root``."""
    wh = seeded_warehouse(spark, root, "create")
    wh.create_tables()
    tables = {"staged_lines": wh.staged(), "file_ledger": wh.ledger(), "sales_fact": wh.facts(),
              **{f"{name}_dim": wh.dimension(name) for name in DIMENSIONS}}
    rows = [(name, i, f.name, f.dataType.simpleString()) for name, df in tables.items() for i, f in enumerate(df.schema.fields, 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
