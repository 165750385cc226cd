"""Warehouse load jobs over a table folder.

Each job starts a fresh warehouse folder under the session's checkpoint root,
seeded read-only from ``root``, runs the load there and returns the rows it
wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.plans import loads as L
from decanter.plans.warehouse import Warehouse
from decanter.session import new_work_dir
from decanter.sources.tables import read_table


def seeded_warehouse(spark: SparkSession, root: str, purpose: str,
                     seed_tables: set[str] | None = None) -> Warehouse:
    """A fresh warehouse folder under the checkpoint root, seeded read-only from ``root``."""
    return Warehouse(spark, new_work_dir(spark, purpose), seed=root, seed_tables=seed_tables)


def incremental_warehouse_load(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Facts appended by one incremental load of the warehouse held in ``root``."""
    return L.incremental_load(seeded_warehouse(spark, root, "incremental-load"), run_time)


def initial_warehouse_load(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Facts of a first load of every staged line into an empty warehouse."""
    wh = seeded_warehouse(spark, root, "initial-load", {"staged_lines"})
    return L.initial_load(wh, run_time)


def replay_staging_runs(spark: SparkSession, root: str) -> DataFrame:
    """All facts after replaying staging day by day from an empty warehouse."""
    return L.replay_runs(seeded_warehouse(spark, root, "replay", {"staged_lines"}))


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Run time, starting mark and counters of every load that a day-by-day replay of staging commits."""
    wh = seeded_warehouse(spark, root, "load-history", {"staged_lines"})
    L.replay_runs(wh)
    return L.load_history(wh)


def _one_run(spark: SparkSession, root: str, purpose: str) -> L.LoadRun | None:
    wh = seeded_warehouse(spark, root, purpose)
    run = L.LoadRun.plan(wh)
    if run is not None:
        run.execute()
    return run


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counters of one incremental load: line outcomes and dimension changes."""
    run = _one_run(spark, root, "load-counts")
    if run is None:
        return spark.createDataFrame([(c, 0) for c in L.COUNTERS], "counter string, value bigint")
    return run.wh.run_record(run.batch).select("counter", "value")


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every pending staged line of one incremental load."""
    run = _one_run(spark, root, "reconciliation")
    if run is None:
        return spark.createDataFrame([], "line_id bigint, outcome string")
    return run.outcomes()


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The processing-time cursor: the latest fact load time, or 1900-01-01."""
    return L.high_water_mark(read_table(spark, root, "sales_fact"))


def pending_staged_rows(spark: SparkSession, root: str, mark: dt.datetime | None = None) -> DataFrame:
    """Staged lines after the mark (default: the fact table's high-water mark)."""
    staged = read_table(spark, root, "staged_lines")
    if mark is None:
        # One value; as a literal it becomes a Parquet filter that skips older row groups.
        mark = L.high_water_mark(read_table(spark, root, "sales_fact")).collect()[0][0]
    return L.pending_lines(staged, mark).select("line_id", "file_name", "processed_timestamp")


def quarantine_bad_lines(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Rejected lines with their reasons, after loading all others against the dimensions as they stand.

    With ``strict`` a line that cannot load fails the job before any fact is written.
    """
    wh = seeded_warehouse(spark, root, "quarantine")
    run = L.load_as_dimensions_stand(wh, strict)
    if run is None:
        return spark.createDataFrame([], "line_id bigint, reasons array<string>")
    return wh.quarantine(run.batch).select("line_id", "reasons")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of one incremental load per reason and source file (a line counts once per reason)."""
    run = _one_run(spark, root, "quarantine-summary")
    if run is None:
        return spark.createDataFrame([], "reason string, file_name string, lines bigint")
    rejects = run.wh.quarantine(run.batch)
    return (rejects.select(F.explode("reasons").alias("reason"), "file_name")
            .groupBy("reason", "file_name").agg(F.count(F.lit(1)).cast("bigint").alias("lines")))
