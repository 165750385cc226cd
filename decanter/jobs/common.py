"""Table loading and run-time defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.sources.tables import read_table


def dims(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The store, item and vendor dimensions under ``root``, keyed by name."""
    return {name: read_table(spark, root, f"{name}_dim") for name in ("store", "item", "vendor")}


def latest_stamp(lines: DataFrame) -> dt.datetime | None:
    """The latest processed_timestamp of a set of lines (one aggregated value)."""
    return lines.agg(F.max("processed_timestamp")).collect()[0][0]


def default_run_time(lines: DataFrame, run_time: dt.datetime | None = None) -> dt.datetime:
    """The run time of a load: given, else the batch's latest staging stamp.

    Deriving it from the data makes a rerun reproduce the same rows.
    """
    if run_time is not None:
        return run_time
    stamp = latest_stamp(lines)
    return stamp if stamp is not None else dt.datetime(1900, 1, 1)


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: dt.datetime | dt.date) -> Column:
    """A date literal (the date part of a timestamp)."""
    day = value.date() if isinstance(value, dt.datetime) else value
    return F.lit(day).cast("date")
