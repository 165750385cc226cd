"""Many daily loads of an empty warehouse, written side by side.

Loads that follow each other depend on one another only through the
dimensions, and the version of a member that a day finds follows from the
values of all days before it.  So the whole type 2 history comes first, from
windows over the days of each key; then every day's snapshot, facts and
rejects are written together, one folder for each load as single loads leave
them.  The number of Spark jobs doesn't grow with the number of days.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.operators import cleaning
from decanter.operators import dimensions as D
from decanter.operators import facts as FX
from decanter.plans.warehouse import EPOCH_MARK, Warehouse
from decanter.sources.tables import spread_if_few_splits

# Rows of one load that a task writes.
TASK_ROWS = 1_000_000

DAY = ["run_date"]


def _count_if(condition, name: str):
    return F.count(F.when(condition, 1)).alias(name)


def _histories(wh: Warehouse, clean: DataFrame, work: tuple[str, ...]) -> dict[str, DataFrame]:
    """The whole history of each dimension; dates count from the first day that has them."""
    incoming = {
        "store": lambda: D.incoming_stores(clean, DAY),
        "item": lambda: D.incoming_items(clean, DAY).filter(~F.col("price_overflow")).drop("price_overflow"),
        "vendor": lambda: D.incoming_vendors(clean, DAY),
    }

    def write(name: str) -> tuple[str, DataFrame]:
        if name == "date":
            first = clean.filter(F.col("date").isNotNull()).groupBy("date").agg(F.min("run_date").alias("start_date"))
            history = D.calendar_rows(first, "start_date")
        else:
            history = D.scd2_history(incoming[name](), D.SPECS[name])
        return name, wh.write(history, *work, f"{name}_history")

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(pool.map(write, ["date", *D.SPECS]))


def _dimension_changes(histories: dict[str, DataFrame]) -> list[DataFrame]:
    """For each dimension and day, how many members it brought and how many it changed."""
    found = [histories["date"].groupBy(F.col("start_date").alias("run_date")).agg(F.count("*").alias("date_inserted"))]
    for name, spec in D.SPECS.items():
        new = F.col("start_date") == F.min("start_date").over(Window.partitionBy(spec.natural))
        found.append(histories[name].select(F.col("start_date").alias("run_date"), new.alias("new")).groupBy("run_date").agg(
            _count_if(F.col("new"), f"{name}_inserted"), _count_if(~F.col("new"), f"{name}_changed")))
    return found


def load_days(wh: Warehouse, days: list[tuple[dt.date, dt.datetime]]) -> None:
    """Load each of ``days`` (day, latest stamp) into the empty warehouse ``wh``, as loads one after the other would.

    Run records are written last, so that readers see no load before all are whole.
    """
    first = wh.next_batch_id()
    runs = wh.spark.createDataFrame([(first + i, *day) for i, day in enumerate(days)],
                                    "batch int, run_date date, run_time timestamp_ntz")
    work = "load_work", f"batches={first}-{first + len(days) - 1}"
    lines = spread_if_few_splits(wh.staged()).withColumn("run_date", F.to_date("processed_timestamp"))
    annotated = wh.write(cleaning.annotate_lines(lines, DAY), *work, "annotated")
    superseded, incomplete = F.col("superseded"), F.col("incomplete")
    clean = annotated.filter(~superseded & ~incomplete).drop("superseded", "incomplete")

    histories = _histories(wh, clean, work)
    measured = wh.write(FX.without_loaded_text(FX.measured_lines(clean, histories, histories["date"], day="run_date")),
                        *work, "measured")
    undated, rejected = F.col("date").isNull(), F.size("reasons") > 0
    counted = [
        annotated.groupBy("run_date").agg(F.count("*").alias("pending"), _count_if(superseded, "superseded"),
                                          _count_if(~superseded & incomplete, "incomplete")),
        measured.groupBy("run_date").agg(_count_if(undated, "undated"), _count_if(~undated & rejected, "rejected"),
                                         _count_if(~rejected, "loaded")),
        *_dimension_changes(histories)]
    counters: dict[dt.date, dict[str, int]] = {day: {} for day, _ in days}
    names = [c for counts in counted for c in counts.columns if c != "run_date"]
    for counts in counted:
        for row in counts.collect():  # a row for each day
            counters[row.run_date].update(row.asDict())

    # Large loads are dealt to several tasks each.
    parts = 1 + max((c["pending"] for c in counters.values()), default=0) // TASK_ROWS
    placed = measured.join(F.broadcast(runs), "run_date")
    tables = {f"{name}_dim": D.snapshots(histories[name], runs).select(*spec.columns, "batch") for name, spec in D.SPECS.items()}
    dates = histories["date"].join(F.broadcast(runs), F.col("start_date") <= F.col("run_date"))
    tables["date_dim"] = dates.drop("start_date", "run_date", "run_time")
    tables["sales_fact"] = FX.to_facts(placed, F.col("run_time"), "batch", "line_id").repartition(
        "batch", F.pmod(F.hash("line_id"), F.lit(parts))).drop("line_id")
    tables["quarantine"] = placed.filter(rejected).select(*cleaning.CLEAN_COLUMNS, "reasons", "batch")

    def write(name: str) -> None:
        wh.write_batches(tables[name] if name == "sales_fact" else tables[name].repartition("batch"), name)

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, tables))
    for i, (day, _) in enumerate(days):
        if not counters[day].get("loaded"):
            wh.write(wh.batch_facts(first + i), "sales_fact", f"batch={first + i}")

    marks = [EPOCH_MARK, *(latest for _, latest in days)]
    records = [(name, counters[day].get(name, 0), latest, mark, first + i)
               for i, ((day, latest), mark) in enumerate(zip(days, marks)) for name in names]
    wh.write_batches(wh.spark.createDataFrame(
        records, "counter string, value bigint, run_time timestamp_ntz, mark timestamp_ntz, batch int").coalesce(1), "load_runs")
