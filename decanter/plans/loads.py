"""Warehouse loads: initial, incremental, resumed and replayed.

A load takes the staged lines newer than the high-water mark (the latest
fact load time), cleans them, writes the next snapshot of each dimension,
appends the batch's facts, quarantines rejects with their reasons and
commits a run record last.  Each step reads the previous step's output back
from storage, which cuts the lineage (a lost executor recomputes from the
written files, not from the raw scan) and makes a retry replace partial
writes of the same batch.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from decanter.jobs.common import date_literal, ts_literal
from decanter.operators import cleaning
from decanter.operators import dimensions as D
from decanter.operators import facts as FX
from decanter.plans.replay import load_days
from decanter.plans.warehouse import EPOCH_MARK, WAREHOUSE_TABLES, Warehouse
from decanter.schemas import FACT_COLUMNS
from decanter.sources.tables import spread_if_few_splits

# A batch at least this large is spread over the cluster when its scan has few splits.
SPREAD_MIN_LINES = 100_000

COUNTERS = [
    "pending", "superseded", "incomplete", "undated", "rejected", "loaded",
    "store_inserted", "store_changed", "item_inserted", "item_changed",
    "vendor_inserted", "vendor_changed", "date_inserted",
]


def high_water_mark(facts: DataFrame) -> DataFrame:
    """One row: the latest non-null fact load time, or 1900-01-01 when there is none."""
    return facts.agg(F.coalesce(F.max("processed_timestamp"), ts_literal(EPOCH_MARK)).alias("mark"))


def pending_lines(staged: DataFrame, mark: dt.datetime, until: dt.datetime | None = None) -> DataFrame:
    """Staged lines strictly after ``mark`` (and at or before ``until``)."""
    cond = F.col("processed_timestamp") > ts_literal(mark)
    if until is not None:
        cond = cond & (F.col("processed_timestamp") <= ts_literal(until))
    return staged.filter(cond)


class RejectedLinesError(RuntimeError):
    """Raised in strict mode when a batch holds lines that cannot become facts."""


@dataclass
class LoadRun:
    """One batch of a load, its identity fixed before anything is written."""

    wh: Warehouse
    batch: int
    run_time: dt.datetime
    mark: dt.datetime
    until: dt.datetime | None = None
    strict: bool = False
    pending: int | None = None
    update_dimensions: bool = True
    store_rule: str = "truncate"

    def __post_init__(self) -> None:
        self.metrics: dict[str, int] = {}

    # ------------------------------------------------------------ planning
    @classmethod
    def plan(cls, wh: Warehouse, run_time: dt.datetime | None = None,
             until: dt.datetime | None = None, strict: bool = False) -> "LoadRun | None":
        """Fix batch id, mark, newest line taken and run time; None when no line is pending.

        The run time is never earlier than a line of the batch, because the
        next load goes on from it.

        A load that stopped before committing is resumed with its own batch
        id, bounds and run time, so the retry rewrites the same folders and
        leaves lines staged since then to the next load.
        """
        intent = wh.pending_intent()
        if intent is not None:
            return cls(wh, intent["batch"], intent["run_time"], intent["mark"], intent["until"], strict)
        mark = wh.latest_load_time() or EPOCH_MARK
        lines = pending_lines(wh.staged(), mark, until)
        latest, pending = lines.agg(F.max("processed_timestamp"), F.count(F.lit(1))).collect()[0]
        if pending == 0:
            return None
        return cls(wh, wh.next_batch_id(), max(run_time or latest, latest), mark, latest, strict, pending)

    def lines(self) -> DataFrame:
        return pending_lines(self.wh.staged(), self.mark, self.until)

    @property
    def as_of(self):
        return date_literal(self.run_time)

    def _folder(self, table: str) -> tuple[str, str]:
        return table, f"batch={self.batch}"

    # ------------------------------------------------------------ steps
    def write_intent(self) -> None:
        intent = self.wh.spark.createDataFrame(
            [(self.run_time, self.mark, self.until)],
            "run_time timestamp_ntz, mark timestamp_ntz, until timestamp_ntz")
        self.wh.write(intent, *self._folder("load_intents"))

    def write_annotated(self) -> DataFrame:
        obs = Observation()
        lines = self.lines()
        if self.pending is not None and self.pending >= SPREAD_MIN_LINES:
            lines = spread_if_few_splits(lines)
        annotated = cleaning.annotate_lines(lines).observe(
            obs, F.count(F.lit(1)).alias("pending"),
            F.count(F.when(F.col("superseded"), 1)).alias("superseded"),
            F.count(F.when(~F.col("superseded") & F.col("incomplete"), 1)).alias("incomplete"))
        out = self.wh.write(annotated, "load_work", f"batch={self.batch}", "annotated")
        self.metrics.update(obs.get)
        return out

    def annotated(self) -> DataFrame:
        return self.wh.spark.read.parquet(self.wh.path("load_work", f"batch={self.batch}", "annotated"))

    def clean(self) -> DataFrame:
        ann = self.annotated()
        return ann.filter(~F.col("superseded") & ~F.col("incomplete")).drop("superseded", "incomplete")

    def write_dimensions(self) -> dict[str, DataFrame]:
        """Write the next date, store, item and vendor snapshots; return them read back.

        The four snapshots are independent dimension-sized jobs, so they are
        submitted together from a small thread pool and run side by side.
        """
        if not self.update_dimensions:
            self.metrics.update({c: 0 for c in COUNTERS if c.endswith(("_inserted", "_changed"))})
            return {name: self.wh.write(self.wh.dimension(name), *self._folder(f"{name}_dim")) for name in ("date", *D.SPECS)}
        clean = self.clean()
        wh = self.wh

        def write_dates() -> tuple[str, DataFrame, dict]:
            dates = wh.dimension("date")
            obs, size = Observation(), Observation()
            fresh = D.new_dates(clean, dates).observe(obs, F.count(F.lit(1)).alias("date_inserted"))
            snapshot = dates.unionByName(fresh).observe(size, F.count(F.lit(1)).alias("rows"))
            out = wh.write(snapshot, *self._folder("date_dim"))
            return "date", out, {**obs.get, "date_rows": size.get["rows"]}

        def write_scd2(name: str) -> tuple[str, DataFrame, dict]:
            spec = D.SPECS[name]
            incoming = {
                "store": lambda: D.incoming_stores(clean),
                "item": lambda: D.incoming_items(clean).filter(~F.col("price_overflow")).drop("price_overflow"),
                "vendor": lambda: D.incoming_vendors(clean),
            }[name]()
            obs, size = Observation(), Observation()
            nxt = D.scd2_update(wh.dimension(name), incoming, spec, self.as_of, observation=obs)
            out = wh.write(nxt.observe(size, F.count(F.lit(1)).alias("rows")), *self._folder(f"{name}_dim"))
            got = obs.get
            return name, out, {f"{name}_inserted": got["inserted"], f"{name}_changed": got["changed"],
                               f"{name}_rows": size.get["rows"]}

        with ThreadPoolExecutor(max_workers=4) as pool:
            futures = [pool.submit(write_dates)] + [pool.submit(write_scd2, n) for n in D.SPECS]
            results = [f.result() for f in futures]
        out = {}
        for name, df, metrics in results:
            out[name] = df
            self.metrics.update(metrics)
        return out

    def written_dimensions(self) -> dict[str, DataFrame]:
        return {name: self.wh.spark.read.parquet(self.wh.path(f"{name}_dim", f"batch={self.batch}"))
                for name in ("date", "store", "item", "vendor")}

    def write_measured(self) -> DataFrame:
        dims = self.written_dimensions()
        obs = Observation()
        sizes = {n: self.metrics.get(f"{n}_rows") for n in ("date", "store", "item", "vendor")}
        measured = FX.without_loaded_text(
            FX.measured_lines(self.clean(), dims, dims["date"], known_rows=sizes, store_rule=self.store_rule)).observe(
            obs, F.count(F.when(F.col("date").isNull(), 1)).alias("undated"),
            F.count(F.when(F.col("date").isNotNull() & (F.size("reasons") > 0), 1)).alias("rejected"),
            F.count(F.when(F.col("date").isNotNull() & (F.size("reasons") == 0), 1)).alias("loaded"))
        out = self.wh.write(measured, "load_work", f"batch={self.batch}", "measured")
        self.metrics.update(obs.get)
        if self.strict and self.metrics["rejected"] > 0:
            raise RejectedLinesError(
                f"{self.metrics['rejected']} lines of batch {self.batch} cannot load (fan-out or overflow); "
                f"see {self.wh.path('load_work', f'batch={self.batch}', 'measured')}")
        return out

    def measured(self) -> DataFrame:
        return self.wh.spark.read.parquet(self.wh.path("load_work", f"batch={self.batch}", "measured"))

    def write_facts(self) -> DataFrame:
        facts = FX.to_facts(self.measured(), ts_literal(self.run_time))
        return self.wh.write(facts, *self._folder("sales_fact"))

    def write_quarantine(self) -> DataFrame:
        """Set lines aside as cleaned, so that they can be judged again."""
        rejects = self.measured().filter(F.size("reasons") > 0).select(*self.clean().columns, "reasons")
        return self.wh.write(rejects, *self._folder("quarantine"))

    def outcomes(self) -> DataFrame:
        """line_id and the one outcome of every pending line, checked in order."""
        reasons = self.measured().select("line_id", "reasons", "date")
        joined = self.annotated().select("line_id", "superseded", "incomplete").join(reasons, "line_id", "left")
        outcome = (F.when(F.col("superseded"), "superseded").when(F.col("incomplete"), "incomplete")
                   .when(F.col("date").isNull(), "undated").when(F.size("reasons") > 0, "rejected")
                   .otherwise("loaded"))
        return joined.select("line_id", outcome.alias("outcome"))

    def counters(self) -> DataFrame:
        """counter, value for this run, from metrics observed while writing.

        A resumed run that skipped a step recomputes that step's counts.
        """
        if not {"pending", "superseded", "incomplete"} <= self.metrics.keys():
            self.write_annotated()
        if "date_inserted" not in self.metrics or "store_inserted" not in self.metrics:
            self.write_dimensions()
        if "loaded" not in self.metrics:
            self.write_measured()
        rows = [(k, int(self.metrics.get(k, 0))) for k in COUNTERS]
        return self.wh.spark.createDataFrame(rows, "counter string, value bigint")

    def commit(self) -> None:
        record = self.counters().withColumns({
            "run_time": ts_literal(self.run_time), "mark": ts_literal(self.mark)})
        self.wh.write(record, *self._folder("load_runs"))

    # ------------------------------------------------------------ whole run
    def execute(self) -> DataFrame:
        """All steps in order; the run record is written last."""
        self.write_intent()
        self.write_annotated()
        self.write_dimensions()
        self.write_measured()
        with ThreadPoolExecutor(max_workers=2) as pool:
            for f in [pool.submit(self.write_facts), pool.submit(self.write_quarantine)]:
                f.result()
        self.commit()
        return self.wh.batch_facts(self.batch)


def empty_facts(wh: Warehouse) -> DataFrame:
    return wh.facts().limit(0).select(*FACT_COLUMNS)


def incremental_load(wh: Warehouse, run_time: dt.datetime | None = None,
                     until: dt.datetime | None = None, strict: bool = False) -> DataFrame:
    """Load pending staged lines; returns the batch's facts (empty, writing nothing, if none).

    Lines that cannot become facts are quarantined with their reasons, or,
    with ``strict``, the load stops before writing facts.
    """
    run = LoadRun.plan(wh, run_time, until, strict)
    if run is None:
        return empty_facts(wh)
    return run.execute()


def has_unloaded_files(wh: Warehouse) -> bool:
    """Whether a load stopped, or files were staged and no load has taken them."""
    if wh.pending_intent() is not None:
        return True
    return not pending_lines(wh.ingested(), wh.latest_load_time() or EPOCH_MARK).isEmpty()


def resume_load(wh: Warehouse) -> DataFrame:
    """Finish a load that stopped between writes (or run a new one if none stopped).

    The stopped run's batch id, mark and run time are reused and every step
    is redone, replacing partial writes; the run record is committed last.
    After a completed run this changes nothing.
    """
    return incremental_load(wh)


def initial_load(wh: Warehouse, run_time: dt.datetime | None = None) -> DataFrame:
    """First load into an empty warehouse: create the tables, then load every staged line."""
    wh.create_tables([t for t in WAREHOUSE_TABLES if t not in ("staged_lines", "file_ledger")])
    return incremental_load(wh, run_time)


def load_as_dimensions_stand(wh: Warehouse, strict: bool = False) -> LoadRun | None:
    """Load every staged line without updating a dimension; the run, or None when nothing is staged."""
    latest = wh.staged().agg(F.max("processed_timestamp")).first()[0]
    if latest is None:
        return None
    run = LoadRun(wh, wh.next_batch_id(), latest, EPOCH_MARK, strict=strict, update_dimensions=False, store_rule="whole")
    run.execute()
    return run


class QuarantineRun(LoadRun):
    """A load of the lines that earlier loads set aside, against repaired dimensions.

    Its quarantine holds every line judged again with the reasons that still
    hold; a line without any has been loaded.
    """

    def clean(self) -> DataFrame:
        return self.wh.quarantined().drop("reasons")

    def write_dimensions(self) -> dict[str, DataFrame]:
        """Dimensions with one active version for each key, and the sale dates of these lines."""
        dates = self.wh.dimension("date")
        found = {"date": dates.unionByName(D.new_dates(self.clean(), dates))}
        found |= {name: D.repair_duplicate_versions(self.wh.dimension(name), spec) for name, spec in D.SPECS.items()}
        return {name: self.wh.write(dim, *self._folder(f"{name}_dim")) for name, dim in found.items()}

    def write_quarantine(self) -> DataFrame:
        return self.wh.write(self.measured().select(*self.clean().columns, "reasons"), *self._folder("quarantine"))

    def counters(self) -> DataFrame:
        rows = [(c, self.metrics.get(c, 0)) for c in COUNTERS]
        return self.wh.spark.createDataFrame(rows, "counter string, value bigint")


def reload_quarantined(wh: Warehouse) -> DataFrame:
    """Repair the dimensions, load the lines set aside that can load now, and return their facts.

    A load that stopped is finished first.  Facts are stamped with the latest
    load time, so that lines staged since then stay pending.  When no line can
    load and no dimension needs repair, nothing changes.
    """
    if wh.pending_intent() is not None:
        resume_load(wh)
    if wh.quarantined() is None:
        return empty_facts(wh)
    time = wh.latest_load_time()
    run = QuarantineRun(wh, wh.next_batch_id(), time, time)
    repaired = run.write_dimensions()
    run.write_measured()
    if not run.metrics["loaded"] and all(dim.count() == wh.dimension(name).count() for name, dim in repaired.items()):
        return empty_facts(wh)
    run.write_facts()
    run.write_quarantine()
    run.commit()
    return wh.batch_facts(run.batch)


def undo_last_load(wh: Warehouse) -> DataFrame:
    """Take back the latest load, so that its lines are pending again; the facts that are left."""
    wh.undo_latest_load()
    return wh.facts()


def staging_days(staged: DataFrame) -> list[tuple[dt.date, dt.datetime]]:
    """(day, latest stamp of that day) for each staging day, in order (one row per day)."""
    per_day = staged.groupBy(F.to_date("processed_timestamp").alias("day")).agg(
        F.max("processed_timestamp").alias("latest"))
    return [(r["day"], r["latest"]) for r in per_day.orderBy("day").collect()]


def replay_runs(wh: Warehouse) -> DataFrame:
    """Replay staging day by day: each day is one load with run time = that day's latest stamp.

    An empty warehouse takes all days together, with the same outcome.
    """
    days = staging_days(wh.staged())
    if days and wh.never_loaded():
        load_days(wh, days)
    else:
        replay_one_by_one(wh, days)
    return wh.facts()


def replay_one_by_one(wh: Warehouse, days: list[tuple[dt.date, dt.datetime]]) -> None:
    """Load the lines still pending of each of ``days``, one day after the other."""
    for _, latest in days:
        incremental_load(wh, run_time=latest, until=latest)


def load_history(wh: Warehouse) -> DataFrame:
    """One row per committed load: its run time, the mark it started from and its counters.

    The mark is the newest load time of any fact that earlier loads left; loads without facts leave it as it was.
    """
    runs = wh.run_records().groupBy("batch", "run_time", "mark").agg(
        *[F.max(F.when(F.col("counter") == c, F.col("value"))).alias(c) for c in COUNTERS])
    # One row per load, so ordering them all in one place is cheap.
    order = Window.orderBy("batch")
    earlier = F.max(F.when(F.col("loaded") > 0, F.col("run_time"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return runs.select("run_time", F.coalesce(earlier, F.first("mark").over(order)).alias("mark"), *COUNTERS)
