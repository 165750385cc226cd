"""A warehouse kept as Parquet folders, with runs committed by a record written last.

Layout under ``root``::

    staged_lines/ingest=<id>/    staged raw lines, one folder per ingest run
    file_ledger/ingest=<id>/     ledger rows, written after the staged lines
    <dim>/batch=<id>/            full snapshot of a dimension after load <id>
    sales_fact/batch=<id>/       facts appended by load <id>
    quarantine/batch=<id>/       rejected lines of load <id>, with reasons
    load_intents/batch=<id>/     batch id, run time and mark, written first
    load_runs/batch=<id>/        run record with counters, written last
    undone_loads/undo=<id>/      loads taken back, which no reader sees again
    replaced_<table>/run=<id>/   a whole table rewritten by a correction
    replacements/run=<id>/       the tables a correction replaced, written last

Every write replaces only its own run's folder, so a retry of a run that
stopped between writes rewrites the same folders and then commits.  Readers
see only committed runs: a load is committed once its run record exists, an
ingest once its ledger rows exist, a correction once its record exists.  A read-only ``seed`` folder of tables may
hold the state before the first run; it is read, never written.

Parquet has no MERGE or in-place delete, which is why dimensions are kept as
per-run snapshots.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.schemas import DATE_DIM, FILE_LEDGER, ITEM_DIM, SALES_FACT, STAGED_LINES, STORE_DIM, TABLES, VENDOR_DIM
from decanter.sources.files import MissingColumnsError
from decanter.sources.tables import read_raw_table, read_table, table_path

DIMENSIONS = {"date": DATE_DIM, "store": STORE_DIM, "item": ITEM_DIM, "vendor": VENDOR_DIM}

WAREHOUSE_TABLES = ["staged_lines", "file_ledger", *(f"{name}_dim" for name in DIMENSIONS), "sales_fact"]

EPOCH_MARK = dt.datetime(1900, 1, 1)


class LoadRewrittenError(RuntimeError):
    """Raised when a load cannot be taken back because a correction has rewritten its rows."""


class Warehouse:
    """Handle on a warehouse folder (and an optional read-only seed folder)."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None,
                 seed_tables: set[str] | None = None):
        self.spark = spark
        self.root = root
        self.seed = seed
        self.seed_tables = seed_tables
        self._loads: list[int] | None = None
        self._undone: set[int] | None = None
        self._intents: list[dict] | None = None
        self._seed_mark: tuple | None = None
        self._ingests: list[str] | None = None
        self._replacements: dict[str, tuple[int, set[str]]] | None = None

    # ------------------------------------------------------------ paths
    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _seed(self, name: str) -> DataFrame | None:
        if self.seed is None or (self.seed_tables is not None and name not in self.seed_tables):
            return None
        try:
            if name in ("staged_lines", "sales_fact"):
                missing = set(TABLES[name].names) - set(read_raw_table(self.spark, self.seed, name).columns)
                if missing:
                    raise MissingColumnsError(f"{name} has no column {', '.join(sorted(missing))}")
            return read_table(self.spark, self.seed, name)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def _empty(self, schema) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------ run bookkeeping
    def undone_loads(self) -> set[int]:
        """Batch ids of loads taken back."""
        if self._undone is None:
            undone = self._read(self.path("undone_loads"))
            self._undone = set() if undone is None else {r.batch for r in undone.collect()}  # a row for each load
        return self._undone

    def committed_loads(self) -> list[int]:
        """Batch ids with a run record, but for undone ones (looked up once, refreshed after each commit)."""
        if self._loads is None:
            runs = self._read(self.path("load_runs"))
            self._loads = [] if runs is None else sorted(
                {r[0] for r in runs.select("batch").distinct().collect()} - self.undone_loads())
        return self._loads

    def intents(self) -> list[dict]:
        """All load intents (batch, run_time, mark, until); read once, refreshed after each write."""
        if self._intents is None:
            intents = self._read(self.path("load_intents"))
            self._intents = [] if intents is None else [r.asDict() for r in intents.collect()]
        return self._intents

    def pending_intent(self) -> dict | None:
        """The latest load intent that has no run record (a load that stopped), if any."""
        done = {*self.committed_loads(), *self.undone_loads()}
        rows = [r for r in self.intents() if r["batch"] not in done]
        return max(rows, key=lambda r: r["batch"]) if rows else None

    def next_batch_id(self) -> int:
        return max((*(r["batch"] for r in self.intents()), *self.committed_loads(), *self.undone_loads()), default=0) + 1

    def committed_ingests(self) -> list[str]:
        """Ingest ids with ledger rows (looked up once, refreshed after each ledger write)."""
        if self._ingests is None:
            ledger = self._read(self.path("file_ledger"))
            self._ingests = [] if ledger is None else sorted(
                {r[0] for r in ledger.select("ingest").distinct().collect()})
        return self._ingests

    def replacements(self) -> dict[str, tuple[int, set[str]]]:
        """Table -> the latest correction that replaced it and the loads or ingests it holds."""
        if self._replacements is None:
            records = self._read(self.path("replacements"))
            rows = [] if records is None else records.orderBy("run").collect()  # a row for each replaced table
            self._replacements = {r["table"]: (r["run"], set(r["holds"])) for r in rows}
        return self._replacements

    def _base(self, table: str) -> tuple[DataFrame | None, set[str]]:
        """What runs add to: the latest replacement with the runs it holds, else the seed."""
        if table not in self.replacements():
            return self._seed(table), set()
        run, holds = self.replacements()[table]
        return self.spark.read.parquet(self.path(f"replaced_{table}", f"run={run}")), holds

    # ------------------------------------------------------------ current state
    def dimension(self, name: str) -> DataFrame:
        """The latest committed snapshot or replacement of a dimension (else the seed, else empty)."""
        schema = DIMENSIONS[name]
        base, holds = self._base(f"{name}_dim")
        for batch in reversed([b for b in self.committed_loads() if str(b) not in holds]):
            snap = self._read(self.path(f"{name}_dim", f"batch={batch}"))
            if snap is not None:
                return snap.select(*schema.names)
        return base if base is not None else self._empty(schema)

    def latest_load_time(self) -> dt.datetime | None:
        """The newest fact load time: from the run records of committed loads
        (each load stamps its facts with its run time) and the seed facts."""
        stamps = []
        if self.seed is not None and self._seed_mark is None:
            seeded = self._seed("sales_fact")
            self._seed_mark = (seeded.agg(F.max("processed_timestamp")).collect()[0][0],) if seeded else (None,)
        if self._seed_mark and self._seed_mark[0] is not None:
            stamps.append(self._seed_mark[0])
        loads = self.committed_loads()
        if loads:
            runs = self._read(self.path("load_runs"))
            latest = runs.filter(F.col("batch").isin(loads)).agg(F.max("run_time")).collect()[0][0]
            if latest is not None:
                stamps.append(latest)
        return max(stamps) if stamps else None

    def never_loaded(self) -> bool:
        """Whether no load has begun and the facts and dimensions are empty."""
        return (not self.intents() and self.latest_load_time() is None and self.facts().isEmpty()
                and all(self.dimension(name).isEmpty() for name in DIMENSIONS))

    def facts(self) -> DataFrame:
        """Seed or replaced facts plus the facts of every load committed since."""
        base, holds = self._base("sales_fact")
        parts = [] if base is None else [base]
        loads = [b for b in self.committed_loads() if str(b) not in holds]
        appended = self._read(self.path("sales_fact"))
        if appended is not None and loads:
            parts.append(appended.filter(F.col("batch").isin(loads)).select(*SALES_FACT.names))
        return _union(parts) if parts else self._empty(SALES_FACT)

    def appended_facts(self) -> DataFrame:
        """Facts of committed loads only (without seed facts)."""
        loads = self.committed_loads()
        appended = self._read(self.path("sales_fact"))
        if appended is None or not loads:
            return self._empty(SALES_FACT)
        return appended.filter(F.col("batch").isin(loads)).select(*SALES_FACT.names)

    def ingested(self) -> DataFrame:
        """Staged lines of committed ingests only (without seed lines)."""
        ingests = self.committed_ingests()
        appended = self._read(self.path("staged_lines"))
        if appended is None or not ingests:
            return self._empty(STAGED_LINES)
        return appended.filter(F.col("ingest").isin(ingests)).select(*STAGED_LINES.names)

    def batch_facts(self, batch: int) -> DataFrame:
        df = self._read(self.path("sales_fact", f"batch={batch}"))
        return df.select(*SALES_FACT.names) if df is not None else self._empty(SALES_FACT)

    def staged(self) -> DataFrame:
        """Seed or replaced staged lines plus the lines of every ingest committed since."""
        base, holds = self._base("staged_lines")
        parts = [] if base is None else [base]
        ingests = [i for i in self.committed_ingests() if str(i) not in holds]
        appended = self._read(self.path("staged_lines"))
        if appended is not None and ingests:
            parts.append(appended.filter(F.col("ingest").isin(ingests)).select(*STAGED_LINES.names))
        return _union(parts) if parts else self._empty(STAGED_LINES)

    def ledger(self) -> DataFrame:
        base, holds = self._base("file_ledger")
        parts = [] if base is None else [base]
        appended = self._read(self.path("file_ledger"))
        if appended is not None:
            parts.append(appended.filter(~F.col("ingest").isin(list(holds))).select(*FILE_LEDGER.names))
        return _union(parts) if parts else self._empty(FILE_LEDGER)

    def quarantine(self, batch: int) -> DataFrame | None:
        return self._read(self.path("quarantine", f"batch={batch}"))

    def quarantined(self) -> DataFrame | None:
        """Lines that committed loads set aside and no later one took, each with its latest reasons; None if there never were any."""
        loads, found = self.committed_loads(), self._read(self.path("quarantine"))
        if found is None or not loads:
            return None
        found = found.where(F.col("batch").isin(loads))
        latest = found.groupBy("line_id").agg(F.max("batch").alias("batch"))
        return found.join(latest, ["line_id", "batch"]).where(F.size("reasons") > 0).drop("batch")

    def run_record(self, batch: int) -> DataFrame | None:
        return self._read(self.path("load_runs", f"batch={batch}"))

    def run_records(self) -> DataFrame:
        """The records of all committed loads; a counter is one row."""
        found = self._read(self.path("load_runs"))
        return found.where(F.col("batch").isin(self.committed_loads())) if found is not None else self._empty(
            "counter string, value bigint, run_time timestamp_ntz, mark timestamp_ntz, batch int")

    # ------------------------------------------------------------ writes
    def write(self, df: DataFrame, *parts: str) -> DataFrame:
        """Replace one run folder with ``df`` and return it read back (lineage cut)."""
        target = self.path(*parts)
        df.write.mode("overwrite").parquet(target)
        self._forget(parts[0])
        return self.spark.read.parquet(target)

    def write_batches(self, df: DataFrame, table: str) -> None:
        """Replace the run folders of ``table`` that the column ``batch`` of ``df`` names, all in one job."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path(table))
        self._forget(table)

    def _forget(self, table: str) -> None:
        """Look up again what a write to ``table`` may have changed."""
        if table in ("load_runs", "undone_loads"):
            self._loads = self._undone = None
        if table == "load_intents":
            self._intents = None
        if table == "file_ledger":
            self._ingests = None

    def undo_latest_load(self) -> int | None:
        """Take back the latest committed load and return its batch id; None, changing nothing, if there is none.

        One record hides all that the load wrote.  A later load that stopped is
        given up with it, as it would go on from the load taken back.  Loads
        that a correction has since worked into a whole new table cannot be
        taken back.
        """
        loads = self.committed_loads()
        if not loads:
            return None
        batch = loads[-1]
        rewritten = sorted(t for t, (_, holds) in self.replacements().items()
                           if t not in ("staged_lines", "file_ledger") and str(batch) in holds)
        if rewritten:
            raise LoadRewrittenError(f"load {batch} is part of corrected tables: {', '.join(rewritten)}")
        gone = [(batch,), *((r["batch"],) for r in self.intents() if r["batch"] > batch and r["batch"] not in self.undone_loads())]
        self.write(self.spark.createDataFrame(gone, "batch int").coalesce(1), "undone_loads", f"undo={batch}")
        return batch

    def next_replacement(self) -> int:
        """Number of the next correction; the same until one is committed."""
        return max((run for run, _ in self.replacements().values()), default=0) + 1

    def write_replacement(self, name: str, df: DataFrame) -> str:
        """Write the new rows of a whole table, which readers see once they are committed; returns their folder."""
        parts = f"replaced_{name}", f"run={self.next_replacement()}"
        self.write(df, *parts)
        return self.path(*parts)

    def commit_replacements(self, names: list[str]) -> None:
        """Let readers see the written replacements of ``names``, all at once; runs committed later add to them."""
        staging = ("staged_lines", "file_ledger")
        rows = [(n, [str(r) for r in (self.committed_ingests() if n in staging else self.committed_loads())]) for n in names]
        self.write(self.spark.createDataFrame(rows, "table string, holds array<string>"),
                   "replacements", f"run={self.next_replacement()}")
        self._replacements = None

    def replace_tables(self, tables: dict[str, DataFrame]) -> None:
        """Replace whole tables together, given by name (``sales_fact``, ``store_dim``); readers see all replaced or none."""
        for name, df in tables.items():
            self.write_replacement(name, df)
        self.commit_replacements(list(tables))

    def fact_folders(self) -> list[str]:
        """Where the current facts lie: the seed or replacement, and every load committed since."""
        base, holds = self._base("sales_fact")
        if "sales_fact" in self.replacements():
            folders = [self.path("replaced_sales_fact", f"run={self.replacements()['sales_fact'][0]}")]
        else:
            folders = [] if base is None else [table_path(self.seed, "sales_fact")]
        return folders + [self.path("sales_fact", f"batch={b}") for b in self.committed_loads() if str(b) not in holds]

    def create_tables(self, names: list[str] | None = None) -> None:
        """Create empty warehouse tables, replacing existing ones, for later runs to add to."""
        self.replace_tables({name: self._empty(TABLES[name]) for name in names or WAREHOUSE_TABLES})


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
