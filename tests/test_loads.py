"""Warehouse loads: accounting, key integrity, idempotent retries and ingest rules."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from decanter.jobs import files, loads
from decanter.jobs.loads import seeded_warehouse
from decanter.plans import loads as L
from decanter.schemas import FACT_COLUMNS


def test_incremental_load_accounts_for_every_pending_line(spark, sf001):
    wh = seeded_warehouse(spark, sf001, "test-load")
    run = L.LoadRun.plan(wh)
    facts = run.execute()
    counters = {r["counter"]: r["value"] for r in wh.run_record(run.batch).collect()}
    outcome_sum = sum(counters[k] for k in ("superseded", "incomplete", "undated", "rejected", "loaded"))
    assert counters["pending"] == outcome_sum
    assert counters["loaded"] == facts.count()
    pending = loads.pending_staged_rows(spark, sf001).count()
    assert counters["pending"] == pending
    outcomes = run.outcomes()
    assert outcomes.count() == pending and outcomes.select("line_id").distinct().count() == pending
    # every non -1 key points at an active row of the snapshot written by this run
    dims = run.written_dimensions()
    for name, key in (("store", "store_key"), ("item", "item_key"), ("vendor", "vendor_key")):
        active = dims[name].filter("is_active").select(key)
        used = facts.filter(F.col(key) != -1).select(key).distinct()
        assert used.join(active, key, "left_anti").count() == 0
    assert facts.select("sales_key").distinct().count() == facts.count()
    assert facts.columns == FACT_COLUMNS


def test_second_run_without_new_lines_writes_nothing(spark, sf001):
    wh = seeded_warehouse(spark, sf001, "test-rerun")
    first = L.incremental_load(wh)
    assert first.count() > 0
    committed = wh.committed_loads()
    again = L.incremental_load(wh)
    assert again.count() == 0
    assert wh.committed_loads() == committed


def test_resume_after_partial_writes_equals_uninterrupted_run(spark, sf001):
    whole = L.incremental_load(seeded_warehouse(spark, sf001, "test-whole"))
    for steps in (2, 3, 5):
        wh = seeded_warehouse(spark, sf001, f"test-partial-{steps}")
        run = L.LoadRun.plan(wh)
        for step in [run.write_intent, run.write_annotated, run.write_dimensions, run.write_measured,
                     run.write_facts][:steps]:
            step()
        resumed = L.resume_load(wh)
        assert sorted(resumed.collect()) == sorted(whole.collect())
        assert wh.committed_loads() == [run.batch]
        # retrying after the completed run changes nothing
        assert L.resume_load(wh).count() == 0


def test_initial_load_has_one_active_version_per_key(spark, sf001):
    wh = seeded_warehouse(spark, sf001, "test-initial", {"staged_lines"})
    facts = L.initial_load(wh)
    for name, natural in (("store", "store_id"), ("item", "itemno"), ("vendor", "vendor_no")):
        dim = wh.dimension(name)
        assert dim.groupBy(natural).count().filter("count > 1").count() == 0
    assert facts.filter((F.col("item_key") == -1) | (F.col("vendor_key") == -1)).count() == 0


def test_export_reads_back_identical(spark, odd):
    from decanter.sources.export import EXPORT_COLUMNS
    from decanter.sources.tables import read_table
    back = files.export_staged_csv(spark, odd)
    src = read_table(spark, odd, "staged_lines").select(
        *[F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS])
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_cluster_facts_changes_no_row(spark, odd):
    from decanter.sources.tables import read_table
    out = files.cluster_facts_by_keys(spark, odd)
    src = read_table(spark, odd, "sales_fact")
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_schema_check_reports_missing_and_wrong_types(spark, tmp_path):
    from decanter.operators.quality import schema_problems
    from decanter.schemas import SALES_FACT, STAGED_LINES
    from pyspark.sql import types as T
    staged = T.StructType([f for f in STAGED_LINES.fields if f.name != "date"])
    fact = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "store" else f
                         for f in SALES_FACT.fields])
    rows = {tuple(r) for r in schema_problems(spark, staged, fact).collect()}
    assert rows == {("staged_lines", "date", "missing"), ("sales_fact", "store", "wrong type")}
    assert os.path.isdir(str(tmp_path))


def made_up_staging(spark, folder):
    """Two made-up staged lines; the second carries a price too large for decimal(10,2)."""
    import datetime as dt
    from decanter.schemas import RAW_COLUMNS, STAGED_LINES
    base = dict(zip(RAW_COLUMNS, [
        "INV-1", "2024-01-15", "10", "Shop", "1 MAIN", "Ames", "50010", None, "85", "STORY", "1", "RUM",
        "60", "Vendor", "100", "Rum 750", "12", "750", "10.00", "15.00", "2", "30.00", "1.50", "0.40"]))
    big = dict(base, invoice_line_no="INV-2", itemno="101", state_bottle_cost="100000000.00")
    stamp = dt.datetime(2024, 1, 31)
    rows = [(1, *base.values(), "a.csv", stamp), (2, *big.values(), "a.csv", stamp)]
    spark.createDataFrame(rows, STAGED_LINES).write.parquet(os.path.join(folder, "staged_lines.parquet"))
    return folder


def test_strict_mode_stops_before_facts(spark, tmp_path):
    from decanter.plans.warehouse import Warehouse
    seed = made_up_staging(spark, str(tmp_path / "seed"))
    lenient = Warehouse(spark, str(tmp_path / "lenient"), seed=seed, seed_tables={"staged_lines"})
    facts = L.incremental_load(lenient)
    assert [r["invoice_line_no"] for r in facts.collect()] == ["INV-1"]
    rejects = lenient.quarantine(lenient.committed_loads()[0]).collect()
    assert [(r["line_id"], list(r["reasons"])) for r in rejects] == [(2, ["overflow"])]
    strict = Warehouse(spark, str(tmp_path / "strict"), seed=seed, seed_tables={"staged_lines"})
    try:
        L.incremental_load(strict, strict=True)
        raised = False
    except L.RejectedLinesError:
        raised = True
    assert raised and strict.committed_loads() == []


def test_quarantine_summary_matches_run_counters(spark, sf001):
    summary = {(r["reason"], r["file_name"]): r["lines"] for r in loads.quarantine_summary(spark, sf001).collect()}
    counts = {r["counter"]: r["value"] for r in loads.load_counts(spark, sf001).collect()}
    undated = sum(n for (reason, _), n in summary.items() if reason == "undated")
    assert undated == counts["undated"]
    assert all(n > 0 for n in summary.values())
