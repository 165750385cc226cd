"""Days replayed together leave what single loads leave."""

from __future__ import annotations

import datetime as dt

import pytest

from decanter.plans import loads as L
from decanter.plans.warehouse import EPOCH_MARK, Warehouse
from decanter.schemas import RAW_COLUMNS, STAGED_LINES

# A made-up sales line.
LINE = dict(zip(RAW_COLUMNS, [
    "INV-1", "2024-01-15", "10", "Shop", "1 MAIN", "Ames", "50010", None, "85", "STORY", "1", "RUM",
    "60", "Vendor", "100", "Rum 750", "12", "750", "10.00", "15.00", "2", "30.00", "1.50", "0.40"]))
DAYS = [dt.datetime(2024, 2, day, 9) for day in (1, 2, 3, 4)]


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    """Four made-up staging days: a store moves on the second, and the third brings no line that can load."""
    lines = [
        (0, {}), (0, {"invoice_line_no": "INV-2", "itemno": "101", "state_bottle_cost": "100000000.00"}),
        (1, {"address": "2 MAIN"}), (1, {"invoice_line_no": "INV-3", "store": "11"}), (1, {"invoice_line_no": "INV-3", "store": "11", "pack": "6"}),
        (2, {"date": "unknown"}),
        (3, {"store": "10.5", "state_bottle_retail": "16.00"}), (3, {"county_number": None, "itemno": None}),
    ]
    rows = [(i, *{**LINE, **change}.values(), f"{day}.csv", DAYS[day]) for i, (day, change) in enumerate(lines)]
    folder = tmp_path_factory.mktemp("seed")
    spark.createDataFrame(rows, STAGED_LINES).write.parquet(str(folder / "staged_lines.parquet"))
    return str(folder)


def replayed(spark, seed, root, replay=L.replay_runs):
    wh = Warehouse(spark, str(root), seed=seed, seed_tables={"staged_lines"})
    replay(wh)
    return wh


def state(wh):
    records = wh.run_records().select("batch", "counter", "value", "run_time", "mark")
    frames = [wh.facts(), *(wh.dimension(d) for d in ("date", "store", "item", "vendor")), records,
              wh.quarantined().select("line_id", "address", "sale_dollars", "reasons")]
    return [sorted(f.collect(), key=str) for f in frames]


def test_days_together_equal_days_one_by_one(spark, seed, tmp_path, monkeypatch):
    single = replayed(spark, seed, tmp_path / "single", lambda wh: L.replay_one_by_one(wh, L.staging_days(wh.staged())))
    monkeypatch.setattr(L, "incremental_load", None)  # days of an empty warehouse need no load of their own
    together = replayed(spark, seed, tmp_path / "together")
    assert state(together) == state(single)
    for batch in single.committed_loads():
        for name in ("store", "item", "vendor", "date"):
            a, b = (spark.read.parquet(wh.path(f"{name}_dim", f"batch={batch}")) for wh in (together, single))
            assert sorted(a.select(*b.columns).collect(), key=str) == sorted(b.collect(), key=str)
    monkeypatch.undo()
    assert L.replay_runs(together).count() == together.facts().count() == 4


def test_history_of_days_together(spark, seed, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "incremental_load", None)
    history = sorted(L.load_history(replayed(spark, seed, tmp_path)).collect())
    assert [(r.run_time, r.mark, r.pending, r.undated, r.rejected, r.loaded) for r in history] == [
        (DAYS[0], EPOCH_MARK, 2, 0, 1, 1), (DAYS[1], DAYS[0], 3, 0, 0, 2), (DAYS[2], DAYS[1], 1, 1, 0, 0), (DAYS[3], DAYS[1], 2, 0, 0, 1)]
    assert [(r.store_inserted, r.store_changed) for r in history] == [(1, 0), (1, 1), (0, 1), (0, 0)]


def test_days_together_are_taken_back_one_by_one(spark, seed, tmp_path, monkeypatch):
    with monkeypatch.context() as m:
        m.setattr(L, "incremental_load", None)
        wh = replayed(spark, seed, tmp_path)
    facts = sorted(wh.facts().collect())
    left = L.undo_last_load(wh).collect()
    assert sorted(left) == [f for f in facts if f.processed_timestamp != DAYS[3]] and wh.latest_load_time() == DAYS[2]
    again = L.incremental_load(wh, DAYS[3], DAYS[3]).drop("item_key").collect()
    assert again == [f for f in wh.spark.createDataFrame(facts, wh.facts().schema).where(f"processed_timestamp = '{DAYS[3]}'").drop("item_key").collect()]
    L.undo_last_load(wh)
    assert sorted(L.undo_last_load(wh).collect()) == [f for f in facts if f.processed_timestamp < DAYS[2]]
