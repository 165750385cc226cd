"""Loads taken back, and lines loaded after they were set aside."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from decanter.jobs.loads import seeded_warehouse
from decanter.operators import dimensions as D
from decanter.operators import facts as FX
from decanter.operators.cleaning import clean_lines
from decanter.plans import loads as L
from decanter.plans.warehouse import Warehouse

DIMS = ("date", "store", "item", "vendor")


def rows(df, *without):
    return sorted(df.drop(*without).collect(), key=str)


def state(wh):
    """Everything a new reader of the folder finds, but for the staging table."""
    wh = Warehouse(wh.spark, wh.root, wh.seed, wh.seed_tables)
    return [rows(wh.facts()), *(rows(wh.dimension(d)) for d in DIMS), rows(wh.run_records()), wh.latest_load_time(),
            [] if wh.quarantined() is None else rows(wh.quarantined())]


def test_loads_are_taken_back_one_by_one_and_load_again(spark, sf001):
    wh = seeded_warehouse(spark, sf001, "undo-test", {"staged_lines"})
    assert L.undo_last_load(wh).count() == 0 and wh.next_batch_id() == 1
    empty = state(wh)
    days = [latest for _, latest in L.staging_days(wh.staged())]
    L.incremental_load(wh, days[4], days[4])
    first = state(wh)
    loaded = rows(L.incremental_load(wh, days[9], days[9]), "store_key", "item_key", "vendor_key")
    assert loaded and state(wh) != first

    # A load that stopped goes with the one that it follows.
    stopped = L.LoadRun.plan(wh, days[12], days[12])
    stopped.write_intent()
    left = L.undo_last_load(Warehouse(spark, wh.root, wh.seed, wh.seed_tables))
    assert rows(left) == first[0] and state(wh) == first
    wh = Warehouse(spark, wh.root, wh.seed, wh.seed_tables)
    assert wh.pending_intent() is None
    assert rows(L.incremental_load(wh, days[9], days[9]), "store_key", "item_key", "vendor_key") == loaded
    L.undo_last_load(wh)
    assert state(wh) == first
    L.undo_last_load(wh)
    assert state(wh) == empty


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lines_set_aside_load_once_after_repair(spark, request, folder):
    wh = seeded_warehouse(spark, request.getfixturevalue(folder), "reload-test")
    run = L.load_as_dimensions_stand(wh)
    aside = wh.quarantined().select("line_id", "reasons").collect()
    facts, before = wh.facts().count(), state(wh)

    # The same lines by way of a load against repaired dimensions.
    clean = clean_lines(wh.staged())
    dims = {name: D.repair_duplicate_versions(wh.dimension(name), spec) for name, spec in D.SPECS.items()}
    dates = wh.dimension("date").unionByName(D.new_dates(clean, wh.dimension("date")))
    again = clean.join(spark.createDataFrame(aside).select("line_id"), "line_id")
    want = FX.build_facts(again, dims, dates, F.lit(dt.datetime(2024, 1, 1)))

    added = L.reload_quarantined(wh)
    assert rows(added, "processed_timestamp") == rows(want, "processed_timestamp") and added.count() > 0
    assert added.select("processed_timestamp").distinct().count() == 1 and wh.facts().count() == facts + added.count()
    left = wh.quarantined().select("line_id", "reasons").collect()
    assert len(left) == len(aside) - added.count()
    assert {r for line in left for r in line.reasons} <= {"undated", "overflow"}

    after = state(wh)
    assert L.reload_quarantined(wh).count() == 0 and state(wh) == after
    L.undo_last_load(wh)
    assert state(wh) == before and run.batch in wh.committed_loads()
