"""Dimension jobs on the test tables against a brute-force pandas version."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from decanter.jobs import files, warehouse
from decanter.jobs.staging import clean, staged
from decanter.operators import dimensions as D
from decanter.sources.tables import read_table
from tests.conftest import data_dir


def same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == b


def brute_force_scd2(dim: pd.DataFrame, incoming: pd.DataFrame, spec, as_of: dt.date) -> list[tuple]:
    """Next snapshot without surrogate keys of new rows: (natural, values..., start, end, active, is_new)."""
    out = []
    active = dim[dim["is_active"]]
    changed, opened = set(), []
    for _, inc in incoming.iterrows():
        key = inc[spec.natural]
        versions = active[active[spec.natural] == key]
        if versions.empty:
            opened.append(inc)
        elif any(any(not same(v[c], inc[c]) for c in spec.tracked) for _, v in versions.iterrows()):
            changed.add(key)
            opened.append(inc)
    for _, row in dim.iterrows():
        closing = row["is_active"] and row[spec.natural] in changed
        out.append((row[spec.surrogate], row[spec.natural], *[row[c] for c in spec.untracked + spec.tracked],
                    row["start_date"], as_of if closing else row["end_date"],
                    False if closing else bool(row["is_active"])))
    for inc in opened:
        out.append((None, inc[spec.natural], *[inc[c] for c in spec.untracked + spec.tracked], as_of, None, True))
    return out


def normalize(rows):
    def norm(v):
        if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
            return None
        if isinstance(v, pd.Timestamp):
            return v.date()
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["store", "item", "vendor"])
def test_dimension_update_matches_brute_force(spark, folder, name):
    root = os.path.join(data_dir(), folder)
    spec = D.SPECS[name]
    job = {"store": warehouse.store_dimension_update, "item": warehouse.item_dimension_update,
           "vendor": warehouse.vendor_dimension_update}[name]
    as_of = dt.date(2024, 8, 1)
    got = job(spark, root, as_of=as_of).toPandas()
    incoming = {"store": D.incoming_stores, "vendor": D.incoming_vendors,
                "item": lambda c: D.incoming_items(c).filter("not price_overflow")}[name](clean(spark, root))
    want = brute_force_scd2(read_table(spark, root, f"{name}_dim").toPandas(), incoming.toPandas(), spec, as_of)
    cols = [spec.surrogate, spec.natural, *spec.untracked, *spec.tracked, "start_date", "end_date", "is_active"]
    got_rows = [tuple(r) for r in got[cols].itertuples(index=False)]
    old_keys = set(read_table(spark, root, f"{name}_dim").toPandas()[spec.surrogate])
    new_keys = [r[0] for r in got_rows if r[0] not in old_keys]
    assert len(new_keys) == len(set(new_keys)) and -1 not in new_keys
    assert normalize([(None if r[0] not in old_keys else r[0], *r[1:]) for r in got_rows]) == normalize(want)


def test_missing_members_and_surrogate_keys(spark, sf001):
    as_of = dt.date(2024, 8, 1)
    added = warehouse.add_missing_members(spark, sf001, as_of=as_of).toPandas()
    dim = read_table(spark, sf001, "store_dim").toPandas()
    active_ids = set(dim[dim["is_active"]]["store_id"])
    from decanter.functions import whole_number
    from pyspark.sql import functions as F
    wanted = {r[0] for r in clean(spark, sf001).select(whole_number("store").alias("s"))
              .filter(F.col("s").isNotNull()).distinct().collect()}
    assert set(added["store_id"]) == wanted - active_ids
    assert (added[["address", "city", "zipcode", "county_number", "county"]] == "Unknown").all().all()
    assert not set(added["store_key"]) & set(dim["store_key"])
    keys = warehouse.assign_surrogate_keys(spark, sf001).toPandas()
    assert keys["new_key"].is_unique and (keys["new_key"] != -1).all() and keys["new_key"].notna().all()
    again = warehouse.assign_surrogate_keys(spark, sf001).toPandas()
    assert sorted(map(tuple, keys.values.tolist())) == sorted(map(tuple, again.values.tolist()))
    for _, versions in keys.groupby("store_id"):
        assert sorted(versions["version"]) == list(range(1, len(versions) + 1))
    assert staged(spark, sf001).count() > 0


def test_created_tables_have_declared_schemas(spark, sf001):
    from decanter.schemas import TABLES
    listed = files.create_warehouse_tables(spark, sf001).toPandas()
    for table, group in listed.groupby("table_name"):
        declared = [(f.name, f.dataType.simpleString()) for f in TABLES[table].fields]
        assert list(zip(group.sort_values("position")["column_name"], group.sort_values("position")["data_type"])) \
            == declared
