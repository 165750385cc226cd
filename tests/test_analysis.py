"""Store segments and price effects against plain versions; the rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from decanter.operators.prices import price_change_effect
from decanter.operators.segments import FEATURES, segment_stores


def check_settled(found, k):
    """No store is nearer to another segment's mean, and equal stores share a segment."""
    columns = list(zip(*[[float(r[f]) for f in FEATURES] for r in found]))
    spread = [statistics.pstdev(c) or 1.0 for c in columns]
    places = [tuple((v - statistics.fmean(c)) / s for v, c, s in zip(p, columns, spread)) for p in zip(*columns)]
    segments = {}
    for place, row in zip(places, found):
        segments.setdefault(row.segment, []).append(place)
    assert segments.keys() == set(range(1, min(k, len(set(places))) + 1))
    means = {s: [statistics.fmean(c) for c in zip(*own)] for s, own in segments.items()}

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5

    for place, row in zip(places, found):
        assert distance(place, means[row.segment]) <= min(distance(place, m) for m in means.values()) * (1 + 1e-6) + 1e-9
    assert len({(p, r.segment) for p, r in zip(places, found)}) == len(set(places))


def test_segments_of_few_equal_and_no_stores(spark):
    schema = "store long, revenue decimal(10,2), total_bottles_sold long"
    rows = [(1, None, None), (2, None, None), (3, None, 4), (-1, None, 900)]
    found = segment_stores(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.store, r.revenue_per_line, r.bottles_per_line) for r in found) == [(1, 0, 0), (2, 0, 0), (3, 0, 4)]
    check_settled(found, 5)
    assert segment_stores(spark.createDataFrame([], schema)).collect() == []


def test_price_changes_with_overlapping_ranges(spark):
    rng, start = random.Random(8), dt.date(2023, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    versions = [(i, f"item{i % 3}", day(rng.randrange(400)), rng.choice([None, 0, 1, 2, 3])) for i in range(60)] + [(99, None, day(5), 1)]
    dates = [(n, day(n)) for n in range(0, 420, 2)]
    sales = [(rng.choice([*range(60), 99, -1]), rng.randrange(420), rng.choice([None, -1, 2, 5])) for _ in range(3000)]
    found = price_change_effect(
        spark.createDataFrame(sales, "item_key long, date_key long, total_bottles_sold long"),
        spark.createDataFrame([(*v[:3], v[3]) for v in versions], "item_key long, itemno string, start_date date, price int").selectExpr(
            "item_key", "itemno", "start_date", "cast(price as decimal(10,2)) state_bottle_retail"),
        spark.createDataFrame([*dates, *dates[:9], (None, None)], "date_key long, date date")).collect()

    sold = [(day(n), dict((v[0], v[1]) for v in versions).get(item), bottles or 0) for item, n, bottles in sales if n % 2 == 0]
    plain = []
    for name in {v[1] for v in versions if v[1]}:
        history = sorted((v for v in versions if v[1] == name), key=lambda v: (v[2], v[0]))
        for (_, _, _, old), (key, _, on, new) in zip(history, history[1:]):
            if None in (old, new) or old == new or on + dt.timedelta(days=89) > max(s[0] for s in sold):
                continue
            before, after = (sum(b for d, i, b in sold if i == name and low <= (d - on).days < low + 90) for low in (-90, 0))
            plain.append((key, name, on, old, new, before, after, pytest.approx((after - before) / before / ((new - old) / old)) if before and old else None))
    assert len(plain) > 20 and sorted(map(tuple, found), key=lambda r: r[0]) == sorted(plain, key=lambda r: r[0])
