"""Stores grouped by how they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.session import checkpoint_root

FEATURES = ["lines", "revenue_per_line", "bottles_per_line"]
# Means settled to within this many standard deviations move no store.
SETTLED = 1e-10


def store_features(facts: DataFrame) -> DataFrame:
    """store, lines, revenue_per_line and bottles_per_line of every store number but -1; means of nothing are 0."""
    def mean(c: str) -> Column:
        return F.coalesce(F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0)), F.lit(0.0))

    return facts.where("store <> -1").groupBy("store").agg(
        F.count("*").alias("lines"), mean("revenue").alias("revenue_per_line"), mean("total_bottles_sold").alias("bottles_per_line"))


def _distance(centre: list[float]) -> Column:
    return sum(((F.col("place")[i] - F.lit(x)) ** 2 for i, x in enumerate(centre)), F.lit(0.0))


def _nearest(centres: list[list[float]]) -> Column:
    """Distance to the nearest centre and its number; ties go to the smaller number."""
    found = [F.struct(_distance(c).alias("distance"), F.lit(i).alias("segment")) for i, c in enumerate(centres)]
    return F.least(*found) if len(found) > 1 else found[0]


def segment_stores(facts: DataFrame, k: int = 5) -> DataFrame:
    """Stores with their features and a ``segment`` from 1 to ``k``.

    Each feature is scaled to mean 0 and standard deviation 1.  The first
    centres are stores far from one another; stores then join the nearest
    centre and centres move to the mean of their stores until nothing moves.  A
    centre that loses all stores starts again at the store farthest from its
    own.  Equal stores share a segment, and fewer different stores than ``k``
    give fewer segments.
    """
    checkpoint_root(facts.sparkSession)
    stores = store_features(facts).checkpoint()  # a row for each store
    moments = stores.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in FEATURES for f in (F.avg, F.stddev_pop)]).first()
    scaled = []
    for c in FEATURES:
        spread = moments[f"stddev_pop_{c}"]
        scaled.append((F.col(c) - F.lit(moments[f"avg_{c}"])) / F.lit(spread) if spread else F.lit(0.0))
    placed = stores.withColumn("place", F.array(*scaled))

    centres: list[list[float]] = []
    while len(centres) < k:
        distance = _nearest(centres)["distance"] if centres else _distance([0.0] * len(FEATURES))
        far = placed.agg(F.max(F.struct(distance.alias("distance"), "place"))).first()[0]
        if far is None or centres and far.distance == 0:
            break
        centres.append(far.place)
    if not centres:
        return stores.withColumn("segment", F.lit(None).cast("int"))

    while True:
        joined = placed.withColumn("nearest", _nearest(centres))
        rows = joined.groupBy("nearest.segment").agg(
            F.array(*[F.avg(F.col("place")[i]) for i in range(len(FEATURES))]).alias("mean"),
            F.max(F.struct("nearest.distance", "place")).alias("far")).collect()  # a row for each segment
        means = {r.segment: r.mean for r in rows}
        alone = [i for i in range(len(centres)) if i not in means]
        if alone:
            means = dict(enumerate(centres)) | means | {alone[0]: max(r.far for r in rows).place}
        moved = max(abs(a - b) for i, c in enumerate(centres) for a, b in zip(c, means[i]))
        if moved <= SETTLED:
            return joined.select("store", *FEATURES, (F.col("nearest.segment") + 1).alias("segment"))
        centres = [means[i] for i in range(len(centres))]
