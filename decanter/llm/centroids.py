"""Clusters of vectors around centroids, in exact integers.

Each round builds a vantage-point tree over the centroids and ships it to all
tasks, as it is no larger than the centroids.  Every vector walks the tree best
first and leaves out branches that are surely farther than the nearest centroid
found.  Only sums per cluster leave a task, so crowded clusters and groups of
equal vectors cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import checkpoint_root, ship_package

LEAF_SIZE = 4
BLOCK_ROWS = 4_096
# Bounds are loosened by more than doubles can round, so that equally near centroids are never left out.
SLACK = 1e-12


class Node(NamedTuple):
    """Centroids to compare with; below a vantage point, its branches and their range of distances from it."""

    members: np.ndarray
    branches: list[tuple[int, float, float]]


def build_tree(centroids: np.ndarray) -> list[Node]:
    """Vantage-point tree as a list of nodes, the root first."""
    nodes: list[Node | None] = []

    def add(members: np.ndarray) -> int:
        place = len(nodes)
        nodes.append(None)
        if len(members) <= LEAF_SIZE:
            nodes[place] = Node(members, [])
            return place
        vantage, rest = members[:1], members[1:]
        apart = np.sqrt(((centroids[rest] - centroids[vantage]) ** 2).sum(1))
        order = np.argsort(apart, kind="stable")
        halves = np.array_split(order, 2)
        nodes[place] = Node(vantage, [(add(np.sort(rest[h])), apart[h[0]], apart[h[-1]]) for h in halves])
        return place

    add(np.arange(len(centroids)))
    return nodes


def nearest_centroids(points: np.ndarray, centroids: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid and the squared distance; ties go to the smaller number."""
    nearest = np.full(len(points), len(centroids))
    distance = np.full(len(points), np.iinfo(np.int64).max)
    bounds = np.full((len(points), len(nodes)), np.inf)  # of the nodes that each point has still to visit
    bounds[:, 0] = 0
    rows = np.arange(len(points))
    while len(rows):
        visit = bounds[rows].argmin(1)
        bound = bounds[rows, visit]
        near = bound <= np.sqrt(distance[rows])
        rows, visit, bound = rows[near], visit[near], bound[near]
        bounds[rows, visit] = np.inf
        for place in np.unique(visit):
            here = visit == place
            own, node = rows[here], nodes[place]
            found = ((points[own, None] - centroids[node.members]) ** 2).sum(2)
            best = found.argmin(1)
            number, least = node.members[best], found[np.arange(len(own)), best]
            better = (least < distance[own]) | (least == distance[own]) & (number < nearest[own])
            nearest[own[better]], distance[own[better]] = number[better], least[better]
            away = np.sqrt(found[:, 0])
            for branch, low, high in node.branches:
                gap = np.maximum(away - high, low - away) - SLACK * (away + high)
                bounds[own, branch] = np.maximum(bound[here], gap)
    return nearest, distance


def _whole_numbers(vectors: pa.Array, length: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, a row for each vector."""
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(-1, length)
    if np.abs(scaled).max(initial=0) >= (2 ** 61 / length) ** 0.5:
        raise ValueError("vectors are too long for squared distances in 64 bits")
    return scaled.astype(np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64,
                    scale: int = 256, seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` of every vector.

    ``vectors`` has ``vec_id, embedding``; other columns are ignored.  Vectors
    that are null, have another length, or hold a null or non-finite component
    take no part.  Components count as ``floor(scale * x)``.  The first
    centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``, so
    reruns agree; fewer vectors give fewer clusters, none an empty result.  In
    each round vectors join the nearest centroid (ties: the smaller number),
    which then moves to the floor of their mean; one without vectors stays.
    Distances are squared, and inertias are their sums.  Repeated rows count
    once each.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where((F.size("embedding") == length) & sound)
    first = usable.orderBy(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256), "vec_id", "embedding")
    chosen = [r.embedding for r in first.select("embedding").limit(clusters).collect()]
    centroids = _whole_numbers(pa.array(chosen, pa.list_(pa.float64())), length, scale)

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
        nodes = build_tree(centroids)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                points = _whole_numbers(block.column("embedding"), length, scale)
                yield block, points, *nearest_centroids(points, centroids, nodes)

    def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, points, nearest, _ in assigned(batches, centroids):
            for c in np.unique(nearest):
                own = points[nearest == c]
                counts[c] += len(own)
                totals[c] += own.sum(0)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), pa.array(list(totals[held]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "total"])

    def labels(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for block, _, nearest, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([block.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    for _ in range(rounds if chosen else 0):
        parts = usable.select("embedding").mapInArrow(lambda b, c=centroids: sums(b, c), "cluster long, n long, total array<long>")
        exact = [F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")) for i in range(length)]
        moved = centroids.copy()
        for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("total")).collect():
            moved[row.cluster] = [int(t) // row.n for t in row.total]
        if np.array_equal(moved, centroids):  # further rounds would change nothing
            break
        centroids = moved

    kind = vectors.schema["vec_id"].dataType.simpleString()
    checkpoint_root(spark)
    found = usable.mapInArrow(lambda b: labels(b, centroids), f"vec_id {kind}, cluster int, distance long").checkpoint()
    inertias = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, inertia, sum(inertias.values()), centroids[c].tolist()) for c, inertia in inertias.items()]
    summed = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(summed), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
