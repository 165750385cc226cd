"""Approximate nearest neighbours by a forest of hash-prefix trees.

Every tree is a sorted array of long hash strings, one bit per random
projection.  A query finds its longest common prefix in each tree, and all
trees then shorten the prefix together until enough vectors share it.  Those
vectors are compared exactly.  Vectors and queries meet in blocks of bounded
size, each with a forest of its own; small blocks are compared in full.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.session import checkpoint_root, ship_package

BLOCK_ROWS = 8_192
QUERY_ROWS = 4_096
# Blocks up to this size need no forest: it would return most of them, or too little.
FULL_ROWS = 512
TREES = 48
HASH_BITS = 24
# Prefixes shorten until the trees' matches together reach this multiple of the
# block.  Vectors without any cluster structure need this much for a recall of 0.9.
MATCHES = 1.0


def forest_candidates(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, matches: float = MATCHES, seed: int = 7):
    """For each query the indices of the vectors that share a prefix of the common length with it in some tree.

    ``own`` says how many of the vectors are the query itself.  Besides those,
    at least ``k`` are found, or all if there are fewer.
    """
    # So many matches in all trees together mean k different vectors in one of them.
    enough = np.maximum(matches * len(vectors), TREES * k) + TREES * own
    rng = np.random.default_rng(seed)
    place_values = np.int64(1) << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64)
    trees = []
    for _ in range(TREES):
        planes = rng.standard_normal((vectors.shape[1], HASH_BITS))
        sides = vectors @ planes
        middle = np.median(sides, axis=0)
        strings = (sides > middle) @ place_values
        order = np.argsort(strings, kind="stable")
        trees.append((order, strings[order], (queries @ planes > middle) @ place_values))

    low, high = (np.zeros((TREES, len(queries)), dtype=np.int64) for _ in range(2))
    waiting = np.ones(len(queries), dtype=bool)
    for cut in range(HASH_BITS + 1):  # bits left off the end of the strings
        for t, (_, strings, own) in enumerate(trees):
            short, wanted = strings >> cut, own[waiting] >> cut
            low[t, waiting] = np.searchsorted(short, wanted, "left")
            high[t, waiting] = np.searchsorted(short, wanted, "right")
        waiting &= (high - low).sum(0) < enough
        if not waiting.any():
            break
    for q in range(len(queries)):
        found = np.zeros(len(vectors), dtype=bool)
        for t, (order, _, _) in enumerate(trees):
            found[order[low[t, q]:high[t, q]]] = True
        yield np.flatnonzero(found)


def _search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    columns = ["query_id", "vec_id", "score"]
    if vectors.empty or queries.empty:
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
    points, asked = (np.stack(f["embedding"].to_numpy()).astype(np.float64) for f in (vectors, queries))
    ids, query_ids, found = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy(), []
    if len(points) <= FULL_ROWS:
        candidates = (np.arange(len(points)) for _ in asked)
    else:
        ordered = np.sort(ids)
        own = np.searchsorted(ordered, query_ids, "right") - np.searchsorted(ordered, query_ids, "left")
        candidates = forest_candidates(points, asked, own, k)
    for q, near in enumerate(candidates):
        near = near[ids[near] != query_ids[q]]
        distance = np.sqrt(((points[near] - asked[q]) ** 2).sum(1))
        best = np.lexsort((ids[near], distance))[:k]
        found.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[near][best], "score": distance[best]}))
    return pd.concat(found)[columns]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` nearest vectors of each query by Euclidean distance.

    Both tables have ``vec_id, embedding``.  A query's own id is no neighbour of
    it, ties go to the smaller id, and only vectors of the query's length count.
    Vectors that are null, empty or all zero, or hold a null or non-finite
    value, take no part.  Repeated rows of an id count as one vector each, and
    results hold an id once.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
            sound & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()).dropDuplicates(
            ["vec_id", "embedding"]).withColumn("length", F.size("embedding"))

    # Of equal vectors, only the k + 1 with the smallest ids can be among a query's k nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    checkpoint_root(spark)
    points = usable(vectors).withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    asked = usable(queries).checkpoint()
    blocks, query_blocks = (max(1, math.ceil(df.count() / rows)) for df, rows in ((points, BLOCK_ROWS), (asked, QUERY_ROWS)))
    number = F.xxhash64("vec_id")
    points = points.withColumns({"block": F.pmod(number, F.lit(blocks)).cast("int"),
                                 "part": F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))})
    asked = asked.withColumns({"part": F.pmod(number, F.lit(query_blocks)).cast("int"),
                               "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    keys = ["length", "block", "part"]
    found = points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        lambda v, q: _search_block(v, q, k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
