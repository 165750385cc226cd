"""The documents that match a text's words best, over all documents.

Documents become vectors of the impacts that the asked words have in them.
Vectors are sorted by length and searched in buckets.  By the Cauchy-Schwarz
inequality a bucket of short vectors cannot hold a score beyond the best found,
and inside a bucket a text's heaviest words bound each score more closely.
Only what is left is scored, in exact integers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.session import new_work_dir, ship_package, shuffle_partitions

# ASCII letters and digits and all other characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Texts to rank for are taken in parts of about this size, each searched by itself.
PART_CHARS = 1_000_000
BUCKET_CELLS = 4_000_000
# Vectors searched first, for scores to prune the others by.
HEAD_ROWS = 2_000
HEAVIEST = 6
SLACK = 1 + 1e-9


def _terms(text: bytes | None) -> Counter[bytes]:
    return Counter(TERM.findall((text or b"").lower()))


def _lists(values: list[list[int]]) -> pa.Array:
    return pa.array(values, pa.list_(pa.int64()))


def _count_terms(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and its counts of the numbered ones."""
    for batch in batches:
        size, terms, counts = [], [], []
        for text in batch.column("text").cast(pa.binary()):
            found = _terms(text.as_py())
            asked = [(numbers[t], n) for t, n in found.items() if t in numbers]
            size.append(found.total())
            terms.append([t for t, _ in asked])
            counts.append([n for _, n in asked])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size, pa.int64()), _lists(terms), _lists(counts)],
                                         names=["doc_id", "n", "terms", "counts"])


def _add_impacts(batches: Iterator[pa.RecordBatch], weights: np.ndarray, docs: int, words: int) -> Iterator[pa.RecordBatch]:
    """Turn counts into impacts and add each vector's length under the terms' weights."""
    for batch in batches:
        if not len(batch):
            continue
        terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
        size = terms.value_lengths().to_numpy()
        length = np.repeat(25 + 75 * batch.column("n").to_numpy() * docs // words, size)
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length)
        squares = weights[terms.flatten().to_numpy()] * impacts.astype(float) ** 2
        norms = np.sqrt(np.add.reduceat(squares, np.cumsum(size) - size))
        offsets = pa.array(np.cumsum([0, *size], dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, terms.flatten()), pa.ListArray.from_arrays(offsets, pa.array(impacts)), pa.array(norms)],
            names=["doc_id", "terms", "impacts", "norm"])


class Query:
    """One text's terms and the best documents found for it."""

    def __init__(self, terms: dict[int, int], weights: np.ndarray, k: int, floor: int):
        self.terms = np.array(sorted(terms, key=lambda t: -terms[t] ** 2 * weights[t]), dtype=np.int64)
        repeats = np.array([terms[t] for t in self.terms], dtype=np.int64)
        self.factors = repeats * weights[self.terms]
        squares = repeats ** 2 * weights[self.terms].astype(float)
        self.norm, self.rest = squares.sum() ** 0.5, squares[HEAVIEST:].sum() ** 0.5
        self.k, self.floor = k, max(1, floor)
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def search(self, ids: np.ndarray, norms: np.ndarray, impacts: np.ndarray, weights: np.ndarray) -> None:
        """Look through one bucket: ``norms`` descend, ``impacts`` has a row for each term."""
        left = np.searchsorted(-norms * self.norm * SLACK, -self.floor, "right")
        if not left:
            return
        heavy = self.terms[:HEAVIEST]
        found = impacts[heavy, :left]
        others = norms[:left] ** 2 - weights[heavy] @ found.astype(float) ** 2
        bound = self.factors[:HEAVIEST] @ found + self.rest * np.sqrt(np.maximum(others, 0) + norms[:left] ** 2 * (SLACK - 1))
        rows = np.flatnonzero(bound * SLACK >= self.floor)
        scores = self.factors @ impacts[np.ix_(self.terms, rows)]
        good = scores >= self.floor
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[rows[good]])
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.k:
                self.floor = max(self.floor, int(self.scores[-1]))


def _search(batches: Iterator[pa.RecordBatch], texts: list[dict[int, int]], weights: np.ndarray, k: int,
            floors: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Each text's best documents among a task's vectors, which come longest first."""
    queries = [Query(terms, weights, k, floors.get(i, 0)) for i, terms in enumerate(texts)]
    rows = max(1, BUCKET_CELLS // max(1, len(weights)))
    for batch in batches:
        for at in range(0, len(batch), rows):
            bucket = batch.slice(at, rows)
            terms = bucket.column("terms")
            impacts = np.zeros((len(weights), len(bucket)), dtype=np.int64)
            impacts[terms.flatten().to_numpy(), np.repeat(np.arange(len(bucket)), terms.value_lengths().to_numpy())] = \
                bucket.column("impacts").flatten().to_numpy()
            for query in queries:
                query.search(bucket.column("doc_id").to_numpy(), bucket.column("norm").to_numpy(), impacts, weights)
    for i, query in enumerate(queries):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(query.ids), i)), pa.array(query.ids), pa.array(query.scores)],
                                         names=["item", "doc_id", "score"])


def _rank_part(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.collect()
    found = [_terms(r.text.encode()) for r in rows]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*found)))}
    texts = [{numbers[t]: n for t, n in terms.items()} for terms in found]
    path = f"{new_work_dir(spark, 'ranking')}/vectors"
    docs.mapInArrow(lambda b: _count_terms(b, numbers), "doc_id long, n long, terms array<long>, counts array<long>").write.parquet(path)
    vectors = spark.read.parquet(path).where("n > 0")

    total, words = vectors.agg(F.count("*"), F.sum("n")).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each asked term
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))], dtype=np.int64)
    vectors = vectors.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).mapInArrow(
        lambda b: _add_impacts(b, weights, total, words), "doc_id long, terms array<long>, impacts array<long>, norm double")

    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")

    def best_of(part: DataFrame, floors: dict[int, int]) -> DataFrame:
        found = part.mapInArrow(lambda b: _search(b, texts, weights, k, floors), "item long, doc_id long, score long")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    long = vectors.agg(F.percentile_approx("norm", max(0.0, 1 - HEAD_ROWS / max(1, total)))).first()[0]
    longest = vectors.where(F.col("norm") >= F.lit(long)).sortWithinPartitions(F.desc("norm"))
    floors = {r.item: r.score for r in best_of(longest, {}).where(F.col("rank") == k).collect()}
    # Copies have equal lengths, so their ids spread them over partitions.
    by_length = vectors.repartitionByRange(shuffle_partitions(spark), F.desc("norm"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("norm"))
    ranked = best_of(by_length, floors)
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: up to ``k`` best documents for each item, equal scores by document id.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has
    ``item_id, text``; other columns are ignored.  A score adds, over the item's
    terms with repeats, the term's rarity times its saturated count in the
    document, all in integers, so every run and every split of the work agrees.

    Null and empty texts have no terms: such items get no rows, and such
    documents count nowhere.  Documents without an id count in the statistics
    but are not returned.  Repeated document rows rank once each; repeated
    items count once.
    """
    ship_package(docs.sparkSession)
    texts = items.where(F.length("text") > 0).select("item_id", "text").distinct()
    parts = math.ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / PART_CHARS) or 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.union, [_rank_part(docs, texts.where(dealt == part), k) for part in range(parts)])
