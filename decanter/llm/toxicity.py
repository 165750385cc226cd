"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

Each n-gram that tells the classes apart gets its smoothed log-count ratio; a
logistic regression over those ratios (present or absent per text) gives the
score.  Features and weights are learned on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.llm.hashing import mix
from decanter.session import checkpoint_root, ship_package

GRAM_LENGTHS = (4, 5)
BLOCK_CHARS = 1 << 20
TABLE_BITS = 22
# At most so many distinct labelled texts are learned from, chosen by hash.
TRAINING_DOCS = 20_000
MAX_FEATURES = 4_096
# Likelihood-ratio statistic above which an n-gram counts as telling.
MIN_EVIDENCE = 15.0
SMOOTHING = 1.0
RIDGE = 0.02


@dataclass
class ToxicityModel:
    """Hashed n-grams in ascending order, the weight of each, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def gram_hashes(text: str) -> Iterator[np.ndarray]:
    """Hashes of the lower-cased text's character n-grams, in blocks; spaces stand at both ends."""
    text = f" {text.lower()} "
    for at in range(0, len(text), BLOCK_CHARS):
        chars = np.frombuffer(text[at:at + BLOCK_CHARS + max(GRAM_LENGTHS) - 1].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        for n in GRAM_LENGTHS:
            if len(chars) >= n:
                total = np.full(len(chars) - n + 1, n, dtype=np.uint64)
                for i in range(n):
                    total = total * np.uint64(0x9E3779B97F4A7C15) + chars[i:len(chars) - n + 1 + i]
                yield total ^ (total >> np.uint64(32))


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
            found = [np.unique(np.concatenate([*gram_hashes(t), np.empty(0, np.uint64)])).view(np.int64) for t in _texts(part)]
            toxic = np.repeat(part.column("toxic").to_numpy(zero_copy_only=False), [len(f) for f in found])
            grams, inverse = np.unique(np.concatenate(found), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams), pa.array(np.bincount(inverse, toxic == 1, len(grams)).astype(np.int64)),
                 pa.array(np.bincount(inverse, toxic == 0, len(grams)).astype(np.int64))], names=["gram", "toxic", "clean"])


def _found(texts: list[str], grams: np.ndarray, maybe: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the indices of the features present."""
    low = np.uint64((1 << TABLE_BITS) - 1)
    for text in texts:
        hits = [np.empty(0, np.uint64)]
        for hashes in gram_hashes(text):
            hits.append(hashes[maybe[(hashes & low).astype(np.int64)]])
        hits = np.unique(np.concatenate(hits))
        at = np.minimum(np.searchsorted(grams, hits), max(0, len(grams) - 1))
        yield at[grams[at] == hits] if len(grams) else at[:0]


def _lookup(grams: np.ndarray) -> np.ndarray:
    maybe = np.zeros(1 << TABLE_BITS, dtype=bool)
    maybe[(grams & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)] = True
    return maybe


def _features(batches: Iterator[pa.RecordBatch], grams: np.ndarray) -> Iterator[pa.RecordBatch]:
    maybe = _lookup(grams)
    for batch in batches:
        found = [f.astype(np.int64) for f in _found(_texts(batch), grams, maybe)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))], names=["toxic", "found"])


def _fit_logistic(found: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights per feature (ratio times coefficient) and intercept, by accelerated gradient descent."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    cols = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64)
    values = ratios[cols]
    # The mean squared row length bounds the curvature of the loss.
    rate = 4.0 / (1.0 + np.bincount(rows, values ** 2, len(found)).max(initial=0.0))
    coef, base = np.zeros(len(ratios)), float(np.log((toxic.sum() + 0.5) / ((1 - toxic).sum() + 0.5)))
    last, last_base = coef, base
    for step in range(steps):
        push = step / (step + 3)
        ahead, ahead_base = coef + push * (coef - last), base + push * (base - last_base)
        error = 1 / (1 + np.exp(-np.bincount(rows, values * ahead[cols], len(found)) - ahead_base)) - toxic
        last, last_base = coef, base
        coef = ahead - rate * (np.bincount(cols, values * error[rows], len(ratios)) / len(found) + RIDGE * ahead / len(found) ** 0.5)
        base = ahead_base - rate * error.mean()
    return coef * ratios, base


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``text, toxic`` of at most ``TRAINING_DOCS`` distinct labelled texts, chosen by hash.

    ``labels`` has the key and ``toxic``.  Ids and hashes of the texts are
    joined and sampled first; only then are the chosen texts read.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(key, F.col("toxic").cast("int").alias("toxic"))
    hashed = docs.where(F.col(text).rlike(r"\S")).select(key, F.xxhash64(text).alias("hash"))
    rows = hashed.join(known, key).groupBy("hash", "toxic").agg(F.min(key).alias(key)).withColumn("hash", F.xxhash64("hash", "toxic"))
    checkpoint_root(docs.sparkSession)
    rows = rows.checkpoint()
    chosen = rows.where(_sampled(rows.count())).select(key, "toxic")
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "toxic")


def _sampled(count: int) -> Column:
    """Whether a row's ``hash`` is among those learned from, of ``count`` in all."""
    # Six standard deviations below the bound, so that chance does not exceed it.
    share = 1.0 if count <= TRAINING_DOCS else (TRAINING_DOCS - 6 * TRAINING_DOCS ** 0.5) / count
    return F.pmod("hash", F.lit(1 << 40)) < int(share * (1 << 40))


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text, toxic`` (0 or 1); other labels and null or blank texts are left out.

    Copies of a text with the same label count once.  Without labelled texts
    every text scores 0; with one class only, near that class.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").rlike(r"\S")).select(
        "text", F.col("toxic").cast("int").alias("toxic")).withColumn("hash", F.xxhash64("text", "toxic"))
    count = rows.select("hash").distinct().count()
    if not count:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    checkpoint_root(labelled.sparkSession)
    sample = rows.where(_sampled(count)).select("text", "toxic").distinct().repartition(
        max(1, labelled.sparkSession.sparkContext.defaultParallelism)).checkpoint()
    totals = dict(sample.groupBy("toxic").count().collect())
    toxic_docs, clean_docs = totals.get(1, 0), totals.get(0, 0)

    counts = sample.mapInArrow(_grams, "gram long, toxic long, clean long").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    seen, every = F.col("toxic") + F.col("clean"), toxic_docs + clean_docs

    def surprise(part, docs):  # part * log(part / expected)
        return F.when(part > 0, part * F.log(part * every / (seen * docs))).otherwise(0.0)

    evidence = 2 * (surprise(F.col("toxic"), max(toxic_docs, 1)) + surprise(F.col("clean"), max(clean_docs, 1)))
    best = (counts.where(seen >= 3).withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
            .orderBy(F.desc("evidence"), "gram").limit(MAX_FEATURES).toPandas())
    grams = best["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    grams, best = grams[order], best.iloc[order]
    ratios = (np.log((best["toxic"].to_numpy(float) + SMOOTHING) / (toxic_docs + 2 * SMOOTHING))
              - np.log((best["clean"].to_numpy(float) + SMOOTHING) / (clean_docs + 2 * SMOOTHING)))
    rows = sample.mapInArrow(lambda b: _features(b, grams), "toxic int, found array<long>").toPandas()
    weights, intercept = _fit_logistic(list(rows["found"]), rows["toxic"].to_numpy(float), ratios)
    return ToxicityModel(grams, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for likelier toxic) and ``predicted`` (1 from 0.5 on) to every row.

    Null and empty texts have no n-grams and score by the intercept alone.
    Input columns of the added names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        maybe = _lookup(model.grams)
        for texts in batches:
            sums = [model.weights[f].sum() + model.intercept for f in _found([t or "" for t in texts], model.grams, maybe)]
            with np.errstate(over="ignore"):  # an infinite exponential is a score of 0
                yield pd.Series(1 / (1 + np.exp(-np.array(sums, dtype=float))))

    plain = docs.drop("score", "predicted")
    return plain.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
