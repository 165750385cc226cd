"""Exact Jaccard join of documents on word shingles, by partitioning the universe.

Two sets with a Jaccard similarity of at least 0.8 differ in few shingles.  All
shingles are dealt to more segments than the sets can differ in, so some
segment is equal in both; documents meet on hashes of such segments and are
then compared exactly.  The number of segments depends on the set's size band.

Which segments a document offers follows their cost.  Cheapest are non-empty
segments of rare shingles.  Where those are too few to guarantee a meeting, it
adds the first of them with one shingle left out (which finds segments that
differ by one), then the same with frequent shingles included, and last the
empty segments.  Every step adds to the ones before it, so of two similar
documents the one that stopped earlier guarantees the meeting.

Equal sets count as one node.  In a segment shared by many nodes, members are
compared with a few heads, and further ones only across components that are
still apart, so no group is expanded into all its pairs.  There, small sketches
rule out sets that differ too much before the sets themselves are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.llm.components import connected_components, stored
from decanter.llm.hashing import mix, word_hashes
from decanter.operators.joins import broadcast_if_small
from decanter.session import new_work_dir, ship_package

SHINGLE_WORDS = 5
BAND_RATIO = 1.5
# Segments per difference allowed: some stay empty.
SPARE_SEGMENTS = 1.12
# Shingles that at least so many of the sampled documents hold count as
# frequent.  The choice moves work, never results.
SAMPLE_DOCS = 20_000
FREQUENT_DOCS = 8
# Small enough that the comparison compiles to one fast method.
SKETCH_BITS = 512
# About so many members of a key are compared with all its others before the components
# are drawn up again; after that, all that are still apart are compared.
HEADS = 32
# Similar documents share many keys.  So many of a member's preceding keys are
# known at each, to leave out pairs that meet at one of those as well.
EARLIER_KEYS = 8


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; of all words together when there are fewer."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mix(total + words[i:len(words) - width + 1 + i])
    return np.unique(total)


def band_limits(size: int) -> list[tuple[int, int]]:
    """(band, largest smaller set) for each band that a set of ``size`` belongs to.

    Band k is for pairs whose smaller set has from ``edge(k)`` to ``edge(k + 1) - 1`` shingles.
    """
    found, k, low = [], 0, 1
    while low <= size:
        high = max(low + 1, int(low * BAND_RATIO))
        if size * 4 <= 5 * (high - 1):
            found.append((k, high - 1))
        k, low = k + 1, high
    return found


def _segment_keys(tokens: np.ndarray, segment: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Key and token count of every segment; a key is a hash of the segment's set."""
    order = np.argsort(segment, kind="stable")
    sizes = np.bincount(segment, minlength=count)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens[order], dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes] + np.arange(count, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93), sizes


def signatures(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hashed segments under which a set can meet every set similar to it."""
    keys = []
    mixed = mix(tokens ^ np.uint64(0x5851F42D4C957F2D))
    where = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
    rare = frequent[where] != tokens if len(frequent) else np.ones(len(tokens), dtype=bool)
    for band, smaller in band_limits(len(tokens)):
        needed = smaller // 4 + 1  # one more than two similar sets can differ in
        count = int(np.ceil(needed * SPARE_SEGMENTS))
        segment = (mixed % np.uint64(count)).astype(np.int64)
        seeds = mix(np.array([2 * band + 1, 2 * band + 2], dtype=np.uint64))
        for seed, part in zip(seeds, (rare, slice(None))):
            own, place = mixed[part], segment[part]
            sums, sizes = _segment_keys(own, place, count)
            keys.append(mix(sums[sizes > 0] ^ seed))
            missing = needed - (sizes > 0).sum()
            if missing <= 0:
                break
            # A segment that also finds differences of one counts twice; the first few make up for what is missing.
            double = np.flatnonzero(sizes > 1)[:missing]
            left_out = np.isin(place, double)
            keys.append(mix((sums[place[left_out]] - own[left_out]) ^ seed))
            if len(double) == missing:
                break
        else:
            keys.append(mix(sums[sizes == 0] ^ seed))
    return np.concatenate(keys)


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for words in word_hashes(batch.column("text").cast(pa.binary()).to_pylist()):
        yield shingles(words)


def _signed(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            nodes, sizes, sketches, keys = [], [], [], []
            for tokens in _sets(part):
                nodes.append(mix(tokens + np.uint64(len(tokens))).sum(dtype=np.uint64))
                sizes.append(len(tokens))
                sketches.append(parity_sketch(tokens))
                keys.append(signatures(tokens, frequent).view(np.int64) if len(tokens) else np.empty(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("doc"), pa.array(np.array(nodes, np.uint64).view(np.int64)),
                 pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys)))],
                names=["doc_id", "doc", "node", "n_shingles", "sketch", "keys"])


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's hashes falls into each of SKETCH_BITS places.

    Every shingle in only one of two sets flips one place, so sketches never
    differ in more places than their sets do in shingles.
    """
    odd = np.bincount((tokens >> np.uint64(20)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array([s.view(np.int64) for s in _sets(part)], pa.list_(pa.int64()))],
                names=["node", "tokens"])


def _frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Sorted shingles that at least FREQUENT_DOCS of a bounded sample of documents hold."""
    rows = texts.count()
    if not rows:
        return np.empty(0, np.uint64)
    share = min(1.0, SAMPLE_DOCS / rows)
    sample = texts.where(F.pmod(F.col("doc"), F.lit(1 << 20)) < int(share * (1 << 20))).select(F.col("doc").alias("node"), "text")
    counts = (sample.mapInArrow(_tokens, "node long, tokens array<long>").select(F.explode("tokens").alias("token"))
              .groupBy("token").count().where(F.col("count") >= FREQUENT_DOCS).select("token"))
    return np.sort(counts.toPandas()["token"].to_numpy(np.int64).view(np.uint64))


def _may_be_similar(a: str, b: str) -> Column:
    """False only for sets (structs of ``size, sketch``) that differ in more shingles than similar sets can."""
    apart = sum((F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i))))
                 for i in range(SKETCH_BITS // 64)), F.lit(0))
    return 9 * apart <= F.col(f"{a}.size") + F.col(f"{b}.size")


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The rows of ``pairs`` whose nodes ``a`` and ``b`` have sets that are similar enough."""
    pairs = stored(pairs, f"{folder}/pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    samples = stored(nodes.join(wanted, "node", "left_semi").select("node", "doc"), f"{folder}/samples")
    sets = stored(texts.join(broadcast_if_small(samples), "doc").dropDuplicates(["doc"]).select("node", "text")
                  .mapInArrow(_tokens, "node long, tokens array<long>"), f"{folder}/sets")
    a, b = (sets.select(F.col("node").alias(c), F.col("tokens").alias(f"tokens_{c}")) for c in "ab")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return stored(pairs.join(a, "a").join(b, "b").where(
        100 * common >= 80 * (F.size("tokens_a") + F.size("tokens_b") - common)).select(*pairs.columns), f"{folder}/links")


def _placed(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """``nodes`` with their ``component`` after the given merges of nodes and, later, of components."""
    placed = nodes.withColumn("component", F.col("node"))
    for merge in merges:
        into = merge.select(F.col("node").alias("component"), F.col("component").alias("into"))
        placed = placed.join(into, "component", "left").withColumn("component", F.coalesce("into", "component")).drop("into")
    return placed


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a set
    holds the distinct 5-word shingles, or all words as one when there are
    fewer.  Documents link when 100 times their common shingles reach 80 times
    their joint ones.  ``component_id`` is the smallest id reachable by links.

    Null, empty and blank texts have no shingles, link with nothing and are
    their own component.  Repeated rows are equal texts and so linked.  Ids
    that are null count only where a component has no other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(key).alias("doc_id"), F.xxhash64(key, text).alias("doc"), F.col(text).alias("text"))
    frequent = spark.sparkContext.broadcast(_frequent_shingles(texts))
    folder = new_work_dir(spark, "similar-documents")
    signed = stored(texts.mapInArrow(
        lambda batches: _signed(batches, frequent.value),
        "doc_id long, doc long, node long, n_shingles long, sketch array<long>, keys array<long>"), f"{folder}/signed")
    nodes = stored(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc").alias("doc"), F.count("*").alias("n"),
        F.first(F.struct(F.col("n_shingles").alias("size"), "sketch")).alias("outline")), f"{folder}/nodes")

    # One document of each node offers its keys.
    firsts = nodes.where("n > 1").select("node", F.col("doc").alias("first"))
    copies = stored(signed.select("node", "doc").join(firsts, "node").where("doc <> first").select("doc"), f"{folder}/copies")
    offers = signed.join(broadcast_if_small(copies), "doc", "left_anti").select(F.explode("keys").alias("key"), "node")
    first = F.first("node").over(Window.partitionBy("key").orderBy("node").rowsBetween(Window.unboundedPreceding, 0))
    met = stored(offers.select("key", "node", first.alias("head")).where("head <> node").distinct(), f"{folder}/met")

    a, b = (nodes.select(F.col("node").alias(c), F.col("outline").alias(f"outline_{c}")) for c in "ab")
    pairs = (met.select(F.col("head").alias("a"), F.col("node").alias("b")).distinct().join(a, "a").join(b, "b")
             .where(_may_be_similar("outline_a", "outline_b")).select("a", "b"))
    merges = [connected_components(_verified(pairs, nodes, texts, f"{folder}/heads"))]
    waiting = met.select("key", "node")
    # A pair that also shares one of the keys just before this one is compared there.
    before = Window.partitionBy("node").orderBy("key").rowsBetween(-EARLIER_KEYS, -1)
    for step, heads in (("more-heads", HEADS), ("rest", None)):
        # Keys whose members, but for the heads they were compared with, are still spread over several components.
        placed = _placed(waiting, merges)
        mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
                 .where("low <> high").drop("low", "high"))
        chosen = F.pmod(F.xxhash64("key", "node"), F.ceil(F.col("n") / heads)) == 0 if heads else F.lit(True)
        placed = stored(placed.join(mixed, "key").withColumn("ahead", chosen).withColumn("earlier", F.collect_list("key").over(before)).drop("n"),
                        f"{folder}/{step}-placed")
        if placed.isEmpty():
            break
        drawn = placed.join(nodes.select("node", "outline"), "node")
        leading = drawn.where("ahead").select("key", F.col("node").alias("a"), F.col("component").alias("other"),
                                              F.col("outline").alias("head"), F.col("earlier").alias("before"))
        apart = (F.expr("component <> other and (a < node or not ahead) and not arrays_overlap(earlier, before)")
                 & _may_be_similar("head", "outline"))
        pairs = drawn.join(leading, "key").where(apart).select("a", F.col("node").alias("b"), "other", "component").distinct()
        found = _verified(pairs, nodes, texts, f"{folder}/{step}")
        merges.append(connected_components(found.select(F.col("other").alias("a"), F.col("component").alias("b"))))
        waiting = placed.where("not ahead").select("key", "node")

    grouped = stored(_placed(signed.select("doc_id", "node", "n_shingles"), merges), f"{folder}/grouped")
    smallest = (grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))
