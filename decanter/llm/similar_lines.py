"""Removal of lines that repeat an earlier line of any document, up to one changed word.

Lines within one inserted, deleted or replaced word share a variant: the line
itself or the line less one word.  Only lines that share an untouched half with
another line can have such a partner, so only they emit their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.hashing import mix, word_hashes
from decanter.operators.joins import broadcast_if_small
from decanter.session import new_work_dir, ship_package

_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(count: int, base: int = _BASE) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(count, base, dtype=np.uint64))])


def _runs(words: np.ndarray):
    """A function from start places and lengths to hashes of those runs of ``words``."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(len(words))[:-1], dtype=np.uint64)])
    back = _powers(len(words), pow(_BASE, -1, 1 << 64))
    return lambda start, length: (sums[start + length] - sums[start]) * back[start]


def _identity(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    return mix(total + length.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def line_keys(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lines of ``counts`` words each: a hash, and four hashes of halves.

    Lines within one changed word share a half: an edit leaves the first or the
    last half of the shorter line's length alone.
    """
    run, start, keys = _runs(words), np.cumsum(counts) - counts, []
    for length in (counts - 1, counts):
        head = np.maximum(length, 0) // 2
        tail = np.maximum(length, 0) - head
        label = 2 * length.astype(np.uint64)
        keys += [mix(_identity(run(start, head), head) + label),
                 mix(_identity(run(start + counts - tail, tail), tail) + label + np.uint64(1))]
    return _identity(run(start, counts), counts), np.stack(keys, axis=1)


def variants(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the line (place -1) and of the line less the word at each place.

    A line of one word has no such rest: without it, any two of them would be alike.
    """
    run, count = _runs(words), len(words)
    place = np.arange(count if count > 1 else 0)
    less = run(0 * place, place) + run(place + 1, count - 1 - place) * _powers(count)[place]
    lengths = np.full(len(place) + 1, count - 1)
    lengths[0] = count
    whole = run(np.zeros(1, np.int64), np.full(1, count))
    return _identity(np.concatenate([whole, less]), lengths), np.arange(-1, len(place))


def _lines(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [(t or b"").split(b"\n") for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            texts = _lines(part)
            lengths = np.array([len(lines) for lines in texts])
            words = list(word_hashes([line for lines in texts for line in lines]))
            counts = np.array([len(w) for w in words])
            hashes, halves = line_keys(np.concatenate(words), counts)
            rows = np.repeat(np.arange(len(texts)), lengths)
            numbers = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            filled = counts > 0
            offsets = np.arange(0, 4 * filled.sum() + 1, 4, dtype=np.int32)
            taken = pa.array(rows[filled])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(taken), part.column("doc").take(taken), pa.array(numbers[filled]),
                 pa.array(hashes[filled].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(halves[filled].ravel().view(np.int64)))],
                names=["doc_id", "doc", "number", "line", "halves"])


def _varied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
            wanted = part.column("numbers").to_pylist()
            lines, keys, places = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text, numbers in zip(_lines(part), wanted):
                for words in word_hashes([text[number] for number in numbers]):
                    key, place = variants(words)
                    lines.append(np.repeat(key[:1], len(key)))
                    keys.append(key)
                    places.append(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([keys[0], *lines]).view(np.int64)), pa.array(np.concatenate(keys).view(np.int64)),
                 pa.array(np.concatenate(places))], names=["line", "variant", "place"])


def _near_repeats(signed: DataFrame, firsts: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Lines (``line``) that differ by one word from an earlier line."""
    halves = signed.select("line", F.explode("halves").alias("half"))
    met = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high").select("half")
    lines = halves.join(broadcast_if_small(met), "half", "left_semi").select("line").distinct()
    wanted = (firsts.join(broadcast_if_small(lines), "line", "left_semi")
              .groupBy("first.doc").agg(F.collect_set("first.number").alias("numbers")))
    texts.join(broadcast_if_small(wanted), "doc").dropDuplicates(["doc"]).select("text", "numbers").mapInArrow(
        _varied, "line long, variant long, place long").write.parquet(f"{folder}/variants")
    emitted = texts.sparkSession.read.parquet(f"{folder}/variants")
    shared = emitted.groupBy("variant").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high")
    emitted = (emitted.join(broadcast_if_small(shared.select("variant")), "variant", "left_semi")
               .join(firsts.select("line", "first"), "line"))
    # A shared variant means one edit when both lines lost the same place (a replaced word) or one lost none.
    by_place = emitted.groupBy("variant", "place").agg(F.min("first").alias("same"))
    by_variant = by_place.groupBy("variant").agg(
        F.min("same").alias("any"), F.min(F.when(F.col("place") < 0, F.col("same"))).alias("whole"))
    earliest = F.when(F.col("place") < 0, F.col("any")).otherwise(F.least("same", "whole"))
    return emitted.join(by_place, ["variant", "place"]).join(by_variant, "variant").where(
        earliest < F.col("first")).select("line").distinct()


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Documents without the lines that an earlier line repeats; adds ``n_lines`` and ``n_removed``.

    Earlier means a smaller id, then a smaller line number.  Words are compared
    with A-Z lower-cased and white space ignored.  A line goes when an earlier
    one is equal or differs by one inserted, deleted or replaced word.  Two lines
    of one word each must be equal.  Blank lines stay.

    A null text stays null with 0 lines.  Repeated rows are one document and
    stay alike.  Null ids come first.  Input columns of the added names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    plain = docs.drop("n_lines", "n_removed")
    keyed = plain.withColumn("__doc", F.xxhash64(key, text))
    texts = keyed.select(F.col(key).alias("doc_id"), F.col("__doc").alias("doc"), F.col(text).alias("text"))
    folder = new_work_dir(spark, "similar-lines")
    texts.mapInArrow(_signed, "doc_id long, doc long, number long, line long, halves array<long>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    firsts = signed.groupBy("line").agg(F.min(F.struct("doc_id", "number", "doc")).alias("first"), F.count("*").alias("n")).checkpoint()
    near = _near_repeats(signed, firsts, texts, folder).withColumn("near", F.lit(True))
    repeated = firsts.join(broadcast_if_small(near), "line", "left").where("n > 1 or near").select("line", "first", "near")
    removed = (signed.select("doc_id", "doc", "number", "line").join(broadcast_if_small(repeated), "line")
               .where(F.coalesce("near", F.lit(False)) | (F.col("first") != F.struct("doc_id", "number", "doc")))
               .groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("number").alias("__removed")).checkpoint())

    @F.pandas_udf("string")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        def kept(text: str, numbers: np.ndarray) -> str:
            gone = set(numbers)
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        return pd.Series([t if n is None else kept(t, n) for t, n in zip(texts, removed)], dtype=object)

    joined = keyed.join(broadcast_if_small(removed), "__doc", "left")
    columns = [without(F.col(text), F.col("__removed")).alias(text) if c == text else F.col(f"`{c}`") for c in plain.columns]
    return joined.select(*columns, F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("__removed"), F.lit(0)).cast("long").alias("n_removed"))
