"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to two bytes.  A byte unseen in
its context escapes to the next shorter one, with the bytes already ruled out
excluded, down to a uniform choice.  With the counts frozen, the code length of
every byte in every context is a constant, so a text's exact code length is a
sum of table entries, and the language with the shortest one wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import ship_package

# Symbols of the trees.  Control bytes count as blanks, A-Z as a-z, and the 128
# bytes of multi-byte characters share the 57 symbols left.  What bytes of one
# symbol cost to tell apart is equal in all languages and left out.
SYMBOLS = 128
BLOCK_BYTES = 1 << 20
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``bits[context and byte, language]`` and the language names."""

    languages: list[str]
    bits: np.ndarray


def _symbol_table() -> np.ndarray:
    kept = [b for b in range(32, 127) if not 65 <= b <= 90]
    table = np.zeros(256, dtype=np.int32)
    table[kept] = np.arange(len(kept))
    table[65:91] = table[97:123]
    table[128:] = len(kept) + np.arange(128) % (SYMBOLS - len(kept))
    return table


def _codes(data: bytes) -> np.ndarray:
    """For each byte from the third on, the code of it and the two before it."""
    symbols = _symbol_table()[np.frombuffer(data, dtype=np.uint8)]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def _blocks(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Codes of all texts in blocks, where each text's part starts, and which text it is.

    Long texts span several blocks.
    """
    held, starts, which, size = [], [], [], 0
    for i, text in enumerate(texts):
        text = b"  " + (text or b"")
        for at in range(0, max(1, len(text) - 2), BLOCK_BYTES):
            piece = text[at:at + BLOCK_BYTES + 2]
            if len(piece) < 3:
                continue
            codes = _codes(piece)
            held.append(codes)
            starts.append(size)
            which.append(i)
            size += len(codes)
            if size >= BLOCK_BYTES:
                yield np.concatenate(held), np.array(starts), np.array(which)
                held, starts, which, size = [], [], [], 0
    if held:
        yield np.concatenate(held), np.array(starts), np.array(which)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Code counts per language of a task's texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for language in set(languages):
            total = totals.setdefault(language, np.zeros(SYMBOLS ** 3, dtype=np.int64))
            for codes, _, _ in _blocks([texts[i] for i in np.flatnonzero(languages == language)]):
                total += np.bincount(codes, minlength=len(total))
    for language, total in totals.items():
        codes = np.flatnonzero(total)
        for at in range(0, len(codes), 100_000):
            part = codes[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(part), pa.string()), pa.array(part), pa.array(total[part])],
                                             names=["lang", "code", "n"])


def _escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the last axis' symbols, escaping to those of the shorter context.

    Half a count goes to the escape for every distinct symbol seen, half off each of their counts.
    """
    seen = counts > 0
    total, kinds = counts.sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
    left = np.where(seen, 0.0, shorter)
    rest = left.sum(-1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        mixed = np.where(seen, (counts - 0.5) / total, kinds / (2 * total) * left / rest)
        mixed = np.where(rest > 0, mixed, counts / total)  # nothing to escape to
    return np.where(total > 0, mixed, shorter)


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Count contexts over all rows of ``text, lang``; rows without a text or language are left out.

    The model takes 8 MB per language.
    """
    ship_package(labelled.sparkSession)
    counts = (labelled.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(_count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())  # at most SYMBOLS ** 3 rows a language
    languages = sorted(counts["lang"].unique())
    bits = np.zeros((SYMBOLS ** 3, len(languages)), dtype=np.float32)
    for i, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        three = np.zeros(SYMBOLS ** 3)
        three[own["code"]] = own["n"]
        three = three.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        none = _escape(three.sum((0, 1)), np.full(SYMBOLS, 1 / SYMBOLS))
        bits[:, i] = -np.log2(_escape(three, _escape(three.sum(0), none))).ravel()
    return LanguageModel(languages, bits)


def code_lengths(texts: list[bytes | None], model: LanguageModel) -> np.ndarray:
    """Bits that each language's tree takes for each text."""
    total = np.zeros((len(texts), len(model.languages)))
    for codes, starts, which in _blocks(texts):
        np.add.at(total, which, np.add.reduceat(model.bits[codes], starts, axis=0, dtype=np.float64))
    return total


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text.

    ``score`` is the probability of the language among those learned, given the
    code lengths.  A null text, one without any letter, and every text under an
    empty model get ``und`` and 0.  Equally short codes go to the first name in
    order.  Input columns of the added names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    plain = docs.drop("lang_pred", "score")
    if not model.languages:
        return plain.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        bits = code_lengths([t.encode("utf-8", "replace") if t else None for t in texts], shared.value)
        best = bits.argmin(1) if len(bits) else np.empty(0, int)
        extra = np.minimum(bits - bits.min(1, keepdims=True), 1000)
        return pd.DataFrame({"language": np.array(shared.value.languages, dtype=object)[best],
                             "score": 1 / np.exp2(-extra).sum(1)})

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (plain.withColumn("__guess", guess(F.col(text)))
            .withColumns({"lang_pred": F.when(lettered, F.col("__guess.language")).otherwise(UNKNOWN),
                          "score": F.when(lettered, F.col("__guess.score")).otherwise(0.0)}).drop("__guess"))
