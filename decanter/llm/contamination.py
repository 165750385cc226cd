"""Passages of benchmark items inside training documents.

The documents' postings (term, document, position) of every benchmark term are
stored once.  Each window of item words is looked up by its rarest terms: their
postings, moved back by the term's place in the item, meet where the item may
lie in the document.  Only those places are compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.operators.joins import broadcast_if_small
from decanter.session import new_work_dir

# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Terms of each window whose postings are intersected before any comparison.
RAREST_TERMS = 2


def words(text: str) -> Column:
    """Words of a text, A-Z lower-cased; empty for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(plain, SEPARATORS), "")


def store_postings(docs: DataFrame, terms: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Write postings of ``terms`` (``term``) in ``docs`` (``__doc`` and text) under ``path`` and read them back."""
    exploded = docs.select("__doc", F.posexplode(words(text)).alias("position", "term"))
    exploded.join(broadcast_if_small(terms), "term").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _rarest_places(places: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """Item places that hold one of the rarest terms of some window."""
    counts = postings.groupBy("term").agg(F.count("*").alias("count"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    ranked = places.join(broadcast_if_small(counts), "term").withColumn(
        "near", F.collect_list(F.struct("count", "place")).over(ahead))
    # A term that no document has leaves a gap, and no window across it occurs.
    span = F.least("length", F.lit(window))
    whole = ranked.where((F.size("near") == span) & (F.element_at("near", -1)["place"] - F.col("place") + 1 == span))
    chosen = whole.select("item", F.explode(F.slice(F.array_sort("near"), 1, RAREST_TERMS)).alias("rare"))
    return chosen.select("item", F.col("rare.place").alias("place")).distinct().join(places, ["item", "place"])


def _matches(doc_words: Column, item_words: Column, shift: Column, window: int) -> Column:
    """Document positions covered by whole windows of the item laid at ``shift``."""
    span = F.least(F.size(item_words), F.lit(window))
    equal = F.filter(F.sequence(F.lit(0), F.size(item_words) - 1),
                     lambda i: F.get(doc_words, (shift + i).cast("int")) == F.get(item_words, i))
    starts = F.filter(equal, lambda p, j: F.get(equal, j + span - 1) == p + span - 1)
    return F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(shift + s, shift + s + span - 1))))


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``n_words, n_hit, n_items, items_sha256, contaminated`` to every document.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window.  ``n_hit`` counts document words inside any occurrence of a
    window, ``n_items`` the items with occurring windows, ``items_sha256``
    digests their ids (sorted as strings, comma-joined; of '' for none).

    Null and empty texts have no words and match nothing, on either side.
    Repeated documents get equal results; repeated items count once; items
    with a null id count as hits but not as items.  Input columns of the added
    names are replaced.
    """
    added = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    plain = docs.drop(*added)
    keyed = plain.withColumn("__doc", F.xxhash64(key, text))
    items = benchmark.select("item_id", words("text").alias("words")).where(F.size("words") > 0).withColumn(
        "item", F.xxhash64("item_id", "words")).dropDuplicates(["item"])
    places = items.select("item", F.size("words").alias("length"), F.posexplode("words").alias("place", "term"))

    postings = store_postings(keyed, places.select("term").distinct(), f"{new_work_dir(docs.sparkSession, 'postings')}/terms", text)
    rare = _rarest_places(places, postings, window)
    found = (postings.join(broadcast_if_small(rare), "term")
             .select("__doc", "item", "length", "place", (F.col("position") - F.col("place")).alias("shift")).distinct()
             .groupBy("__doc", "item", "shift").agg(F.count("*").alias("places"), F.first("length").alias("length"))
             .where(F.col("places") >= F.least("length", F.lit(min(window, RAREST_TERMS)))))
    candidates = (found.join(broadcast_if_small(items), "item").groupBy("__doc")
                  .agg(F.collect_list(F.struct("item_id", "words", "shift")).alias("candidates")).checkpoint())

    texts = keyed.select("__doc", text).join(broadcast_if_small(candidates), "__doc")
    hits = texts.select("__doc", F.flatten(F.transform(F.array(words(text)), lambda w: F.transform(
        "candidates", lambda c: F.struct(c["item_id"].alias("item_id"),
                                         _matches(w, c["words"], c["shift"], window).alias("hit"))))).alias("hits"))
    hits = hits.withColumn("hits", F.filter("hits", lambda h: F.size(h["hit"]) > 0)).where(F.size("hits") > 0)
    ids = F.array_sort(F.array_distinct(F.array_compact(F.transform("hits", lambda h: h["item_id"].cast("string")))))
    hits = hits.select("__doc", F.size(F.array_distinct(F.flatten("hits.hit"))).cast("long").alias("__hit"),
                       ids.alias("__items")).dropDuplicates(["__doc"]).checkpoint()
    return keyed.join(broadcast_if_small(hits), "__doc", "left").select(
        *[F.col(f"`{c}`") for c in plain.columns],
        F.size(words(text)).cast("long").alias("n_words"),
        F.coalesce("__hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("__items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "__items"), F.lit("")), 256).alias("items_sha256"),
        F.col("__hit").isNotNull().alias("contaminated"))
