"""Mixing sources to target weights along a curriculum.

Every source has a weight that runs linearly from a start to an end value over
the training run.  Its integral up to time t, scaled to the source's word
budget, is the demand at t; a document stands where the demand reaches the
words of its source before it.  Sorting by that time yields the training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.operators.joins import broadcast_if_small
from decanter.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are laid out by hash in cells, so that running totals
# never need one task for a whole source.
ROWS_PER_CELL = 20_000
MIN_CELL_BITS = 8


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_to_weights(sources: DataFrame, budget: float, low: Column, high: Column) -> DataFrame:
    """Add ``target``: one level for all times ``weight``, but at least ``low`` and at most ``high``.

    The level is the one at which the targets sum to ``budget``.  As it rises, a
    source's target starts to grow at low over weight and stops at high over
    weight; between two such turns the sum is a straight line.  ``sources`` has
    one row per source.
    """
    bounded = sources.withColumns({"__low": low.cast("double"), "__high": high.cast("double")})
    turns = bounded.withColumn("least", F.sum("__low").over(Window.partitionBy())).select("__source", "least", F.inline(F.array(
        F.struct((F.col("__low") / F.col("weight")).alias("at"), F.col("weight").alias("slope"), (-F.col("__low")).alias("fixed")),
        F.struct((F.col("__high") / F.col("weight")).alias("at"), (-F.col("weight")).alias("slope"), F.col("__high").alias("fixed")))))
    order = Window.orderBy("at", "__source", F.desc("slope"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    lines = turns.select("at", F.lead("at").over(order).alias("next"), F.sum("slope").over(so_far).alias("slope"),
                         (F.col("least") + F.sum("fixed").over(so_far)).alias("fixed"))
    # Kept between its turns, a line that rounding left almost flat does no harm.
    reached = F.greatest("at", F.least(F.coalesce("next", "at"), F.try_divide(F.lit(float(budget)) - F.col("fixed"), "slope")))
    level = lines.where(F.col("slope") * F.col("at") + F.col("fixed") <= budget).agg(F.max(reached)).first()[0] or 0.0
    return bounded.withColumn("target", F.least("__high", F.greatest("__low", F.lit(level) * F.col("weight")))).drop("__low", "__high")


def plan_mix(docs: DataFrame, weights: DataFrame | None = None, cycle: tuple[float | tuple[float, float], ...] = (1.0,),
             budget: float = 1.5, min_epochs: int = 0, max_epochs: int = 2,
             text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """How much of each document the mix takes, and when.

    ``weights`` has ``source, start_weight, end_weight`` (positive); sources it
    lacks, and all without it, take the ``cycle`` in code point order, a null
    source last.  The cycle holds constant weights or (start, end) pairs.  The
    mix is ``budget`` times all words; a source gives between ``min_epochs`` and
    ``max_epochs`` times its words.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of the
    source), ``taken`` (words taken of the document, repeats counted) and
    ``positions`` (times in 0..1 of its copies; a copy less than half taken has
    none).  The last document of a source may be taken in part, so a source's
    taken words equal its rounded target.  Documents without words take 0 words
    and keep one position if the first pass reaches them.  Order within a
    source is by hash, so reruns agree.  Input columns of the added names are
    replaced.
    """
    added = ["size", "source_size", "target", "taken", "positions"]
    plain = docs.drop(*[c for c in added if c not in (text, source, key)])
    rows = plain.withColumns({
        "__source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("~null")),
        "size": word_count(text),
        "__order": F.xxhash64(key, text)})
    checkpoint_root(docs.sparkSession)
    sizes = rows.groupBy("__source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")).checkpoint()
    total, most = sizes.agg(F.sum("source_size"), F.max("rows")).first()
    total, most = total or 0, most or 0

    rank = F.row_number().over(Window.orderBy("__source")) - 1
    pairs = [w if isinstance(w, tuple) else (w, w) for w in cycle]
    starts, ends = (F.element_at(F.array(*[F.lit(float(w)) for w in side]), (rank % len(cycle) + 1).cast("int")) for side in zip(*pairs))
    table = sizes.withColumns({"start_weight": starts, "end_weight": ends})
    if weights is not None:
        given = weights.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("~null")).alias("__source"),
                               F.col("start_weight").alias("__start"), F.col("end_weight").alias("__end"))
        table = table.join(given, "__source", "left").withColumns({
            "start_weight": F.coalesce("__start", "start_weight"), "end_weight": F.coalesce("__end", "end_weight")})
    table = table.withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2)
    table = fill_to_weights(table, budget * total, min_epochs * F.col("source_size"), max_epochs * F.col("source_size")).select(
        "__source", "source_size", "target", F.col("start_weight").alias("__from"), F.col("end_weight").alias("__to"))

    bits = max(MIN_CELL_BITS, math.ceil(math.log2(max(1, most / ROWS_PER_CELL))))
    rows = rows.withColumn("__cell", F.shiftrightunsigned("__order", 64 - bits))
    before = Window.partitionBy("__source").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy("__source", "__cell").agg(F.sum("size").alias("words"))
             .withColumn("__before", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
             .join(broadcast_if_small(table), "__source"))
    inside = Window.partitionBy("__source", "__cell").orderBy("__order", key).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(broadcast_if_small(cells), ["__source", "__cell"]).withColumn(
        "__start", F.col("__before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))

    def taken(epoch: int) -> Column:
        left = F.round("target").cast("long") - epoch * F.col("source_size") - F.col("__start")
        return F.greatest(F.lit(0), F.least("size", left))

    def position(epoch: int) -> Column:
        words = epoch * F.col("source_size") + F.col("__start") + F.col("size") / 2
        mean = (F.col("__from") + F.col("__to")) / 2
        demand = F.least(F.lit(1.0), F.coalesce(F.try_divide(words, "target"), F.lit(1.0))) * mean
        slope = F.col("__to") - F.col("__from")
        time = 2 * demand / (F.col("__from") + F.sqrt(
            F.greatest(F.lit(0.0), F.pow("__from", F.lit(2)) + 2 * slope * demand)))
        reached = F.col("__start") <= F.col("target") if epoch == 0 else F.col("size") > 0
        return F.when(reached & (2 * taken(epoch) >= F.col("size")), time)

    epochs = range(max_epochs)
    return rows.withColumns({
        "taken": sum((taken(e) for e in epochs), F.lit(0)).cast("long"),
        "positions": F.array_compact(F.array(*[position(e) for e in epochs]))}).select(
            *[F.col(f"`{c}`") for c in plain.columns], *added)


def training_order(planned: DataFrame) -> DataFrame:
    """One row per copy of each planned document, range-sorted by training time."""
    copies = planned.withColumn("__time", F.explode("positions"))
    parts = planned.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (copies.repartitionByRange(int(parts), "__time").sortWithinPartitions("__time")
            .drop("size", "source_size", "target", "taken", "positions", "__time"))
