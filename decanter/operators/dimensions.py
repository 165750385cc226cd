"""Calendar and type 2 slowly changing dimensions.

A type 2 update is a pure function of the current dimension snapshot and one
batch of incoming members (one row per natural key): it returns the next
snapshot.  Nothing is deleted; versions whose tracked values changed are
closed on the as-of date and succeeded by one new active version.  Both inputs
are dimension-sized (one row per member), so the join between them is small
next to the fact work.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from decanter.functions import (
    calendar_parts, hash_key, parse_number, round2, to_decimal_exact, to_money, whole_number,
)
from decanter.operators.cleaning import last_row_per_key
from decanter.schemas import MONEY_LIMIT, UNKNOWN


@dataclass(frozen=True)
class DimensionSpec:
    """How one type 2 dimension is keyed and what it tracks."""

    name: str
    surrogate: str
    natural: str
    tracked: list[str]
    untracked: list[str] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return [self.surrogate, self.natural, *self.untracked, *self.tracked,
                "start_date", "end_date", "is_active"]


STORE = DimensionSpec("store", "store_key", "store_id",
                      ["address", "city", "zipcode", "county_number", "county"])
ITEM = DimensionSpec("item", "item_key", "itemno",
                     ["category", "category_name", "pack", "bottle_volume_ml",
                      "state_bottle_cost", "state_bottle_retail"], untracked=["im_desc"])
VENDOR = DimensionSpec("vendor", "vendor_key", "vendor_no", ["vendor_name"])

SPECS = {"store": STORE, "item": ITEM, "vendor": VENDOR}


# ---------------------------------------------------------------- calendar

def new_dates(clean: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Distinct non-null sale dates of the batch that ``date_dim`` lacks, with calendar parts."""
    dates = clean.select("date").filter(F.col("date").isNotNull()).distinct()
    known = date_dim.select("date").filter(F.col("date").isNotNull())
    return calendar_rows(dates.join(known, "date", "left_anti"))


def calendar_rows(dates: DataFrame, *keep: str) -> DataFrame:
    """Date dimension rows of ``dates``, with the columns ``keep`` besides."""
    parts = calendar_parts("date")
    return dates.select(*keep, parts["date_key"].alias("date_key"), "date",
                        *[parts[c].alias(c) for c in ("year", "month", "day", "quarter", "weekday")])


# ---------------------------------------------------------------- incoming members

def incoming_stores(clean: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Last line per store text; the key is the store read as a whole number.

    Stores that are not whole numbers cannot be keyed and are left out.
    """
    # Key first, so two texts naming one number ('12', '12.0') resolve to the later line.
    keyed = clean.withColumn("store_id", whole_number("store")).filter(F.col("store_id").isNotNull())
    return last_row_per_key(keyed, "store_id", STORE.tracked, within=within)


def incoming_items(clean: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Last line per itemno, sizes rounded and prices as two-place decimals (-1.00 if null).

    ``price_overflow`` marks items whose price does not fit decimal(10,2).
    """
    cols = ["im_desc", "category", "category_name", "pack", "bottle_volume_ml",
            "state_bottle_cost", "state_bottle_retail"]
    last = last_row_per_key(clean, "itemno", cols, within=within)
    over = to_money("state_bottle_cost").isNull() | to_money("state_bottle_retail").isNull()
    return last.select(
        *(within or []), "itemno", "im_desc", "category", "category_name",
        round2(parse_number("pack")).alias("pack"),
        round2(parse_number("bottle_volume_ml")).alias("bottle_volume_ml"),
        to_money("state_bottle_cost").alias("state_bottle_cost"),
        to_money("state_bottle_retail").alias("state_bottle_retail"),
        over.alias("price_overflow"),
    )


def price_overflow_items(clean: DataFrame) -> DataFrame:
    """Items whose latest price, rounded to cents, exceeds decimal(10,2)."""
    last = last_row_per_key(clean, "itemno", ["state_bottle_cost", "state_bottle_retail"])
    rows = last.select("itemno", F.explode(F.array(
        F.struct(F.lit("state_bottle_cost").alias("column_name"), F.col("state_bottle_cost").alias("value")),
        F.struct(F.lit("state_bottle_retail").alias("column_name"), F.col("state_bottle_retail").alias("value")),
    )).alias("p")).select("itemno", "p.column_name", "p.value")
    cents = to_decimal_exact("value", 38, 2)
    # A value beyond even the wide decimal converts to null and is an overflow too.
    return rows.filter(F.col("value").isNotNull() & F.coalesce(F.abs(cents) > F.lit(MONEY_LIMIT), F.lit(True)))


def incoming_vendors(clean: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Last vendor_name per vendor_no."""
    return last_row_per_key(clean, "vendor_no", ["vendor_name"], within=within)


# ---------------------------------------------------------------- type 2 update

def _differs(spec: DimensionSpec, change: str) -> Column:
    terms = [~F.col(f"in_{c}").eqNullSafe(F.col(f"cur_{c}")) for c in spec.tracked]
    out = terms[0]
    for t in terms[1:]:
        out = (out | t) if change == "any" else (out & t)
    return out


def classify_members(incoming: DataFrame, dim: DataFrame, spec: DimensionSpec,
                     change: str = "any") -> DataFrame:
    """Per natural key: membership ('incoming_only', 'both', 'current_only') and ``changed``.

    ``changed`` is true for 'both' when the incoming values differ from an
    active version (any tracked column for change='any', every one for 'all').
    """
    key = spec.natural
    active = dim.filter(F.col("is_active")).select(key, *[F.col(c).alias(f"cur_{c}") for c in spec.tracked])
    inc = incoming.select(key, *[F.col(c).alias(f"in_{c}") for c in spec.tracked]).withColumn("__in", F.lit(True))
    act = active.withColumn("__cur", F.lit(True))
    joined = inc.join(act, key, "full_outer")
    per_key = joined.groupBy(key).agg(
        F.max(F.col("__in").isNotNull()).alias("in_batch"),
        F.max(F.col("__cur").isNotNull()).alias("in_current"),
        F.max(F.coalesce(F.col("__in").isNotNull() & F.col("__cur").isNotNull() & _differs(spec, change),
                         F.lit(False))).alias("changed"),
    )
    membership = (F.when(F.col("in_batch") & F.col("in_current"), "both")
                  .when(F.col("in_batch"), "incoming_only").otherwise("current_only"))
    return per_key.select(key, membership.alias("membership"), F.col("changed"))


def scd2_update(dim: DataFrame, incoming: DataFrame, spec: DimensionSpec, as_of: Column,
                change: str = "any", observation: Observation | None = None) -> DataFrame:
    """The next snapshot of a type 2 dimension after applying one batch.

    * a key with no active version gets one (start ``as_of``, open end);
    * a key whose tracked values differ from an active version has all its
      active versions closed on ``as_of`` and gets one new active version;
    * everything else, including keys absent from the batch, is unchanged.

    The current rows and the incoming rows (one per key) are unioned and
    decided together with aggregates over a window per natural key, so the
    update costs one exchange of dimension-sized data.  New surrogate keys
    hash natural key, version number and start date, where the version number
    counts the key's existing rows, so a retry produces equal keys, and the key
    of a version removed earlier is not given out again.  Re-applying the
    same batch changes nothing.  When an ``observation`` is given it collects
    ``inserted`` (new keys) and ``changed`` (keys given a new version) while
    the result is written, without a separate job.
    """
    key = spec.natural
    values = [*spec.untracked, *spec.tracked]
    current = dim.select(*spec.columns).withColumn("__incoming", F.lit(False))
    fresh = incoming.select(
        F.lit(None).cast("bigint").alias(spec.surrogate), key, *values,
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(None).cast("boolean").alias("is_active"), F.lit(True).alias("__incoming"))
    rows = current.unionByName(fresh)

    w = Window.partitionBy(key)
    incoming_value = {c: F.max(F.when(F.col("__incoming"), F.struct(F.col(c).alias("v")))).over(w) for c in spec.tracked}
    differs = [(F.col("is_active") & ~F.col("__incoming"))
               & ~F.struct(F.col(c).alias("v")).eqNullSafe(incoming_value[c]) for c in spec.tracked]
    if change == "any":
        row_differs = differs[0]
        for d in differs[1:]:
            row_differs = row_differs | d
    else:
        row_differs = differs[0]
        for d in differs[1:]:
            row_differs = row_differs & d
    decided = rows.withColumns({
        "__in_batch": F.max(F.col("__incoming").cast("int")).over(w) == 1,
        "__active_rows": F.sum(F.when(~F.col("__incoming") & F.col("is_active"), 1).otherwise(0)).over(w),
        "__changed": F.max(F.coalesce(row_differs, F.lit(False)).cast("int")).over(w) == 1,
        "__versions": F.sum(F.when(~F.col("__incoming"), 1).otherwise(0)).over(w),
    })
    decided = decided.withColumn("__changed", F.col("__in_batch") & F.col("__changed"))
    opens = F.col("__in_batch") & ((F.col("__active_rows") == 0) | F.col("__changed"))

    kept = decided.filter(~F.col("__incoming")).withColumns({
        "end_date": F.when(F.col("__changed") & F.col("is_active"), as_of).otherwise(F.col("end_date")),
        "is_active": F.when(F.col("__changed") & F.col("is_active"), F.lit(False)).otherwise(F.col("is_active")),
    })
    opened = decided.filter(F.col("__incoming") & opens)
    if observation is not None:
        opened = opened.observe(observation,
                                F.count(F.when(F.col("__active_rows") == 0, 1)).alias("inserted"),
                                F.count(F.when(F.col("__active_rows") > 0, 1)).alias("changed"))
    opened = opened.withColumns({
        spec.surrogate: hash_key(key, F.col("__versions") + 1, as_of, tag=spec.name),
        "start_date": as_of, "end_date": F.lit(None).cast("date"), "is_active": F.lit(True),
    })
    return kept.select(*spec.columns).unionByName(opened.select(*spec.columns))


def version_numbers(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Number each key's versions from 1 by start_date, end_date (nulls last), then the other columns."""
    others = [c for c in dim.columns if c not in (spec.natural, "start_date", "end_date")]
    w = Window.partitionBy(spec.natural).orderBy(
        F.col("start_date").asc(), F.col("end_date").asc_nulls_last(), *[F.col(c).asc() for c in others])
    return dim.withColumn("version", F.row_number().over(w).cast("int"))


def assign_surrogate_keys(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """natural key, start_date, version and a stable ``new_key`` = hash(natural key, version)."""
    numbered = version_numbers(dim, spec)
    return numbered.select(spec.natural, "start_date", "version",
                           hash_key(spec.natural, "version", tag=spec.name).alias("new_key"))


def add_missing_stores(clean: DataFrame, store_dim: DataFrame, as_of: Column) -> DataFrame:
    """Placeholder store rows ('Unknown' attributes) for whole-number stores with no active version."""
    wanted = clean.select(whole_number("store").alias("store_id")).filter(F.col("store_id").isNotNull()).distinct()
    active = store_dim.filter(F.col("is_active")).select("store_id")
    versions = store_dim.groupBy("store_id").agg(F.count(F.lit(1)).alias("__versions"))
    missing = wanted.join(active, "store_id", "left_anti").join(versions, "store_id", "left")
    return missing.select(
        hash_key("store_id", F.coalesce(F.col("__versions"), F.lit(0)) + 1, as_of, tag="store").alias("store_key"),
        "store_id", *[F.lit(UNKNOWN).alias(c) for c in STORE.tracked],
        as_of.alias("start_date"), F.lit(None).cast("date").alias("end_date"), F.lit(True).alias("is_active"),
    )


def repair_duplicate_versions(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keep only the earliest active row (ties: smallest surrogate key) of keys with several."""
    first_active = dim.filter(F.col("is_active")).groupBy(spec.natural).agg(
        F.min(F.struct("start_date", spec.surrogate)).getField(spec.surrogate).alias("__keep"))
    flagged = dim.join(first_active, spec.natural, "left")
    keep = ~F.col("is_active") | (F.col(spec.surrogate) == F.col("__keep"))
    return flagged.filter(keep).select(*dim.columns)


def current_versions(dim: DataFrame) -> DataFrame:
    """Active rows only: the rows key lookups use."""
    return dim.filter(F.col("is_active"))


def scd2_history(incoming_runs: DataFrame, spec: DimensionSpec, run_date: str = "run_date") -> DataFrame:
    """A type 2 dimension rebuilt from scratch by applying per-run members in run order.

    ``incoming_runs`` has one row per (natural key, run) with the tracked
    values the run brings.  Starting from an empty dimension, a run opens a
    version when the key is new or any tracked value differs (null-safe) from
    the key's current version, and closes the previous one on the run date.
    That is the same as cutting each key's run sequence wherever its values
    change, so the whole history comes from windows over the runs of each
    key, with no loop over runs.
    """
    key = spec.natural
    w = Window.partitionBy(key).orderBy(run_date)
    changed = None
    for c in spec.tracked:
        term = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        changed = term if changed is None else changed | term
    first = F.lag(F.lit(1)).over(w).isNull()
    marked = incoming_runs.withColumn("__opens", first | changed)
    opened = marked.filter(F.col("__opens"))
    wv = Window.partitionBy(key).orderBy(run_date)
    versions = opened.withColumns({
        "__version": F.row_number().over(wv),
        "end_date": F.lead(run_date).over(wv),
    })
    return versions.select(
        hash_key(key, "__version", run_date, tag=spec.name).alias(spec.surrogate), key,
        *spec.untracked, *spec.tracked,
        F.col(run_date).alias("start_date"), F.col("end_date"),
        F.col("end_date").isNull().alias("is_active"),
    )


def snapshots(history: DataFrame, days: DataFrame) -> DataFrame:
    """A type 2 dimension as it stood after each of ``days`` (``run_date`` and any other columns), from its whole history."""
    closed = F.col("end_date") <= F.col("run_date")
    return history.join(F.broadcast(days), F.col("start_date") <= F.col("run_date")).withColumns({
        "end_date": F.when(closed, F.col("end_date")), "is_active": ~F.coalesce(closed, F.lit(False))})
