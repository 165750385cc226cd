"""Data-quality audits of staging, dimensions and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions import is_missing, looks_decimal, looks_integer
from decanter.operators.dimensions import SPECS, DimensionSpec
from decanter.operators.joins import broadcast_if_small
from decanter.schemas import FACT_COLUMNS, RAW_COLUMNS

FAR_FUTURE = "9999-12-31"


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, present and missing counts (one aggregate pass).

    For text columns empty text and the feed's null tokens count as missing.
    """
    types = dict(df.dtypes)
    aggs = []
    for c in df.columns:
        missing = is_missing(c) if types[c] == "string" else F.col(c).isNull()
        aggs.append(F.sum(missing.cast("bigint")).alias(c))
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                              F.coalesce(F.col(c), F.lit(0)).alias("missing")) for c in df.columns])
    flat = counts.select("__rows", F.inline(rows))
    return flat.select(
        "column_name", "data_type",
        (F.col("__rows") - F.col("missing")).cast("bigint").alias("present"),
        F.col("missing").cast("bigint"), (F.col("missing") > 0).alias("has_missing"))


def invalid_values(staged: DataFrame) -> DataFrame:
    """line_id, column_name, value for malformed identifiers and prices."""
    checks = [(c, looks_integer(c)) for c in ("store", "itemno", "vendor_no")]
    checks += [(c, looks_decimal(c)) for c in ("state_bottle_cost", "state_bottle_retail")]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), ok.alias("ok"))
                      for c, ok in checks])
    return (staged.select("line_id", F.inline(cells)).filter(~F.col("ok"))
            .select("line_id", "column_name", "value"))


def duplicate_dimension_keys(dims: dict[str, DataFrame], date_dim: DataFrame) -> DataFrame:
    """Natural keys held by more than one current row (dates: more than one row)."""
    parts = []
    for name, spec in SPECS.items():
        per_key = (dims[name].filter(F.col("is_active") & F.col(spec.natural).isNotNull())
                   .groupBy(spec.natural).agg(F.count(F.lit(1)).alias("rows")))
        parts.append(per_key.filter(F.col("rows") > 1).select(
            F.lit(name).alias("dimension"), F.col(spec.natural).cast("string").alias("natural_key"),
            F.col("rows").cast("bigint")))
    dates = date_dim.filter(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    parts.append(dates.filter(F.col("rows") > 1).select(
        F.lit("date").alias("dimension"), F.date_format("date", "yyyy-MM-dd").alias("natural_key"),
        F.col("rows").cast("bigint")))
    return _union_all(parts)


def unmatched_fact_keys(facts: DataFrame, dims: dict[str, DataFrame], date_dim: DataFrame) -> DataFrame:
    """Fact surrogate keys (other than -1) that match no dimension row, with fact counts.

    Keys are counted per value first (map-side), then anti-joined with the
    non-null dimension keys, so a null in a dimension never hides a miss.
    """
    targets = {"date_key": date_dim, "store_key": dims["store"], "item_key": dims["item"],
               "vendor_key": dims["vendor"]}
    parts = []
    for col, dim in targets.items():
        used = (facts.filter(F.col(col).isNotNull() & (F.col(col) != -1))
                .groupBy(col).agg(F.count(F.lit(1)).alias("fact_rows")))
        known = dim.select(col).filter(F.col(col).isNotNull()).distinct()
        missing = used.join(known, col, "left_anti")
        parts.append(missing.select(F.lit(col).alias("key_column"), F.col(col).cast("bigint").alias("key_value"),
                                    F.col("fact_rows").cast("bigint")))
    return _union_all(parts)


STAGING_REQUIRED = {c: "string" for c in RAW_COLUMNS} | {"file_name": "string", "processed_timestamp": "timestamp"}
FACT_INTEGER_COLUMNS = ["sales_key", "store", "date_key", "store_key", "item_key", "vendor_key",
                        "total_bottles_sold"]
_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType)


def schema_problems(spark: SparkSession, staged_schema: T.StructType, fact_schema: T.StructType) -> DataFrame:
    """table_name, column_name, problem ('missing' or 'wrong type'); no rows when both pass."""
    problems = []

    def check(table: str, schema: T.StructType, column: str, ok) -> None:
        if column not in schema.names:
            problems.append((table, column, "missing"))
        elif ok is not None and not ok(schema[column].dataType):
            problems.append((table, column, "wrong type"))

    for c, kind in STAGING_REQUIRED.items():
        ok = (lambda t: isinstance(t, T.StringType)) if kind == "string" else (
            lambda t: isinstance(t, _TIMESTAMP_TYPES))
        check("staged_lines", staged_schema, c, ok)
    for c in FACT_COLUMNS:
        ok = (lambda t: isinstance(t, _INTEGER_TYPES)) if c in FACT_INTEGER_COLUMNS else None
        check("sales_fact", fact_schema, c, ok)
    schema = "table_name string, column_name string, problem string"
    return spark.createDataFrame(problems, schema)


def validity_problems(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """dimension, natural_key, problem for broken type 2 validity of one dimension.

    Overlaps are found without pairing versions: versions are sorted by start
    within the key, and a version overlaps an earlier one exactly when it
    starts before the latest end (open = far future) among the earlier
    non-empty versions.
    """
    key = spec.natural
    rows = dim.filter(F.col(key).isNotNull())
    end = F.coalesce(F.col("end_date"), F.lit(FAR_FUTURE).cast("date"))
    non_empty = F.col("start_date") < end
    w = Window.partitionBy(key).orderBy("start_date", spec.surrogate).rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumns({
        "__prev_end": F.max(F.when(non_empty, end)).over(w),
        "__non_empty": non_empty,
        "__inverted": F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date")),
        "__mismatch": (F.col("is_active") & F.col("end_date").isNotNull())
                      | (~F.col("is_active") & F.col("end_date").isNull()),
    })
    per_key = marked.groupBy(key).agg(
        F.count(F.when(F.col("is_active"), 1)).alias("active"),
        F.max(F.coalesce(F.col("__non_empty") & (F.col("start_date") < F.col("__prev_end")),
                         F.lit(False))).alias("overlap"),
        F.max(F.col("__inverted")).alias("inverted"),
        F.max(F.col("__mismatch")).alias("flag_mismatch"),
    )
    problems = F.array_compact(F.array(
        F.when(F.col("active") == 0, F.lit("no_active")),
        F.when(F.col("active") > 1, F.lit("many_active")),
        F.when(F.col("overlap"), F.lit("overlap")),
        F.when(F.col("inverted"), F.lit("inverted")),
        F.when(F.col("flag_mismatch"), F.lit("flag_mismatch")),
    ))
    return per_key.select(F.lit(spec.name).alias("dimension"), F.col(key).cast("string").alias("natural_key"),
                          F.explode(problems).alias("problem"))


def dimension_validity(dims: dict[str, DataFrame]) -> DataFrame:
    return _union_all([validity_problems(dims[name], spec) for name, spec in SPECS.items()])


# ---------------------------------------------------------------- history

def attribute_changes(dim: DataFrame, spec: DimensionSpec, attribute: str) -> DataFrame:
    """Versions whose ``attribute`` differs (null-safe) from the previous version of the key."""
    w = Window.partitionBy(spec.natural).orderBy("start_date", spec.surrogate)
    with_prev = dim.withColumns({"__prev": F.lag(attribute).over(w),
                                 "__has_prev": F.lag(F.lit(1)).over(w).isNotNull()})
    return with_prev.filter(F.col("__has_prev") & ~F.col(attribute).eqNullSafe(F.col("__prev")))


def store_address_history(store_dim: DataFrame) -> DataFrame:
    changes = attribute_changes(store_dim, SPECS["store"], "address")
    return changes.select("store_id", F.col("start_date").alias("changed_on"),
                          F.col("__prev").alias("old_address"), F.col("address").alias("new_address"))


def item_cost_changes(item_dim: DataFrame) -> DataFrame:
    spec = SPECS["item"]
    w = Window.partitionBy(spec.natural).orderBy("start_date", spec.surrogate)
    with_prev = item_dim.withColumn("old_cost", F.lag("state_bottle_cost").over(w))
    changed = with_prev.filter(F.col("old_cost").isNotNull() & F.col("state_bottle_cost").isNotNull()
                               & (F.col("old_cost") != F.col("state_bottle_cost")))
    old, new = F.col("old_cost").cast("double"), F.col("state_bottle_cost").cast("double")
    return changed.select("itemno", F.col("start_date").alias("changed_on"), "old_cost",
                          F.col("state_bottle_cost").alias("new_cost"),
                          F.when(old != 0, (new - old) / old * 100).alias("pct_change"))


def effective_store_ranges(store_dim: DataFrame) -> DataFrame:
    """Disjoint day ranges on which each store version is the one valid version chosen.

    On a day covered by several versions the earliest start (then smallest
    key) wins.  A version therefore wins from the later of its start and the
    latest end of the versions sorted before it, up to its own end.
    """
    end = F.coalesce(F.col("end_date"), F.lit(FAR_FUTURE).cast("date"))
    w = Window.partitionBy("store_id").orderBy("start_date", "store_key").rowsBetween(Window.unboundedPreceding, -1)
    ranged = store_dim.withColumns({"__end": end, "__prev_end": F.max(end).over(w)})
    eff_start = F.greatest(F.col("start_date"), F.coalesce(F.col("__prev_end"), F.col("start_date")))
    return ranged.select("store_id", "store_key", "city", "county", eff_start.alias("eff_start"),
                         F.col("__end").alias("eff_end")).filter(F.col("eff_start") < F.col("eff_end"))


def facts_with_store_as_of_sale(facts: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Each fact with the store version valid on its sale date (null when none or no date)."""
    dates = broadcast_if_small(date_dim.filter(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.min("date").alias("sale_date")))
    dated = facts.select("sales_key", "store", "date_key").join(dates, "date_key", "left")
    ranges = broadcast_if_small(effective_store_ranges(store_dim.filter(F.col("store_id").isNotNull())))
    cond = ((dated["store"] == ranges["store_id"]) & (ranges["eff_start"] <= dated["sale_date"])
            & (dated["sale_date"] < ranges["eff_end"]))
    joined = dated.join(ranges, cond, "left")
    return joined.select("sales_key", "sale_date", F.col("store_key").alias("store_key_at_sale"),
                         F.col("city").alias("city_at_sale"))


def county_revenue_as_of_sale(facts: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Revenue and bottles per county and quarter, by the store version valid on each sale date.

    Facts without a known sale date are left out; facts whose store had no
    valid version that day count under a null county.
    """
    dates = broadcast_if_small(date_dim.filter(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.min("date").alias("sale_date")))
    dated = facts.select("store", "date_key", "revenue", "total_bottles_sold").join(dates, "date_key")
    ranges = broadcast_if_small(effective_store_ranges(store_dim.filter(F.col("store_id").isNotNull()))
                                .select("store_id", "county", "eff_start", "eff_end"))
    cond = ((dated["store"] == ranges["store_id"]) & (ranges["eff_start"] <= dated["sale_date"])
            & (dated["sale_date"] < ranges["eff_end"]))
    placed = dated.join(ranges, cond, "left")
    return placed.groupBy("county", F.year("sale_date").cast("bigint").alias("year"),
                          F.quarter("sale_date").cast("bigint").alias("quarter")).agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("total_bottles_sold").cast("bigint").alias("bottles"))
