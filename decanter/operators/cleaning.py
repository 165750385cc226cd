"""Cleaning staged lines and the profiling filters around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions import (
    coerce_int, is_missing, looks_decimal, looks_integer, null_if_token, parse_date,
    parse_number, to_money,
)
from decanter.functions.numbers import finite, read_number
from decanter.operators.dedup import drop_superseded, flag_superseded
from decanter.schemas import (
    BUSINESS_KEY, DROPPED_COLUMNS, FILL_UNKNOWN, MEASURE_COLUMNS, PROFILE_NUMERIC_COLUMNS, RAW_COLUMNS,
    REQUIRED_COLUMNS, STAGING_ORDER, UNKNOWN,
)

CLEAN_COLUMNS = (
    ["line_id"] + [c for c in RAW_COLUMNS if c not in DROPPED_COLUMNS] + ["file_name", "processed_timestamp"]
)


def normalize_tokens(lines: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Raw values that are empty or a null token ('NA', 'N/A', 'null', ...) become null."""
    return lines.withColumns({c: null_if_token(c) for c in columns})


def clean_lines(staged: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Clean one batch of staged lines.

    In order: null tokens become null; the first line of each repeated
    business key is dropped; ``store_location`` is dropped; missing
    descriptive values become 'Unknown'; lines missing any other raw value are
    dropped; ``date`` is parsed (unparsable text gives null, the line stays);
    the six price and sale columns are parsed as numbers (non-numbers give
    null).  Other text is kept as sent.  ``within`` names columns that split
    the lines into separate batches (e.g. a run day), each de-duplicated on
    its own.
    """
    tokens = normalize_tokens(staged)
    kept = drop_superseded(tokens, keys=[*(within or []), *BUSINESS_KEY])
    filled = kept.drop(*DROPPED_COLUMNS).fillna(UNKNOWN, subset=FILL_UNKNOWN)
    complete = filled.dropna(how="any", subset=REQUIRED_COLUMNS)
    return _typed(complete).select(*CLEAN_COLUMNS, *(within or []))


def _typed(lines: DataFrame) -> DataFrame:
    # In two steps, so that each text is read once.
    read = lines.withColumns({"date": parse_date("date"), **{c: read_number(c) for c in MEASURE_COLUMNS}})
    return read.withColumns({c: finite(c) for c in MEASURE_COLUMNS})


def annotate_lines(staged: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Every staged line with the cleaning decisions instead of filtering.

    Adds ``superseded`` (first of a repeated business key) and ``incomplete``
    (a required value missing), and the cleaned values of
    :func:`clean_lines`; filtering on both flags gives exactly the clean lines.
    ``within`` names columns that split the lines into separate batches.
    """
    filled = normalize_tokens(staged).drop(*DROPPED_COLUMNS).fillna(UNKNOWN, subset=FILL_UNKNOWN)
    incomplete = None
    for c in REQUIRED_COLUMNS:
        term = F.col(c).isNull()
        incomplete = term if incomplete is None else incomplete | term
    # Neither filling nor parsing touches the business key.
    typed = _typed(filled.withColumn("incomplete", incomplete))
    return flag_superseded(typed, [*(within or []), *BUSINESS_KEY]).select(
        *CLEAN_COLUMNS, *(within or []), "superseded", "incomplete")


def rows_with_nulls(staged: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """line_id and ``missing`` (count of missing raw values) of lines missing any."""
    missing = sum((is_missing(c).cast("int") for c in columns), F.lit(0))
    return staged.select("line_id", missing.alias("missing")).filter(F.col("missing") > 0)


def drop_missing_measures(staged: DataFrame, columns: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Lines whose price and sale values are all present (parseable or not)."""
    present = None
    for c in columns:
        term = ~is_missing(c)
        present = term if present is None else present & term
    return staged.filter(present)


def _all_numeric(lines: DataFrame, compare) -> DataFrame:
    cond = None
    types = dict(lines.dtypes)
    for c in PROFILE_NUMERIC_COLUMNS:
        # Clean lines carry the six measures already parsed; text columns are parsed here.
        value = parse_number(c) if types[c] == "string" else F.col(c).cast("double")
        term = F.coalesce(compare(value), F.lit(False))
        cond = term if cond is None else cond & term
    return lines.filter(cond)


def lines_all_above(clean: DataFrame, bound: float = 1.0) -> DataFrame:
    """Clean lines whose eight numeric values are all strictly above ``bound``; null fails."""
    return _all_numeric(clean, lambda v: v > bound)


def lines_all_below(clean: DataFrame, bound: float = 1.0) -> DataFrame:
    """Clean lines whose eight numeric values are all strictly below ``bound``; null fails."""
    return _all_numeric(clean, lambda v: v < bound)


def typed_values(staged: DataFrame) -> DataFrame:
    """Each line's date, integers and money as the fact load coerces them, with validity flags."""
    return staged.select(
        "line_id",
        parse_date("date").alias("sale_date"),
        coerce_int("store").alias("store_no"),
        coerce_int("sale_bottles").alias("bottles"),
        to_money(parse_number("sale_dollars")).alias("dollars"),
        to_money(parse_number("state_bottle_cost")).alias("cost"),
        looks_integer("store").alias("store_is_integer"),
        looks_decimal("state_bottle_cost").alias("cost_is_decimal"),
    )


def lookup_invoice(staged: DataFrame, invoice: str, store: str | None = None) -> DataFrame:
    """All lines of one invoice line number, optionally within one store (exact text)."""
    cond = F.col("invoice_line_no") == F.lit(invoice)
    if store is not None:
        cond = cond & (F.col("store") == F.lit(store))
    return staged.filter(cond)


def late_lines(staged: DataFrame, grace_days: int = 31) -> DataFrame:
    """Lines dated more than ``grace_days`` before the day they were staged."""
    dated = staged.select(
        "line_id",
        parse_date("date").alias("sale_date"),
        F.to_date("processed_timestamp").alias("staged_on"),
    )
    return dated.withColumn("days_late", F.datediff("staged_on", "sale_date").cast("int")).filter(
        F.col("days_late") > grace_days)


def last_row_per_key(clean: DataFrame, key: str, columns: list[str],
                     order: list[str] = STAGING_ORDER, within: list[str] | None = None) -> DataFrame:
    """The values of the last line of each ``key`` in ``order`` (one aggregate).

    ``within`` names columns that split the lines into separate batches, each
    with a last line of its own.

    ``max`` over a struct led by the order columns picks the last line; the
    aggregate combines map-side, so a store with a large share of the lines
    is reduced before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in columns])
    last = clean.groupBy(*(within or []), key).agg(F.max(payload).alias("__last"))
    return last.select(*(within or []), key, *[F.col("__last").getField(f"v_{c}").alias(c) for c in columns])


def latest_store_rows(clean: DataFrame) -> DataFrame:
    """Per store text: address, city, zipcode, county_number, county and line_id of its last line."""
    return last_row_per_key(clean, "store", ["address", "city", "zipcode", "county_number", "county", "line_id"])
