"""Jobs over the staging table: profiling, de-duplication and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import cleaning, dedup, ordering, reports
from decanter.sources.tables import read_table, spread_if_few_splits


def staged(spark: SparkSession, root: str) -> DataFrame:
    """The staging table under ``root`` (spread over the cluster when it has few splits)."""
    return spread_if_few_splits(read_table(spark, root, "staged_lines"))


def clean(spark: SparkSession, root: str) -> DataFrame:
    """All staged lines cleaned as one batch."""
    return cleaning.clean_lines(staged(spark, root))


def clean_staged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean all staged lines as one batch."""
    return clean(spark, root)


def drop_superseded_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept after removing the first occurrence of every repeated business key."""
    return dedup.drop_superseded(staged(spark, root)).select("line_id", "invoice_line_no", "store")


def first_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The first staged line of each business key, in staging order."""
    return dedup.first_row_per_key(staged(spark, root))


def key_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every staged line whose business key repeats, with the key's number of occurrences."""
    return dedup.key_duplicates(staged(spark, root))


def later_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Second and later lines of each business key with their rank; they are treated as updates of the first."""
    return dedup.later_occurrences(staged(spark, root))


def exact_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines whose 24 raw values equal another line's, with the size of their copy group."""
    return dedup.exact_duplicates(staged(spark, root))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct combination of the 24 raw values."""
    return dedup.distinct_rows(staged(spark, root))


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of whole-line copies and repeated business keys."""
    return dedup.duplicate_summary(staged(spark, root))


def latest_row_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Per store text, the address attributes of its last clean line, which feed the store dimension."""
    return cleaning.latest_store_rows(clean(spark, root))


def typed_line_values(spark: SparkSession, root: str) -> DataFrame:
    """Each line's sale date, integers and money as the fact load coerces them, with validity flags."""
    return cleaning.typed_values(staged(spark, root))


def rows_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Profiling: lines missing at least one raw value, with how many they miss."""
    return cleaning.rows_with_nulls(staged(spark, root))


def drop_missing_measures(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose six price and sale values are all present (parseable or not)."""
    return cleaning.drop_missing_measures(staged(spark, root)).select("line_id")


def lines_all_above_one(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines whose eight numeric values are all strictly above 1 (a profiling filter)."""
    return cleaning.lines_all_above(clean(spark, root)).select("line_id")


def lines_all_below_one(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines whose eight numeric values are all strictly below 1 (a profiling check)."""
    return cleaning.lines_all_below(clean(spark, root)).select("line_id")


def invoice_line_lookup(spark: SparkSession, root: str, invoice: str | None = None,
                        store: str | None = None) -> DataFrame:
    """All staged lines of one invoice line number.

    Without an explicit invoice, the most repeated invoice line number of the
    table is looked up (found by an aggregate), which is what an analyst
    checking re-sent lines starts from.
    """
    lines = staged(spark, root)
    if invoice is None:
        top = (lines.filter(F.col("invoice_line_no").isNotNull())
               .groupBy("invoice_line_no").count()
               .orderBy(F.desc("count"), F.asc("invoice_line_no")).limit(1).collect())
        if not top:
            return lines.select("line_id", "store", "file_name", "processed_timestamp").limit(0)
        invoice = top[0][0]
    return cleaning.lookup_invoice(lines, invoice, store).select(
        "line_id", "store", "file_name", "processed_timestamp")


def first_n_lines(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    """The first ``n`` staged lines in staging order, as a profiling sample reads them."""
    return ordering.first_n(staged(spark, root).select("line_id", "processed_timestamp", "file_name"), n).select(
        "line_id")


def last_n_lines(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    """The last ``n`` staged lines in staging order."""
    return ordering.last_n(staged(spark, root).select("line_id", "processed_timestamp", "file_name"), n).select(
        "line_id")


def late_arriving_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dated more than 31 days before the day they were staged, with how late they are."""
    return cleaning.late_lines(staged(spark, root))


def quarterly_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Profit and bottles per quarter over all staged lines cleaned as one batch."""
    return reports.quarterly_profit(clean(spark, root))


def sales_line_measures(spark: SparkSession, root: str) -> DataFrame:
    """The eight sales measures of every clean line, in double arithmetic."""
    from decanter.functions.measures import MEASURES, sales_measures
    return sales_measures(clean(spark, root)).select("line_id", *MEASURES)


def split_feed_batches(spark: SparkSession, root: str, size: int = 100_000, first: int = 11,
                       last: int = 14) -> DataFrame:
    """Staged lines cut into numbered batches of ``size`` in staging order, batches first..last."""
    narrow = staged(spark, root).select("line_id", "processed_timestamp", "file_name")
    return ordering.split_batches(narrow, size, first, last).select("line_id", "batch", "position")
