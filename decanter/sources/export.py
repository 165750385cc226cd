"""Writing tables as files: headered CSV and clustered Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from decanter.schemas import RAW_COLUMNS

EXPORT_COLUMNS = ["line_id", *RAW_COLUMNS, "file_name"]

# A file with quoted line breaks is read by one task, so no file holds more rows than this.
FILE_ROWS = 100_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Headered CSV into a new folder; fields holding commas, quotes or line breaks are quoted.

    Nulls are written as empty fields and empty text as a quoted empty field,
    so the two stay apart when read back.
    """
    (df.write.mode("errorifexists").option("maxRecordsPerFile", FILE_ROWS).option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", None).option("emptyValue", '""').csv(folder))


# Unquoted empty fields are read as this marker, which Spark then turns into
# null, while a quoted empty field stays empty text.
NULL_MARKER = "\u0000"


def read_csv_text(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read headered CSV back as text, honouring quotes and quoted line breaks."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARKER).csv(folder))


def export_staged_csv(staged: DataFrame, folder: str) -> DataFrame:
    """Write staged lines (line_id, raw columns, file_name) as CSV and read them back as text."""
    write_csv(staged.select(*EXPORT_COLUMNS), folder)
    return read_csv_text(staged.sparkSession, folder, EXPORT_COLUMNS)


FACT_CLUSTER_KEYS = ["date_key", "store_key", "item_key", "vendor_key"]


def cluster_facts(facts: DataFrame, folder: str, keys: list[str] = FACT_CLUSTER_KEYS,
                  partitions: int | None = None) -> DataFrame:
    """Rewrite facts range-partitioned and sorted by the dimension keys; no row changes.

    Range partitioning gives each file a narrow key range and sorting within
    it tightens the Parquet row-group statistics, so filters on these keys
    skip most files and row groups.
    """
    n = partitions or int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = facts.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    laid_out.write.mode("errorifexists").parquet(folder)
    return facts.sparkSession.read.parquet(folder)

