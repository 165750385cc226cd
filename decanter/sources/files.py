"""Input files: listing, the processed-files ledger, CSV reading and staging.

File names compare case-sensitively: only names ending in '.csv' are sales
files, so '.CSV' and '.json' objects are skipped.  A file is known once its
base name or its path is in the ledger; content is not compared.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from decanter.functions import hash_key, null_if_token
from decanter.schemas import FILE_LEDGER, RAW_COLUMNS, REQUIRED_COLUMNS, STAGED_LINES

INPUT_PREFIX = "input/"


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def list_csv_files(listing: DataFrame, prefix: str = INPUT_PREFIX) -> DataFrame:
    """path, file_name, size_bytes of listed objects under ``prefix`` ending in '.csv'."""
    return listing.filter(F.col("path").startswith(prefix) & F.col("path").endswith(".csv")).select(
        "path", base_name("path").alias("file_name"), "size_bytes")


def ledger_names(ledger: DataFrame) -> DataFrame:
    """file_name, first_processed, entries per distinct non-null ledger name."""
    return ledger.filter(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.min("processed_timestamp").alias("first_processed"),
        F.count(F.lit(1)).cast("bigint").alias("entries"))


def new_files(csv_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose base name and path are both absent from the ledger."""
    known = ledger.filter(F.col("file_name").isNotNull()).select(F.col("file_name").alias("known")).distinct()
    by_name = csv_files.join(known, csv_files["file_name"] == known["known"], "left_anti")
    return by_name.join(known, by_name["path"] == known["known"], "left_anti").select("path", "file_name")


def ledger_rows(files: DataFrame, run_time: Column) -> DataFrame:
    """One ledger row per staged file: base name and run time."""
    return files.select(F.col("file_name"), run_time.cast("timestamp_ntz").alias("processed_timestamp")).select(
        *FILE_LEDGER.names)


# File lists up to this many entries are broadcast to the line scan.
BROADCAST_MAX_FILES = 1_000_000


def stage_lines(lines: DataFrame, files: DataFrame, run_time: Column, file_count: int | None = None) -> DataFrame:
    """Staged rows for the data lines of ``files``: null tokens to null, base name, run time.

    ``lines`` holds ``path``, ``line_id`` and the 24 raw columns.  The file
    list (one row per file) is broadcast when ``file_count`` proves it small.
    """
    names = files.select("path", "file_name")
    if file_count is not None and file_count <= BROADCAST_MAX_FILES:
        names = F.broadcast(names)
    chosen = lines.join(names, "path")
    return chosen.select(
        "line_id", *[null_if_token(c).alias(c) for c in RAW_COLUMNS],
        F.col("file_name"), run_time.cast("timestamp_ntz").alias("processed_timestamp"),
    ).select(*STAGED_LINES.names)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Objects of a folder as (path, file_name, size_bytes, landed_at), without reading content.

    ``path`` is relative to ``folder``'s parent, e.g. 'input/x.csv'.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return relative_listing(listing.select("path", "length", "modificationTime"), folder)


def relative_listing(files: DataFrame, folder: str) -> DataFrame:
    """Normalize a binaryFile-style listing to (path, file_name, size_bytes, landed_at)."""
    return files.select(
        _relative(F.col("path"), folder).alias("path"), base_name("path").alias("file_name"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"))


def _relative(path: Column, folder: str) -> Column:
    """``path`` from ``folder``'s own name on."""
    parent = re.sub("^file:/+", "/", folder.rstrip("/")).rsplit("/", 1)[0] + "/"
    return F.regexp_replace(F.regexp_replace(path, "^file:/+", "/"), "^" + re.escape(parent), "")


def _source_path() -> Column:
    """The file a row was read from, as the listing writes it: not percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _exact(path: str) -> str:
    """``path`` with the characters escaped that file patterns give a meaning to."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class MissingColumnsError(ValueError):
    """Raised when an input file lacks columns that every sales line needs."""


def _by_header(spark: SparkSession, paths: list[str], folder: str) -> dict[str, list[str]]:
    """Header line -> its files; files without any text are left out."""
    key = REQUIRED_COLUMNS[0]
    header = F.struct(F.monotonically_increasing_id().alias("at"), "value")
    found = (spark.read.text([_exact(p) for p in paths]).where("value <> ''")
             .select(_relative(_source_path(), folder).alias("path"),
                     F.when(F.col("value").contains(key), header).alias("header"))
             .groupBy("path").agg(F.min("header").alias("header")))
    parent = folder.rstrip("/").rsplit("/", 1)[0]
    groups: dict[str, list[str]] = {}
    for path, value in found.select("path", "header.value").collect():  # one short line per new file
        if value is None:
            raise MissingColumnsError(f"{path} has no column {key}")
        groups.setdefault(value, []).append(f"{parent}/{path}")
    return groups


def read_csv_lines(spark: SparkSession, paths: list[str], folder: str,
                   required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Read headered sales CSV files as text, bound by header name.

    Returns ``path`` (relative like the listing), ``line_id`` and the 24 raw
    columns.  A file that carries a ``line_id`` column (as exported staging
    files do) keeps it; otherwise the id is a stable hash of the path and the
    line's position in its file, whatever else is read with it.  ``multiLine``
    honours quoted line breaks, which keeps each file in one task.  Optional
    columns may be absent and are null then; without one of the ``required``,
    :class:`MissingColumnsError` is raised.
    """
    cols = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    out = spark.createDataFrame([], f"path string, line_id bigint, {cols}")
    for header, group in _by_header(spark, paths, folder).items() if paths else []:
        names = [name or f"_c{i}" for i, name in enumerate(next(csv.reader([header.lstrip("\ufeff")])))]
        raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("mode", "PERMISSIVE").schema(StructType([StructField(n, StringType()) for n in names]))
               .csv([_exact(p) for p in group]))
        missing = [c for c in required if c not in raw.columns]
        if missing:
            raise MissingColumnsError(f"{group[0]} has no column {', '.join(missing)}")
        lines = raw.withColumns({
            "path": _relative(_source_path(), folder), "__at": F.monotonically_increasing_id(),
            **{c: F.lit(None).cast("string") for c in RAW_COLUMNS if c not in raw.columns}})
        if "line_id" in raw.columns:
            line_id = F.col("line_id").cast("bigint")
        else:
            lines = lines.withColumn("__row", F.row_number().over(Window.partitionBy("path").orderBy("__at")))
            line_id = hash_key("path", "__row", tag="line")
        out = out.unionByName(lines.select("path", line_id.alias("line_id"), *RAW_COLUMNS))
    return out


def read_leading_columns(spark: SparkSession, path: str | list[str], columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """The first columns of headered CSV files as text, named ``columns`` whatever their headers say.

    Further columns may differ from file to file in number, name and content.
    Empty fields and missing-value tokens become null; other text stays as written.
    """
    lines = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .option("enforceSchema", True).option("recursiveFileLookup", True)
             .schema(StructType([StructField(c, StringType()) for c in columns])).csv(path))
    return lines.select(*[null_if_token(c).alias(c) for c in columns])
