"""Table schemas and column groups of the sales warehouse."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# The 24 text columns of a sales CSV file, in file order.
RAW_COLUMNS = [
    "invoice_line_no", "date", "store", "name", "address", "city", "zipcode",
    "store_location", "county_number", "county", "category", "category_name",
    "vendor_no", "vendor_name", "itemno", "im_desc", "pack", "bottle_volume_ml",
    "state_bottle_cost", "state_bottle_retail", "sale_bottles", "sale_dollars",
    "sale_liters", "sale_gallons",
]

# Business key of an invoice line; it repeats when a line is re-sent.
BUSINESS_KEY = ["invoice_line_no", "store"]

# Staging order: lines are ordered by these columns, ascending.
STAGING_ORDER = ["processed_timestamp", "file_name", "line_id"]

# Text that the feed uses for "no value"; such cells are read as null.
NULL_TOKENS = ["", "NA", "N/A", "null", "NULL", "NaN", "nan", "n/a", "None", "#N/A", "<NA>"]

# Descriptive columns whose nulls become 'Unknown' during cleaning.
FILL_UNKNOWN = ["address", "city", "zipcode", "county_number", "county", "category", "category_name"]

# Columns that are dropped before null handling (the store's map point).
DROPPED_COLUMNS = ["store_location"]

# Columns that must be present for a line to survive cleaning.
REQUIRED_COLUMNS = [c for c in RAW_COLUMNS if c not in FILL_UNKNOWN + DROPPED_COLUMNS]

# Price and sale columns parsed as numbers during cleaning.
MEASURE_COLUMNS = [
    "state_bottle_cost", "state_bottle_retail", "sale_bottles", "sale_dollars",
    "sale_liters", "sale_gallons",
]

# The numeric columns the profiling filters look at.
PROFILE_NUMERIC_COLUMNS = ["pack", "bottle_volume_ml"] + MEASURE_COLUMNS

UNKNOWN = "Unknown"

# Largest magnitude a decimal(10,2) column can hold.
MONEY_LIMIT = 99_999_999.99


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "decimal(10,2)": T.DecimalType(10, 2),
    "decimal(5,2)": T.DecimalType(5, 2), "decimal(20,2)": T.DecimalType(20, 2),
}


def _fields(spec: str) -> T.StructType:
    """A schema from 'name type, name type, ...' (types from the table above)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW_DDL = ", ".join(f"{c} string" for c in RAW_COLUMNS)

STAGED_LINES = _fields(f"line_id bigint, {RAW_DDL}, file_name string, processed_timestamp timestamp_ntz")

LANDED_LINES = _fields(f"line_id bigint, path string, line_no bigint, {RAW_DDL}")

LANDED_FILES = _fields(
    "object_id bigint, path string, file_name string, size_bytes bigint, landed_at timestamp_ntz"
)

FILE_LEDGER = _fields("file_name string, processed_timestamp timestamp_ntz")

VALIDITY_DDL = "start_date date, end_date date, is_active boolean"

STORE_DIM = _fields(
    "store_key bigint, store_id bigint, address string, city string, zipcode string, "
    f"county_number string, county string, {VALIDITY_DDL}"
)

ITEM_DIM = _fields(
    "item_key bigint, itemno string, im_desc string, category string, category_name string, "
    "pack double, bottle_volume_ml double, state_bottle_cost decimal(10,2), "
    f"state_bottle_retail decimal(10,2), {VALIDITY_DDL}"
)

VENDOR_DIM = _fields(f"vendor_key bigint, vendor_no string, vendor_name string, {VALIDITY_DDL}")

DATE_DIM = _fields(
    "date_key bigint, date date, year bigint, month bigint, day bigint, quarter bigint, weekday string"
)

SALES_FACT = _fields(
    "sales_key bigint, invoice_line_no string, store bigint, date_key bigint, store_key bigint, "
    "item_key bigint, vendor_key bigint, revenue decimal(10,2), profit decimal(10,2), "
    "cost decimal(10,2), total_bottles_sold bigint, total_volume_sold_in_liters decimal(10,2), "
    "profit_margin decimal(5,2), average_bottle_price decimal(10,2), "
    "volume_per_bottle_sold decimal(10,2), processed_timestamp timestamp_ntz"
)

FACT_COLUMNS = [f.name for f in SALES_FACT.fields]

# Decimal(10,2) measures of a fact row.
FACT_MONEY_COLUMNS = [
    "revenue", "profit", "cost", "total_volume_sold_in_liters",
    "average_bottle_price", "volume_per_bottle_sold",
]

TABLES = {
    "staged_lines": STAGED_LINES,
    "landed_lines": LANDED_LINES,
    "landed_files": LANDED_FILES,
    "file_ledger": FILE_LEDGER,
    "store_dim": STORE_DIM,
    "item_dim": ITEM_DIM,
    "vendor_dim": VENDOR_DIM,
    "date_dim": DATE_DIM,
    "sales_fact": SALES_FACT,
}
