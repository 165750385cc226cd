"""Column expressions: parsing, coercion, rounding, calendar parts and measures.

Every function returns a native Spark ``Column``, so the expressions stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from decanter.functions.dates import calendar_parts, date_key, parse_date, quarter_label, weekday_name
from decanter.functions.numbers import (
    coerce_int,
    parse_number,
    round2,
    to_decimal_exact,
    to_money,
    whole_number,
)
from decanter.functions.text import looks_decimal, looks_integer, null_if_token, is_missing
from decanter.functions.measures import MEASURES, sales_measures
from decanter.functions.keys import hash_key

__all__ = [
    "MEASURES", "calendar_parts", "coerce_int", "date_key", "hash_key", "is_missing",
    "looks_decimal", "looks_integer", "null_if_token", "parse_date", "parse_number",
    "quarter_label", "round2", "sales_measures", "to_decimal_exact", "to_money",
    "weekday_name", "whole_number",
]
