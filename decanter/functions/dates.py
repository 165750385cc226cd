"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale-date formats, tried in order: ISO first, then US month/day/year.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

# A loose shape per format: text of another shape is not handed to the parser,
# whose failures are costly; the parser still decides what is valid.
_SHAPES = {"yyyy-MM-dd": r"^[0-9]+-[0-9]+-[0-9]+$", "M/d/yyyy": r"^[0-9]+/[0-9]+/[0-9]+$"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Text to date by the first format that parses it strictly; else null."""
    c = _col(c)
    parsed = []
    for f in formats:
        attempt = F.try_to_date(c, f)
        parsed.append(F.when(c.rlike(_SHAPES[f]), attempt) if f in _SHAPES else attempt)
    return F.coalesce(*parsed)


def date_key(d: Column | str) -> Column:
    """yyyymmdd as a bigint."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def weekday_name(d: Column | str) -> Column:
    """Full English day name, e.g. 'Thursday'."""
    return F.date_format(_col(d), "EEEE")


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """Text such as '2023-Q4'; null when either part is null."""
    y, q = _col(year), _col(quarter)
    return F.when(y.isNotNull() & q.isNotNull(), F.format_string("%d-Q%d", y, q))


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """date_key, year, month, day, quarter (bigint) and weekday of a date column."""
    d = _col(d)
    return {
        "date_key": date_key(d),
        "year": F.year(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "day": F.dayofmonth(d).cast("bigint"),
        "quarter": F.quarter(d).cast("bigint"),
        "weekday": weekday_name(d),
    }
