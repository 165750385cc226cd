"""Numeric parsing, coercion and the two rounding rules of the load.

Two rounding rules exist and neither is Spark's ``round`` or ``bround``:

* ratios are scaled by 100, rounded half to even on the double, and scaled back
  (:func:`round2`);
* stored decimals take the two-place value nearest the double's exact binary
  value, so 2.675 becomes 2.67 and 0.125 becomes 0.12 (:func:`to_decimal_exact`).
  ``format_number(x, '0.00')`` formats the exact binary value with half-even
  rounding, which is exactly that rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with at most one point, optional
# exponent, surrounding blanks allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Digits of an amount that is summed rather than stored: no plausible one is too large.
SUM_PRECISION = 28


def parse_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number is null.

    '$12.30', 'NA' and '1d' are null, '750.0' is 750.  Infinity and NaN never
    come out: values too large for a double are null as well.
    """
    return finite(read_number(c))


def read_number(c: Column | str) -> Column:
    """As :func:`parse_number`, but infinite when too large for a double."""
    c = _col(c)
    # The pattern admits no NaN or Infinity text; the cast trims the blanks it allows.
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def finite(value: Column | str) -> Column:
    """A double, or null when it is infinite."""
    value = _col(value)
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def coerce_int(c: Column | str, default: int | None = -1) -> Column:
    """Lenient integer: a parsed number truncated toward zero, else ``default``."""
    as_long = parse_number(c).try_cast("bigint")
    return as_long if default is None else F.coalesce(as_long, F.lit(default).cast("bigint"))


def whole_number(c: Column | str) -> Column:
    """A parsed number that has no fraction, as bigint; null otherwise."""
    value = parse_number(c)
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def round2(c: Column | str) -> Column:
    """Scale by 100, round half to even, scale back (ratios and sizes)."""
    return F.rint(_col(c) * 100) / 100


def to_decimal_exact(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """The two-place decimal nearest the double's exact value; null if it does not fit."""
    pattern = "0." + "0" * scale if scale else "0"
    text = F.call_function("format_number", _col(c), F.lit(pattern))
    return text.try_cast(f"decimal({precision},{scale})")


def to_money(c: Column | str, default: float | None = -1.0, precision: int = 10) -> Column:
    """Null becomes ``default`` (-1.00 marks an unparsable input), then :func:`to_decimal_exact`."""
    c = _col(c)
    filled = c if default is None else F.coalesce(c, F.lit(float(default)))
    return to_decimal_exact(filled, precision)
