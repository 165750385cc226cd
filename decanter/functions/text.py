"""Text predicates over raw feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from decanter.schemas import NULL_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a raw value is null, empty, or one of the feed's null tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """The value, or null when it is missing by :func:`is_missing`."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)  # a null is in no list, nor outside one


def looks_integer(c: Column | str) -> Column:
    """Non-null and all ASCII digits once every '-' is removed; never null."""
    c = _col(c)
    return F.coalesce(F.regexp_replace(c, "-", "").rlike(r"^[0-9]+\z"), F.lit(False))


def looks_decimal(c: Column | str) -> Column:
    """Non-null and all ASCII digits once the first '.' and the first '-' are removed."""
    c = _col(c)
    no_point = F.regexp_replace(c, r"^([^.]*)\.", "$1")
    no_sign = F.regexp_replace(no_point, "^([^-]*)-", "$1")
    return F.coalesce(no_sign.rlike(r"^[0-9]+\z"), F.lit(False))
