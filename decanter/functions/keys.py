"""Stable 64-bit surrogate keys.

Ids that are unique already are mixed reversibly, so their keys are unique too.
Other keys are hashes: such a key is the first 15 hex digits of an MD5 digest, read as a non-negative
bigint.  It depends only on its inputs, so retries and reruns give equal keys,
and it is never -1 or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*parts: Column | str, tag: str = "") -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws("\u001f", F.lit(tag), *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def mixed_id(c: Column | str) -> Column:
    """A bigint spread over the whole 64-bit range; each step can be undone, so no two ids share a key."""
    x = F.col(c) if isinstance(c, str) else c
    x = x.bitwiseXOR(F.shiftleft(x, 13))
    x = x.bitwiseXOR(F.shiftrightunsigned(x, 7))
    return x.bitwiseXOR(F.shiftleft(x, 17))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the exact values of ``columns``: equal rows, null equal to null, share one and others don't."""
    # The length before each value keeps neighbouring values apart.
    text = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.unhex(F.sha2(F.concat(*parts), 256))
