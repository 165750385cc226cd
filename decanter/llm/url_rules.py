"""Allow and block rules for URLs, matched through hashed URL expressions.

A URL expands into host-suffix and path-prefix expressions, one for each shape
(number of host labels, path length) that some rule has.  Expressions meet the
rules on a short hash prefix; the full digest then confirms the match, and the
longest confirmed rule decides.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.operators.joins import broadcast_if_small

PREFIX_HEX_DIGITS = 8


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: str) -> Column:
    """Text between the first ``://`` and the next ``/ ? #``; '' without ``://`` or for null."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: str) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains when the URL's path starts with the rule's path.  The longest
    rule text wins; of equally long ones ``block`` wins, then the later text.  URLs without a
    fitting rule get a null ``rule`` and the ``default`` verdict, null and
    malformed URLs included.  Rules with a null or empty host never fit.
    Input columns of the added names are replaced.
    """
    rules = rules.where("host <> '' and path is not null").select(
        _ascii_lower(F.col("host")).alias("host"), "path", "verdict").distinct()
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct()
    # At most one shape per label count and path length, however many rules there are.
    shapes = F.from_json(F.lit(json.dumps([row.asDict() for row in shapes.collect()])), "array<struct<labels: int, chars: int>>")
    known = rules.select(
        F.substring(_digest(F.col("host"), F.col("path")), 1, PREFIX_HEX_DIGITS).alias("short"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(F.length(F.concat("host", "path")).alias("chars"), (F.col("verdict") == "block").alias("blocks"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("match"))

    plain = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url])
    parts = plain.withColumns({"__host": url_host(url), "__path": url_path(url)})
    distinct = parts.select(F.col("__host").alias("host"), F.col("__path").alias("path")).where("host <> ''").distinct()
    expressions = distinct.select(
        "host", "path", F.size(F.split("host", r"\.")).alias("labels"), F.explode(shapes).alias("shape")).where(
        "shape.labels <= labels and shape.chars <= length(path)").withColumn("digest", _digest(
            F.expr("substring_index(host, '.', -shape.labels)"), F.expr("left(path, shape.chars)")))
    matches = (expressions.withColumn("short", F.substring("digest", 1, PREFIX_HEX_DIGITS))
               .join(broadcast_if_small(known), "short").where("digest = rule_digest")
               .groupBy(F.col("host").alias("__host"), F.col("path").alias("__path"))
               .agg(F.max("match").alias("__match")))
    return parts.join(matches, ["__host", "__path"], "left").select(
        *[F.col(f"`{c}`") for c in plain.columns], F.col("__host").alias("host"), F.col("__path").alias("path"),
        F.col("__match.rule").alias("rule"), F.coalesce("__match.verdict", F.lit(default)).alias("verdict"))
