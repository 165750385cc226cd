"""Work on whole staging tables is dealt out in small parts."""

from __future__ import annotations

from pyspark.sql import functions as F
from decanter.operators import dedup
from decanter.sources import export


def test_copies_meet_without_moving_their_values(spark):
    # Made-up lines; the values of 1 and 2 are equal, those of the others only read alike.
    lines = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (3, None, "a"), (4, "a", ""), (5, "a-", None), (6, "1:a", "b"), (7, "1:", "ab")],
        "line_id long, x string, y string")
    found = dedup.exact_duplicates(lines, ["x", "y"])
    assert sorted(found.collect()) == [(1, 2), (2, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(digest" in plan and "hashpartitioning(x" not in plan


def test_exported_files_are_small_and_read_back_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "FILE_ROWS", 10)
    lines = spark.range(95).coalesce(1).select(
        F.col("id").alias("line_id"), *[F.lit("two\nlines").alias(c) for c in export.EXPORT_COLUMNS[1:]])
    back = export.export_staged_csv(lines, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 10
    assert back.exceptAll(lines.withColumn("line_id", F.col("line_id").cast("string"))).isEmpty() and back.count() == 95
