"""Packing the small fact files that frequent loads leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.plans.warehouse import Warehouse

TARGET_BYTES = 128 << 20


def file_sizes(spark: SparkSession, folders: list[str]) -> DataFrame:
    """path and length of the Parquet files below ``folders``, listed without reading them."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
            .load(folders).select("path", "length"))


def _packed(spark: SparkSession, folders: list[str], target: int) -> tuple[bool, int]:
    """Whether at most one file is under half the target and none over twice, and the bytes in all."""
    size = F.col("length")
    small, large, total = file_sizes(spark, folders).agg(
        F.count_if(size < target / 2), F.count_if(size > 2 * target), F.sum(size)).first()
    return small <= 1 and large == 0, total or 0


def compact_facts(wh: Warehouse, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Pack the fact table into files of about ``target_bytes``; returns the table, which keeps every row.

    Readers find the old files until the packed ones are complete, and those
    after.  A packed table is left alone.  Old files stay, as readers may still
    be on them.
    """
    folders = wh.fact_folders()
    done, total = _packed(wh.spark, folders, target_bytes) if folders else (True, 0)
    if not done:
        facts, tried = wh.facts(), set()
        # Packed rows compress better, so their size shows only once they are written.
        while not done and (files := max(1, round(total / target_bytes))) not in tried:
            tried.add(files)
            done, total = _packed(wh.spark, [wh.write_replacement("sales_fact", facts.repartition(files))], target_bytes)
        wh.commit_replacements(["sales_fact"])
    return wh.facts()
