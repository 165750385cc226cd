"""Reading warehouse tables stored as Parquet under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` and cast it to its declared schema.

    Columns are selected by name in declared order, so a file written with
    another column order binds correctly; extra columns are dropped.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table exactly as stored (used by schema audits)."""
    return spark.read.parquet(table_path(root, name))


def spread_if_few_splits(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster's parallelism.

    A small table stored as one file (one row group) is read by one task,
    and all work before the first exchange then runs there.  Large inputs
    already have many splits and are returned untouched, so this never adds
    an exchange at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
