"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import new_work_dir


def stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written as Parquet to the new folder ``path`` and read from there."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Each pass moves every node to the smallest neighbour of its smallest
    neighbour, and the links with them, until no link is left.  Moves stay
    within a component and its smallest node never moves.  Nodes named by hashes
    need few passes.  No pass gathers a node's links in one place.
    """
    folder = new_work_dir(links.sparkSession, "components")
    edges = stored(links.where("a <> b").select("a", "b").distinct(), f"{folder}/edges")
    result, passes = None, 0
    while result is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select(
            "node", F.least("node", "to").alias("to"))
        ahead = nearest.select(F.col("node").alias("to"), F.col("to").alias("next"))
        moves = stored(nearest.join(ahead, "to").select("node", F.col("next").alias("to")), f"{folder}/moves-{passes}")
        left, right = (moves.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b"))
        edges = stored(edges.join(left, "a").join(right, "b").select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).where("a <> b").distinct(),
            f"{folder}/edges-{passes}")
        if result is None:
            result = moves
        else:
            later = moves.select(F.col("node").alias("to"), F.col("to").alias("last"))
            result = result.join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
        passes += 1
    return stored(result.withColumnRenamed("to", "component"), f"{folder}/components")
