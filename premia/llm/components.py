"""Connected components of a large graph by alternating star contractions.

Each round links every node to the smallest node near it, first among its larger
neighbours, then among its smaller ones, until only stars are left.  All steps are joins
and partial aggregates, so a node with very many links is no task's burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every linked node that
    isn't a root itself, from ``edges`` with the columns ``node`` and ``root`` in any order."""
    now = materialize(edges.filter("node <> root").select("node", "root").distinct())
    before = None
    while (after := _state(now)) != before:
        before = after
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        down = large.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).filter("node <> root")
        least = down.groupBy("node").agg(F.min("root").alias("least"))
        small = down.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select("node", F.col("least").alias("root"))
        )
        now = materialize(small.filter("node <> root").distinct())
    return now
