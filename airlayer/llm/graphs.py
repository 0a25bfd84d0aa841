"""Connected components of an edge table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlayer.operators.lineage import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b) with the smallest node it is connected to.

    Returns (node, root).  Every round hangs a node's larger, then its smaller
    neighbours on the smallest one known, until nothing changes.  A node with
    very many neighbours is only ever aggregated or joined, never gathered.
    """
    stars = cut_lineage(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        hung = both.join(least.withColumn("low", F.least("a", "low")), "a").where("b > a")
        large = cut_lineage(hung.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct())

        least = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        moved = large.join(least, "a")
        stars = cut_lineage(
            moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b")))
            .distinct()
        )
        # Done when every node hangs on one root and no root hangs on another.
        tangled = stars.groupBy("a").count().where("count > 1").select("a")
        chained = stars.select("a").intersect(stars.select(F.col("b").alias("a")))
        if tangled.union(chained).isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
