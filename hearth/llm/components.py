"""Connected components of a link table, by joins and grouped minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and itself: the larger neighbours, or the smaller ones and the node."""
    if larger:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For every linked node but the smallest of its component: ``node`` and ``root``, that smallest one.

    ``links`` holds pairs (a, b) of comparable ids.  Star contraction alternates two rewrites until every node links
    to its root only; the number of rounds grows with the logarithm of the longest chain.  Every round is written to
    the shared folder, so the plan stays short and a lost executor costs one round at most.
    """
    links = written(spark, links.where("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        links = written(spark, _star(_star(links, True), False), "links")
        # Only links to roots are left when no node is both a child and a parent, and none has two parents.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
