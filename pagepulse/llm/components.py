"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.tables import staged


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Connect each node's larger (or else its smaller) neighbours to its smallest neighbour."""
    sides = _both_ways(links).toDF("node", "next")
    if not large:
        sides = sides.where("next < node")
    least = sides.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
    if large:
        moved = sides.where("next > node").join(least, "node").select(F.col("next").alias("a"), F.col("least").alias("b"))
    else:
        moved = sides.join(least, "node").select(F.col("next").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("node", "least"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each linked node, named by its smallest node.

    ``links`` has two columns of one orderable type; the result has ``node``
    and ``component``. Nodes without a link to another node do not appear.
    Large-star and small-star steps alternate until nothing changes, which
    takes a number of steps logarithmic in the longest path; each step is an
    aggregation and a join, and is written out so that plans and lineage stay short.
    """
    links = staged(links.toDF("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        links = staged(_star(staged(_star(links, large=True), "links"), large=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select("b", "b")).distinct()
