"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.store import written


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest one (the node included).

    ``larger`` relinks the neighbours above the node; otherwise those below it
    and the node itself.  Alternating the two turns every component into a
    star around its smallest node in a logarithmic number of rounds.
    """
    both = links.select("a", "b")
    if larger:
        both = both.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) from links ``a``, ``b``.

    Nodes that are their own component's smallest, or have no link, have no row.
    Each round is written to the shared folder; only two totals reach the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written(links.where("a > b").distinct(), "links")
    before = None
    while True:
        after = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
        links = written(_towards_smallest(_towards_smallest(links, True), False), "links")
