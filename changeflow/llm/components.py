"""Connected components of a link table, by joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.session import materialize


def _edges(pairs: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (a, b).

    ``component`` is the smallest node that the node reaches.  Each step links
    every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones; the links turn into stars around the
    smallest node after a number of steps that grows with the logarithm of the
    longest chain.  Only a count and a sum reach the driver.  Each step is
    written to the checkpoint folder, so a lost executor costs one step.
    """
    edges = materialize(_edges(links))
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _edges(large)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = materialize(_edges(small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
