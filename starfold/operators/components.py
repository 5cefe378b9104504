"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.session import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (node, other) in both directions with the least id next to ``node``, itself included."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least")
    return both.join(least, "a")


def _stars(links: DataFrame) -> DataFrame:
    """One step: nodes link to the least id next to them, first from above, then from below."""
    large = (_with_least(links).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
             .filter("a <> b").distinct())
    large = materialize(large, "large-star")
    down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = materialize(down.groupBy("a").agg(F.min("b").alias("least")), "least")
    small = (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
             .unionByName(least.select("a", F.col("least").alias("b"))))
    return materialize(small.filter("a <> b").distinct(), "small-star")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), named by its component's least id.

    Alternates large-star and small-star steps until nothing changes; links
    never leave Spark, and each step at most doubles no node's neighbours.
    """
    links = materialize(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())

    before, now = None, state(links)
    while now != before:
        links = _stars(links)
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
