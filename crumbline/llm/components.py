"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.llm.tables import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select("b", "a"))


def _lowest(pairs: DataFrame) -> DataFrame:
    """Adds ``low``, the lowest of ``a`` and all its neighbours ``b``. The minimum is taken before the
    shuffle, so a node with many neighbours isn't gathered anywhere."""
    low = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    return pairs.join(low, F.col("a") == F.col("node")).withColumn("low", F.least("a", "m"))


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)``, but for the roots themselves: the lowest node
    of its component.

    Alternates two steps until nothing changes: every node ties its higher neighbours to its
    lowest one, then itself and its lower neighbours. What is left are stars around the roots.
    """
    state = None
    while True:
        high = _lowest(_both_ways(edges)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        down = _lowest(high.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        ties = down.select(F.col("b").alias("a"), F.col("low").alias("b")).union(down.select("a", F.col("low").alias("b")))
        edges = saved(ties.where("a != b").distinct(), "component-ties")
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
