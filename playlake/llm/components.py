"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.session import cut_lineage


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For every ``u``, the least of its neighbours ``v`` and itself. Partial sums are
    taken before the shuffle, so a node with very many links is no task's burden."""
    return links.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of the
    links ``(a, b)``. Without links the result is empty.

    Each round first hangs every larger neighbour of a node on the node's least
    neighbour, then every smaller one. The links shrink to one star for each component
    in a number of rounds that grows with the logarithm of the longest chain. A round is
    stored, so a lost executor repeats only the current one.
    """
    links = cut_lineage(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u > v").distinct(), "links")
    before = None
    while True:
        count, total = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if count == 0 or (count, total) == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
        before = (count, total)
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least_neighbour(both), "u").where("v > u").select(
            F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = _least_neighbour(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            least.select("u", F.col("least").alias("v"))).where("u > v").distinct()
        links = cut_lineage(small, "links")
