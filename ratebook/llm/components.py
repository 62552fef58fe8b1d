"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``); the root is the component's smallest node.

    In turn, larger and smaller neighbours of each node are linked to its smallest neighbour
    until nothing changes, which takes about as many rounds as the logarithm of the longest
    path.  Minima are aggregated before the shuffle, so a node with very many links is no
    burden to one task, and every round starts from a stored table."""
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = stored(ordered, "links")
    state = _state(now)
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(smallest, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        now = stored(moved.union(smallest).where("a <> b").distinct(), "links")
        before, state = state, _state(now)
        if before == state:
            roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
