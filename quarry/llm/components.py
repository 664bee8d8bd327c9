"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being the least
    node that can be reached.

    Alternates two steps until nothing changes: hang every larger neighbour, then every
    smaller one, on the least neighbour. The number of rounds grows with the logarithm of
    the longest chain. Minima are combined before the shuffle, so a node with very many
    links costs no more than the others. Links are stored in the work folder each round.
    """
    work_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = _hang(both, edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(edges, edges, own=True).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now


def _hang(near: DataFrame, moved: DataFrame, own: bool = False) -> DataFrame:
    """Link the b of each ``moved`` row to the least neighbour that ``near`` has for its a."""
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if own:
        hung = hung.union(least)
    return hung.where("a <> b").distinct()
