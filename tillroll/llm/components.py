"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) for each ``id`` on a link ``(a, b)``.

    Each pass hangs the larger neighbours of a node on its smallest neighbour,
    then the smaller ones, until every node hangs on its component's smallest.
    The number of passes grows with the logarithm of the longest chain. Minima
    are aggregated before the shuffle, so a node with very many links is no
    hot spot. An empty graph has no components; null ids are ignored.
    """
    edges = stored(_ordered(links.select("a", "b")))
    size = None
    while True:
        edges = stored(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == size:
            break
        size = now
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.union(least.select("a", "m")))
