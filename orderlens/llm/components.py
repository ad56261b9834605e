"""Connected components of large link tables by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import broadcasts_by_measured_size, written


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; ``b`` is smaller than ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    below = links.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return below.union(least.select("a", F.col("root").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: root is the smallest node reachable.

    Links may repeat and go either way; a node linked only to itself is left out. Every round
    turns the links into flatter trees, never into more links, until each node hangs on its root;
    the number of rounds grows with the logarithm of the longest path. Rounds are written to the
    shared folder. Minima are combined before rows are shuffled, so one node may have any number of
    links.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    with broadcasts_by_measured_size(links.sparkSession):
        links = written(ordered.distinct(), "links")
        before = None
        while True:
            size = links.select(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
            if size == before:
                return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                    links.select("b", "b").distinct()
                )
            before = size
            flatter = _small_star(_large_star(links).distinct()).where("a <> b").distinct()
            links = written(flatter, "links")
