"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import written


def _hang(links: DataFrame) -> DataFrame:
    """Links (low, high) after every node's neighbours are hung on the lowest of them."""
    both = links.union(links.select("high", "low")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    hung = both.join(lowest, "node")
    # The node itself and its neighbours above the root all link to the root.
    moved = hung.select("root", F.explode(F.array("other", "node")).alias("high")).filter("root < high")
    return moved.toDF("low", "high").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (low, high); a component is its lowest node.

    Each round joins every neighbourhood to its lowest node, until all links
    go straight to the lowest node of their component. Links are written after
    each round; only a count comes to the driver. Loops and repeated links
    are allowed; nulls are not.
    """
    links = written(links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).filter("low < high").distinct(), "links")
    while True:
        # A star forest: no node is linked to two roots, and no root hangs on another.
        twice = links.groupBy("high").count().filter("count > 1")
        inner = links.select("low").join(links.select(F.col("high").alias("low")), "low", "left_semi")
        if twice.isEmpty() and inner.isEmpty():
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
        links = written(_hang(links), "links")
