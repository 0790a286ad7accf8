"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paymart.llm.frames import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); the root is the least node it reaches.

    Each round ties the neighbours of every node to the least of them, first those above the node and then those
    below it, until every component is a star.  The rounds grow with the logarithm of a component's size, and a
    node with very many neighbours is only ever reduced to its least one.
    """
    stars = stored(_above(edges), "components")
    mark = _mark(stars)
    while True:
        both = stars.select("a", "b").unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        upper = _above(upper)
        least = upper.groupBy("a").agg(F.min("b").alias("low"))
        tied = upper.join(least, "a")
        lower = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
        stars = stored(_above(lower), "components")
        now = _mark(stars)
        if now == mark:
            break
        mark = now
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )


def _mark(edges: DataFrame) -> Row:
    """Number and hash sum of the edges, which tell whether a round changed any."""
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _above(edges: DataFrame) -> DataFrame:
    """Each edge once, from its greater node ``a`` to its lesser node ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
