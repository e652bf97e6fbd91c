"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.packs import checkpointed


def _stars(links: DataFrame, to_smaller_only: bool) -> DataFrame:
    """Tie each node's neighbours to the least node among them and itself."""
    if to_smaller_only:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("least"))
    tied = near.join(least, F.col("a") == F.col("node"))
    if to_smaller_only:
        tied = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches: ``node`` and ``root``, for links ``a``, ``b``.

    Nodes are numbers. Each round ties neighbours to the least of them, first
    all larger ones, then the smaller ones, until every component is a star; the
    number of rounds grows with the logarithm of the longest path. A node that
    is its component's least, or has no link, has no row.
    """
    links, last = links.where("a != b").select("a", "b").distinct(), None
    while True:
        links = checkpointed(_stars(_stars(links, False), True))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        last = state
