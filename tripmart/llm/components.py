"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (long columns ``a``, ``b``).

    Returns ``node``, ``root`` for every node of a link between two different nodes. Each
    round ties the neighbours of a node to the smallest of them, in turn those above the
    node and those below it, until the links form stars; long chains shrink by a constant
    factor a round. Only the links move, never whole components.
    """
    links = stored(_tidy(links), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy("a").agg(F.min("b").alias("low"))
        up = up.select("a", F.least("a", "low").alias("low"))
        links = _tidy(both.join(up, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        down = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(down, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = stored(_tidy(links.select("x.*")), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
