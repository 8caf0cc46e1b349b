"""Connected components of a link table, without bringing it to one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.sources.tables import stored


def _starred(links: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node (with a larger id, or not) to its smallest neighbour or itself."""
    both = links.union(links.select("b", "a")) if upward else links
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(least, "a")
    if upward:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def smallest_member(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b): node and the smallest node it is connected with.

    Every round links nodes to ever smaller ones until each component is a
    star around its smallest node; the number of rounds grows with the
    logarithm of the longest chain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = stored(_starred(_starred(links, True).distinct(), False).where("a <> b").distinct(), "links")
    return links.union(links.select("b", "b").distinct()).toDF("node", "root")
