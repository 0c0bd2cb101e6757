"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``) but the roots.

    The root is the smallest node of the component.  Each round links every node's larger
    neighbours to its smallest one, then its smaller neighbours, which at least halves the paths.
    Minima are combined before they are shuffled, and nodes with many links are met in joins only,
    which Spark can split.  Rounds are stored, so a lost executor costs one round at most.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "component_links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        large = both.where("b > a").join(lowest, F.col("a") == F.col("at")).select(
            F.col("b").alias("a"), F.least("low", "at").alias("b"))
        large = large.unionByName(links.join(lowest, F.col("a") == F.col("at")).where("low < a").select(
            "a", F.col("low").alias("b"))).distinct()
        nearest = large.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        small = large.join(nearest, F.col("a") == F.col("at")).where("b != low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.unionByName(nearest.select(F.col("at").alias("a"), F.col("low").alias("b")))
                       .distinct(), "component_links")
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
