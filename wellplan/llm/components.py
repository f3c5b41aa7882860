"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellplan.llm.frames import cut


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all linked nodes.

    ``links`` has comparable columns ``a`` and ``b``.  Each pass hangs the neighbours of a
    node onto its smallest one, first those above it, then those below it, until every
    component is a star around its smallest node.  The number of passes grows with the
    logarithm of the longest chain; every pass keeps at most as many links as it got and is
    written before the next, so a lost executor costs one pass.
    """
    current = cut(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        lowest = lowest.select("a", F.least("a", "m").alias("m"))
        above = (
            both.where(F.col("b") > F.col("a"))
            .join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct()
        )
        lowest = above.groupBy("a").agg(F.min("b").alias("m"))
        joined = above.join(lowest, "a").where(F.col("b") != F.col("m"))
        current = cut(
            lowest.select("a", F.col("m").alias("b"))
            .union(joined.select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct()
        )
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
