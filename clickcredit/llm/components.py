"""Connected components of a link table, by rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.plans import storage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats, nulls
    and self-links don't matter.  Returns ``id`` and ``component``, one row per
    linked id, the smallest one included.  Without links the result is empty.

    Each round points the larger neighbours of every id at its smallest
    neighbour, then does the same for the smaller ones, until every link leads
    straight to its component's smallest id.  Long chains halve at least, so
    rounds grow with the logarithm of the longest chain.  A minimum is combined
    before the shuffle, and neighbours are never gathered into one row.  The
    minima are written before they are joined, so that Spark can split the
    join of an id with very many links.
    """
    spark = links.sparkSession
    root = storage.job_root(spark, "connected-components")
    edges = _downward(links.where("a IS NOT NULL AND b IS NOT NULL"))
    edges = storage.cut_lineage(spark, edges, root)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        least = storage.cut_lineage(spark, least, root)
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a")
        larger = _downward(larger.select(F.col("v").alias("a"), F.col("m").alias("b")))
        larger = storage.cut_lineage(spark, larger, root)
        lowest = storage.cut_lineage(spark, larger.groupBy("a").agg(F.min("b").alias("m")), root)
        smaller = larger.join(lowest, "a")
        smaller = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select("a", F.col("m").alias("b"))
        )
        edges = storage.cut_lineage(spark, _downward(smaller), root)
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger id ``a`` to the smaller id ``b``."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
