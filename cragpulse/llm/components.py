"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragpulse.session import scratch_path


def _nearest(pairs: DataFrame, keep: str) -> DataFrame:
    """Link neighbours ``v`` of each ``u`` to the smallest node among them and ``u``; ``keep`` picks the neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(u, v) for every node u that isn't the smallest of its component, v being that smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops don't matter, and nodes must not be null. Every step moves links
    towards smaller nodes by one aggregation and one join, so no neighbour
    list is ever gathered. Each round is written to the shared scratch folder;
    rounds grow with the logarithm of the longest path.
    """
    spark = edges.sparkSession
    root = scratch_path(spark, "components")
    links = edges.toDF("u", "v").where("u != v")
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    seen, turn = None, 0
    while True:
        links.write.parquet(f"{root}/{turn}")
        links = spark.read.parquet(f"{root}/{turn}")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            return links
        seen, turn = state, turn + 1
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both, "v > u").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()
