"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id that has a link in ``links`` (a, b), save the components' own
    ids, where the component's id is its smallest member.

    Each round hangs the larger neighbours of every id on its smallest neighbour, then does the same
    with the smaller ones, until nothing changes.  Rounds grow with the logarithm of the longest
    path.  Only counts and checksums of the links reach the Spark driver.
    """
    edges, known = links.select("a", "b").where("a <> b"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), "low")
                 .unionByName(lowest).distinct().withColumnRenamed("low", "b"))
        edges = write_table(small, "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        known = state
