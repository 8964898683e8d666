"""Connected components of a large graph by alternating large-star and small-star steps.

Each step replaces a node's links by links to its smallest neighbour, until
every component is a star around its smallest node. Links stay in tables
partitioned by Spark; only the number of nodes not yet in a star reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstat.llm.tables import written


def _to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours (and, for the small star, the node) to the smallest among them. Links may repeat."""
    if smaller_only:
        near = links
    else:
        near = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = near.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("key"), F.least("u", "m").alias("m"))
    moved = near.join(smallest, F.col("u") == F.col("key"))
    if smaller_only:
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select(F.col("key").alias("u"), F.col("m").alias("v")))
    else:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where("u > v")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or is only linked to by larger ones."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("linked")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("linked")))
    nodes = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
    return nodes.where("links + linked > 1").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """(u, v) links of long ids to (node, component), the smallest id reachable; nodes without links are left out.

    Links to itself, repeated links and links with a null end are ignored.
    """
    links = written(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                    "links")
    while not _all_stars(links):
        links = written(_to_smallest(_to_smallest(links, False), True).distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
