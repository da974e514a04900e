"""Connected components of a graph whose edges fill a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.session import new_work_dir
from aeflow.sources.results import snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node id reachable from each node of ``edges`` (a, b).

    Alternates two star operations until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour.
    The number of passes grows with the logarithm of the longest path.  Each
    pass is written to the shared folder, so a lost executor repeats one pass.

    Returns (node, component_id); nodes without an edge are not listed.
    Null ids and self-links are ignored; an empty graph gives an empty result.
    """
    links = _written(_directed(edges))
    before = None
    while True:
        links = _written(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
            .unionByName(roots.withColumn("component_id", F.col("node"))))


def _written(links: DataFrame) -> DataFrame:
    return snapshot(links, new_work_dir(links.sparkSession, "components"))


def _directed(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller id."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").unionByName(least.select("a", F.col("m").alias("b"))).distinct()
