"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark.llm.workspace import stored


def _nearest_root(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("root"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a``, ``b``).

    A component is named by its smallest id. Links are rewired towards the
    smallest neighbour, first from the larger side and then from the smaller
    one, until every id points straight at its root. Each turn keeps at most as
    many links as before and is stored in the shared folder. Links from an id to
    itself and repeated links are allowed; null ids are ignored.
    """
    both = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(spark, both.distinct(), "links"), None
    while True:
        # every larger neighbour of an id is linked to that id's smallest neighbour
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = around.join(_nearest_root(around), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "root").alias("b"))
        # then the smaller neighbours of an id, and the id itself, to the smallest of them
        large = large.distinct()
        small = large.join(_nearest_root(large), "a")
        small = small.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")).union(small.select("a", F.col("root").alias("b")))
        links = stored(spark, small.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select(F.col("b"), F.col("b")).distinct())
