"""Connected components of a link table, with all links staying on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.sources.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b), where the component is the
    smallest id that links reach.

    Each pass hangs a node's larger neighbours, then its smaller ones, on the smallest
    neighbour, until every id hangs on its component's smallest id; a chain shortens by
    a constant factor per pass. Nodes are aggregated before they are joined back, so a
    node with very many neighbours is not gathered in one task. Links with a null end
    and links of an id to itself are ignored.
    """
    def stamp(df: DataFrame):
        # What a pass leaves is compared by one row: the number of links and the sum of
        # their hashes.
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = scratch.keep(
        links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{name}-0")
    before, k = stamp(edges), 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.where(F.col("b") > F.col("a")).join(least, "a")
                      .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(least, "a").where(F.col("b") != F.col("m"))
                         .select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = scratch.keep(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(),
                             f"{name}-{k + 1}")
        scratch.drop(f"{name}-{k}")
        after, k = stamp(edges), k + 1
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("id")).distinct()
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                 .unionByName(roots.select("id", F.col("id").alias("component"))))
