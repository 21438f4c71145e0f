"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then its smaller neighbours.  Chains halve
    with every pass and the number of edges never grows, so a long chain takes
    few passes and a node with very many neighbours costs one row for each.
    """
    pointed = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pointed, before = materialize(pointed, "edges"), None
    while True:
        both = pointed.union(pointed.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        pointed = materialize(larger.join(smallest, "a").select(moved.alias("a"), F.col("least").alias("b")).distinct(), "edges")
        now = pointed.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pointed.select("b", "b").distinct()
    return pointed.union(roots).toDF("node", "component")
