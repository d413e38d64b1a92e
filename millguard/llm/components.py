"""Connected components with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millguard.llm.storage import keep


def _towards_least(edges: DataFrame) -> DataFrame:
    """Each node's neighbours b, beside the least of the node and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """Columns node and component (its least node) for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the least node it knows. Both shorten
    chains to stars within about log2 of the longest chain's length in rounds,
    and never add edges, so a node with very many neighbours stays a sum of
    partial minima. Edges with a null end or between equal nodes are ignored."""
    edges = edges.where("a <> b").select("a", "b")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _towards_least(large)
        small = small.select("a", F.col("least").alias("b")).union(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        edges = keep(small.distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
