"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentbook.llm.texts import saved


def _nearest_lower(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node next to it."""
    both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least"))
    return (both.join(least, "node").where("next > node")
            .select(F.col("next").alias("hi"), F.least("least", "node").alias("lo")))


def _own_lower(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    across = edges.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return least.select("hi", F.col("least").alias("lo")).union(across)


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has two long columns, each row a link. Returns ``node`` and ``root``,
    the smallest node that can be reached, for every node with a link to another.

    Two star operations alternate: each keeps the components and pulls links towards
    the smallest node, until every component is one star. The number of links never
    grows, a node with very many links is an ordinary skewed join key, and each
    round is saved in the shared checkpoint folder."""
    a, b = edges.columns
    edges = (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where("hi > lo").distinct())
    edges = saved(edges)
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        before = now
        edges = saved(_own_lower(_nearest_lower(edges).distinct()).distinct())
