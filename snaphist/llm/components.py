"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaphist.operators.common import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """Give every edge (u, v) the smallest node among u and all its neighbours.

    The minimum is taken before the shuffle and joined back, so that Spark can split the
    edges of a node that has very many of them.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(lowest, "u").withColumn("low", F.least("u", "low"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns u and v, both longs).

    A component is named by its smallest node. Each round hangs every neighbour of a node
    on the smallest one around it, first the larger neighbours, then the smaller ones; the
    number of edges never grows, and rounds grow with the logarithm of the longest path.
    """
    edges = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = _lowest(large.where("u <> v").distinct())
        edges = materialize(small.select("v", "low").union(small.select("u", "low")).toDF("u", "v").where("u <> v").distinct())
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.toDF("node", "component").union(edges.select("v", "v").distinct())
        state = new
