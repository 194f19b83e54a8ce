"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotframe.llm.rows import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from every linked node, as ``(node, component)``.

    Every round points each node's larger neighbours, then its smaller ones,
    at the smallest neighbour.  Chains halve, and the rounds end with one star
    per component.  Links with a null end or from a node to itself are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low"))
    )
    edges = cut_lineage(edges.distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or not state[0]:
            return edges.withColumnRenamed("low", "component")
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = both.groupBy("node").agg(F.min("low").alias("to"))
        larger = both.join(smallest, "node").where("low > node").select(
            F.col("low").alias("node"), F.least("node", "to").alias("low")
        ).distinct()
        smallest = larger.groupBy("node").agg(F.min("low").alias("to"))
        moved = larger.join(smallest, "node").where("low <> to").select(F.col("low").alias("node"), F.col("to").alias("low"))
        edges = cut_lineage(moved.unionByName(smallest.withColumnRenamed("to", "low")).distinct())
