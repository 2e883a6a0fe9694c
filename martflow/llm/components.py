"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.shared import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with the least neighbour of each ``node``.

    The join goes by a one-to-one hash of the node, not by the key of the aggregation
    before it: both sides are then dealt out anew, and Spark can split the edges of a
    node with very many of them.
    """
    least = edges.groupBy("node").agg(F.min("other").alias("least")).select(F.xxhash64("node").alias("at"), "least")
    return edges.withColumn("at", F.xxhash64("node")).join(least, "at").drop("at")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of an edge.

    Two steps take turns until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The edges never grow in
    number, and each round shortens long chains by a constant factor.
    """
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node != other").distinct()
    pairs = materialize(pairs, "links")
    seen = None
    while True:
        both = pairs.union(pairs.select("other", "node")).toDF("node", "other")
        large = _with_least(both).where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        small = _with_least(large).selectExpr("inline(array(struct(other as a, least as b), struct(node as a, least as b)))").toDF(
            "node", "other").where("node != other").distinct()
        pairs = materialize(small, "links")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.col("other").cast("decimal(38,0)")),
                        F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    found = pairs.select("node", F.col("other").alias("component"))
    return found.union(found.select("component", "component").distinct())
