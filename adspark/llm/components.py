"""Connected components of a graph that is spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node of the links `a`, `b`.

    Each turn gives every node the smallest label among its neighbours and
    then the label of that label, so the number of turns grows with the
    logarithm of a component's width.
    """
    edges = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .where("a <> b").distinct())
    labels = materialize(edges.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("component")))
    while True:
        near = (edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        nearer = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        label_of = labels.select(F.col("node").alias("_node"), F.col("component").alias("_further"))
        jumped = materialize(nearer.join(label_of, F.col("component") == F.col("_node"), "left").select(
            "node", F.least("component", "_further").alias("component"), "before"))
        labels = jumped.select("node", "component")
        if jumped.where("component <> before").isEmpty():
            return labels
