"""Connected components of a graph that lives in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels each node of ``edges`` (columns a, b) with the smallest node it can reach.

    Every round takes the smallest label among a node's neighbours and then
    follows that label's own label, so long chains shorten by more than half
    a round.  Rounds end when no label changes.  Nodes are written to shared
    storage between rounds; nothing but the count of changes reaches Spark's
    driver.  Returns columns node, label; a graph without edges has no rows.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.filter("a <> b").distinct(), "graph")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = materialize(labels.select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.node == near.a, "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        lower = materialize(lower, "labels")
        jump = lower.select(F.col("node").alias("via"), F.col("label").alias("further"))
        lower = materialize(
            lower.join(jump, lower.label == jump.via, "left").select(
                "node", "old", F.least("label", "further").alias("label")
            ),
            "labels",
        )
        if lower.filter("label <> old").limit(1).count() == 0:
            return lower.select("node", "label")
        labels = lower.select("node", "label")
