"""Connected components of a large graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import without_estimate


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of edges (a, b) the smallest node it is connected to, as
    (node, component).

    Every round takes the smallest label among the neighbours and then the
    label of that label, which doubles the reach, and cuts the lineage with a
    checkpoint, so a lost executor costs one round at most.  The estimated
    size goes too: it would have several times as many digits after each round."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("near")))
        closer = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = closer.select(F.col("node").alias("via"), F.col("component").alias("next"))
        new = closer.join(jump, closer.component == jump.via, "left").select(
            "node", "old", F.least("component", "next").alias("component")).checkpoint()
        labels = without_estimate(new.select("node", "component"))
        if new.where("old != component").isEmpty():
            return labels
