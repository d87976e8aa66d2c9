"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the links in columns ``a`` and ``b``.

    Each round every node takes the smallest label among itself and its neighbours and then
    the label of that label, so the number of rounds grows with the logarithm of a
    component's width. Neighbours are only ever aggregated, never gathered.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("low"))
            .join(labels, F.col("a") == F.col("node")).select("node", "component", F.least("low", "component").alias("low"))
        )
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("lower"))
        moved = materialize(
            near.join(jump, "low").select("node", F.col("lower").alias("component"), (F.col("lower") != F.col("component")).alias("moved")),
            "labels",
        )
        labels = moved.select("node", "component")
        if not moved.filter("moved").take(1):
            return labels
