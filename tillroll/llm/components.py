"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialise


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in edges (a, b): the smallest id that it reaches.

    Labels only fall, so the rounds end by themselves. Each takes the least
    label among neighbours and then that label's own label, so paths halve.
    Labels are written each round; a lost executor costs one round.
    """
    edges = edges.select("a", "b").union(edges.select("b", "a"))
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    labels = labels.select("id", F.least("id", "component").alias("component"))
    labels = materialise(labels, "components")
    while True:
        near = (
            edges.join(labels, edges["b"] == labels["id"])
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, "id").select(
            "id", "component", F.least("component", "near").alias("next")
        )
        onward = labels.select(F.col("id").alias("next"), F.col("component").alias("onward"))
        jumped = stepped.join(onward, "next").select(
            "id",
            F.least("next", "onward").alias("component"),
            (F.least("next", "onward") < F.col("component")).alias("fell"),
        )
        labels = materialise(jumped, "components")
        if labels.where("fell").isEmpty():
            return labels.select("id", "component")
