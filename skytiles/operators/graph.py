"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytiles.session import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Each round points every node at its smallest neighbour and redraws the
    edges between those, so only narrow id pairs are shuffled, and the graph
    shrinks until no edge is left.
    """
    edges = written(edges.where("a <> b").distinct(), "edges")
    labels: DataFrame | None = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("to")), "nearest")
        edges = written(
            edges.join(nearest.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(nearest.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.greatest("to_a", "to_b").alias("a"), F.least("to_a", "to_b").alias("b"))
            .distinct(),
            "edges",
        )
        if labels is None:
            labels = nearest.withColumnRenamed("to", "component")
        else:
            step = nearest.withColumnRenamed("node", "component")
            labels = written(labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "labels")
    if labels is None:
        labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
