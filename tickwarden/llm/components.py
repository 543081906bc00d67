"""Connected components of a distributed edge list, or of a small adjacency matrix within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.tables import materialize_with_metrics
from tickwarden.operators.joins import lookup_join, materialize_with_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`id`, `other`), return each `id` connected to a smaller one, with the smallest as `component`.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is redirected to
    the grandparent (pointer jumping), and every other edge to the parents of its endpoints. Path lengths halve and
    the edge count never grows. High-degree nodes only affect a partially aggregated minimum and a skew-safe join.
    """
    edges = _orient_edges(edges, F.col("id"), F.col("other"))
    while True:
        parents = materialize_with_size(
            edges.groupBy("id").agg(F.min("other").alias("parent"))
        )
        other_parents = parents._replace(
            table=parents.table.selectExpr("id AS other", "parent AS other_parent")
        )
        joined = lookup_join(
            lookup_join(edges, parents, ["id"], "inner"), other_parents, ["other"]
        )
        is_parent_edge = F.col("other") == F.col("parent")
        updated = joined.select(
            F.when(is_parent_edge, F.col("id")).otherwise(F.col("parent")).alias("one"),
            F.coalesce("other_parent", "other").alias("two"),
            (is_parent_edge & F.col("other_parent").isNull()).alias("settled"),
        )
        updated, metrics = materialize_with_metrics(
            updated.filter("one != two").distinct(),
            moving=F.count_if(~F.col("settled")),
        )
        edges = _orient_edges(updated, F.col("one"), F.col("two"))
        if not metrics["moving"]:
            return edges.withColumnRenamed("other", "component")


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's component, given a symmetric boolean matrix with a true diagonal."""
    labels = adjacency.argmax(axis=1)
    while labels.any():
        min_labels = np.where(adjacency, labels.astype(np.int32), len(labels)).min(
            axis=1
        )
        if np.array_equal(min_labels, labels):
            break
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]
    return labels


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return edges.filter(src != dst).select(
        F.greatest(src, dst).alias("id"), F.least(src, dst).alias("other")
    )
