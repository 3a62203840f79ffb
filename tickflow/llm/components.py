"""Connected components, for edge DataFrames on Spark and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tickflow.session import materialise


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's label (its smallest reachable node) after adding edges. Start from ``arange(num_nodes)``."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _canonical_edges(edges: DataFrame) -> DataFrame:
    node_columns = edges.columns
    ordered = edges.select(
        greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
    )
    return materialise(ordered.where(col("high") != col("low")).distinct())


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest reachable node) for every non-root node that has an edge.

    ``edge_list`` has two node columns. Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph
    is a set of stars. Neighbourhoods are only ever aggregated to their minimum, which is materialised before being
    joined back so that Spark can split the skewed partitions of high-degree nodes.
    """
    edges = _canonical_edges(edge_list)
    while True:
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        stats = materialise(
            endpoints.groupBy("node").agg(
                F.min("low").alias("least"), count("*").alias("degree")
            )
        )
        if stats.where((col("least") < col("node")) & (col("degree") > 1)).isEmpty():
            return edges.toDF("node", "root")
        large_star = materialise(
            edges.join(stats, col("low") == col("node")).select("high", "least")
        )
        minima = materialise(
            large_star.groupBy("high").agg(F.min("least").alias("lowest"))
        )
        edges = _canonical_edges(
            large_star.join(minima, "high").select(
                explode(array("high", "least")), "lowest"
            )
        )
