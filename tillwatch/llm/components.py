"""Connected components. Each task reduces its edges to a spanning forest, and Spark merges the forests."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillwatch.operators.networks import label_connected_components
from tillwatch.scratch import materialize


class UnionFind:
    """Disjoint sets over `range(size)`. `roots` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def lowest(self, nodes: np.ndarray) -> np.ndarray:
        """Return, for each element, the minimum of `nodes` over its set."""
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, self.roots, nodes)
        return min_nodes[self.roots]


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in each node's connected component.

    Each edge points from a `node` to a `lower` node. The component's smallest node is added as `root`.
    """
    labelled_df = nodes.join(label_connected_components(edges), "node", "left")
    rooted_df = materialize(
        labelled_df.withColumn("root", coalesce("lower", "node")).drop("lower")
    )
    components_df = rooted_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("members")
    )
    non_singletons_df = materialize(components_df.filter("members > 1").drop("members"))
    joined_df = rooted_df.join(non_singletons_df, "root", "left")
    return joined_df.withColumn("component_id", coalesce("component_id", "first_id"))
