"""Vectorised batch inference for tree ensembles.

MLlib scores one row at a time against all trees, and thousands of trees do not fit in the CPU
cache. This module scores a whole batch against one small tree at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from shoalcast.functions.expressions import quoted
from shoalcast.ml.examples import bounded_values


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble stored as flat node arrays, with tree weights already applied to the values.

    A row at node n moves to `children[2n + 1]` if its feature is at most the threshold, and to
    `children[2n]` otherwise. Leaf nodes point to themselves.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: pa.Table, weights: Sequence[float]) -> Forest:
        """Build a forest from a node table.

        Within each `tree`, `id` starts at 0 for the root. Leaf nodes have `left` set to -1.
        """
        nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
        tree_ids, node_ids, left, right, feature, threshold, mean = (
            nodes[name].to_numpy()
            for name in ("tree", "id", "left", "right", "feature", "threshold", "mean")
        )
        roots = np.flatnonzero(node_ids == 0)
        is_split = left >= 0
        children = np.where(
            is_split,
            np.stack([right, left]) + roots[tree_ids],
            np.arange(len(tree_ids)),
        ).T
        level_nodes, depth = roots, 0
        while len(level_nodes := children[level_nodes[is_split[level_nodes]]].ravel()):
            depth += 1
        features = (feature * is_split).astype(np.intp)
        values = mean * np.take(weights, tree_ids)
        return cls(roots, features, threshold, children.ravel(), values, depth)

    def prediction(self, feature_cols: Sequence[str]) -> Column:
        """Return a column that sums each row's leaf values. Evaluation fails on null features."""

        def predict(*columns):
            if any(column.null_count for column in columns):
                raise ValueError("features must not be null")
            return pa.array(self._leaf_sums(bounded_values(np.stack(columns))))

        columns = [col(quoted(name)).cast("double") for name in feature_cols]
        return arrow_udf(predict, "double")(*columns)

    def _leaf_sums(self, columns: np.ndarray) -> np.ndarray:
        row_indices = np.arange(columns.shape[1])
        offsets = self.features * len(row_indices)
        predictions = np.zeros(len(row_indices))
        for nodes in self.roots:
            for _ in range(self.depth):
                goes_left = columns.take(
                    offsets.take(nodes) + row_indices
                ) <= self.thresholds.take(nodes)
                nodes = self.children.take(nodes + nodes + goes_left)
            predictions += self.values.take(nodes)
        return predictions
