"""Read and write tree ensembles in MLlib format."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from shoalcast.ml.examples import VECTOR, Examples
from shoalcast.ml.forest import Forest
from shoalcast.ml.trees import TreeParams
from shoalcast.sources import files
from shoalcast.sources.scratch import new_scratch_dir, scratch_scope
from shoalcast.sources.tables import create_small_dataframe

OUTPUT = "_output"

# Node impurity (variance) is not tracked. Neither predictions nor feature importances use it.
_NODE_DATA_SQL = """struct(
    int(id) AS id, mean AS prediction, 0D AS impurity,
    array(double(count), count * mean, count * mean * mean) AS impurityStats, count AS rawCount,
    if(gain > 0, gain / count, -1D) AS gain,
    int(`left`) AS leftChild, int(`right`) AS rightChild,
    struct(
        int(if(gain > 0, feature, -1)) AS featureIndex,
        if(gain > 0, array(threshold), array()) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""

_STORED_NODE_COLUMNS = [
    "treeID AS tree",
    "nodeData.id",
    "nodeData.leftChild AS `left`",
    "nodeData.rightChild AS `right`",
    "nodeData.split.featureIndex AS feature",
    "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    "nodeData.prediction AS mean",
]


@dataclass(frozen=True, eq=False)
class FittedTrees:
    """Trained trees and the metadata needed for scoring and saving."""

    trees: Sequence[np.ndarray]
    examples: Examples
    rules: TreeParams
    borders: Sequence[np.ndarray]

    @cached_property
    def forest(self) -> Forest:
        return Forest.of(self._nodes, self._weights)

    @cached_property
    def ensemble(self) -> GBTRegressionModel:
        """The equivalent MLlib model. MLlib can only import existing trees from a saved model."""
        spark = self.examples.rows.sparkSession
        with scratch_scope(spark):
            scratch_dir = new_scratch_dir(spark)
            self.write(spark, scratch_dir)
            return GBTRegressionModel.read().session(spark).load(scratch_dir)

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the trees to a new directory in MLlib format."""
        tree_metadata = _build_metadata_json(
            self.examples, "DecisionTreeRegressionModel"
        )
        weights_df = create_small_dataframe(
            spark,
            [
                dict(treeID=i, metadata=tree_metadata, weights=w)
                for i, w in enumerate(self._weights)
            ],
            "treeID int, metadata string, weights double",
        )
        sizes = {"numFeatures": len(self.borders), "numTrees": len(self.trees)}
        model_metadata = _build_metadata_json(
            self.examples, "GBTRegressionModel", **sizes
        )
        nodes_df = spark.createDataFrame(self._nodes)
        nodes_df.selectExpr("int(tree) AS treeID", _NODE_DATA_SQL).write.parquet(
            f"{path}/data"
        )
        weights_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        files.write_text(spark, f"{path}/metadata/part-00000", model_metadata)

    @cached_property
    def _nodes(self) -> pa.Table:
        thresholds = np.stack(
            [np.pad(b, (0, self.rules.bins - len(b))) for b in self.borders]
        )
        tables = [
            _build_node_table(tree_id, tree, thresholds)
            for tree_id, tree in enumerate(self.trees)
        ]
        return pa.concat_tables(tables).combine_chunks()

    @property
    def _weights(self) -> list[float]:
        return [self.rules.weight(tree_id) for tree_id in range(len(self.trees))]


@dataclass(frozen=True, eq=False)
class StoredTrees:
    """Trees read from a saved model. The MLlib model is slow to load, so it is loaded lazily."""

    spark: SparkSession
    folder: str
    forest: Forest

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> StoredTrees:
        nodes = (
            spark.read.parquet(f"{path}/data")
            .selectExpr(*_STORED_NODE_COLUMNS)
            .toArrow()
        )
        tree_metadata = sorted(spark.read.parquet(f"{path}/treesMetadata").collect())
        return cls(
            spark, path, Forest.of(nodes, [weight for _, _, weight in tree_metadata])
        )

    @cached_property
    def ensemble(self) -> GBTRegressionModel:
        return GBTRegressionModel.read().session(self.spark).load(self.folder)

    def write(self, spark: SparkSession, path: str) -> None:
        self.ensemble.write().session(spark).save(path)


def _build_node_table(
    tree_id: int, tree: np.ndarray, thresholds: np.ndarray
) -> pa.Table:
    node_indices = np.flatnonzero(tree["count"])
    nodes = tree[node_indices]
    left_child_ids = np.searchsorted(node_indices, 2 * node_indices)
    return pa.table(
        {
            "tree": np.full(len(node_indices), tree_id),
            "id": np.arange(len(node_indices)),
            "left": np.where(nodes["gain"] > 0, left_child_ids, -1),
            "right": np.where(nodes["gain"] > 0, left_child_ids + 1, -1),
            "threshold": thresholds[nodes["feature"], nodes["cut"]],
            **{
                name: nodes[name].copy()
                for name in ("feature", "count", "mean", "gain")
            },
        }
    )


def _build_metadata_json(examples: Examples, kind: str, **sizes: int) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": examples.rows.sparkSession.version,
            "uid": f"{kind}_{uuid.uuid4().hex[:12]}",
            "paramMap": {
                "impurity": "variance",
                "featuresCol": VECTOR,
                "labelCol": examples.label,
                "predictionCol": OUTPUT,
            },
            "defaultParamMap": {},
            **sizes,
        }
    )
