"""Fitted regression trees and their conversion to an MLlib model for scoring and persistence."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tardygrade.runtime import (
    run_concurrently,
    new_scratch_path,
    create_small_dataframe,
)

ROOT = 1

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class Split(NamedTuple):
    """A feature split: bins up to ``last_left``, whose upper bound is ``threshold``, go left."""

    feature: int
    last_left: int
    threshold: float
    gain: float


class Tree(NamedTuple):
    """A regression tree in which node ``n`` has the children ``2n`` and ``2n + 1``.

    ``totals`` are the count, sum and sum of squares of each node's residuals. ``splits`` lists
    parents before their children.
    """

    weight: float
    totals: dict[int, np.ndarray]
    splits: dict[int, Split]

    def prediction(self, node: int) -> float:
        """Return the mean residual of a node."""
        return float(self.totals[node][1] / self.totals[node][0])

    def preorder(self, node: int = ROOT) -> list[int]:
        """Return the nodes of the subtree rooted at ``node`` in preorder."""
        if node not in self.splits:
            return [node]
        return [node, *self.preorder(2 * node), *self.preorder(2 * node + 1)]


def variance(stats: np.ndarray) -> float:
    """Compute the population variance from a count, sum and sum of squares."""
    count, total, sum_squares = stats
    return float((sum_squares - total**2 / count) / count)


def to_mllib_model(
    spark: SparkSession, trees: Sequence[Tree], n_features: int
) -> GBTClassificationModel:
    """Write ``trees`` to a scratch directory in MLlib's persistence format and load the model."""

    def build_metadata(class_name: str, **extra: int) -> str:
        model = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": class_name.partition(".")[2],
        }
        save_info = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "numFeatures": n_features,
        }
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(model | save_info | params | extra)

    model_json = build_metadata(
        "classification.GBTClassificationModel", numTrees=len(trees)
    )
    tree_json = build_metadata("regression.DecisionTreeRegressionModel")
    tree_rows = [
        {"treeID": i, "metadata": tree_json, "weights": t.weight}
        for i, t in enumerate(trees)
    ]
    node_rows = [
        {"treeID": i, "nodeData": node}
        for i, t in enumerate(trees)
        for node in _serialize_nodes(t)
    ]
    metadata_df = create_small_dataframe(spark, [{"value": model_json}], "value string")
    trees_df = create_small_dataframe(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    nodes_df = spark.createDataFrame(
        pa.Table.from_pylist(node_rows, to_arrow_schema(DataType.fromDDL(_NODE_SCHEMA)))
    )
    model_path = new_scratch_path(spark, "trees")
    run_concurrently(
        spark,
        [
            partial(metadata_df.write.text, f"{model_path}/metadata"),
            partial(trees_df.write.parquet, f"{model_path}/treesMetadata"),
            partial(nodes_df.coalesce(1).write.parquet, f"{model_path}/data"),
        ],
    )
    return GBTClassificationModel.load(model_path)


def _serialize_nodes(tree: Tree) -> Iterator[dict]:
    node_ids = {node: node_id for node_id, node in enumerate(tree.preorder())}
    for node, node_id in node_ids.items():
        split = tree.splits.get(node)
        stats = tree.totals[node]
        yield {
            "id": node_id,
            "prediction": tree.prediction(node),
            "impurity": variance(stats),
            "impurityStats": stats.tolist(),
            "rawCount": int(stats[0]),
            "gain": split.gain if split else -1.0,
            "leftChild": node_ids.get(2 * node, -1),
            "rightChild": node_ids.get(2 * node + 1, -1),
            "split": {
                "featureIndex": split.feature if split else -1,
                "leftCategoriesOrThreshold": [split.threshold] if split else [],
                "numCategories": -1,
            },
        }
