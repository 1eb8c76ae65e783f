"""Scoring with an externally trained regression forest, imported as a table of nodes.

Spark ML loads only its own models, while any tree library can export its nodes. Nodes are numbered
from 0 within each tree, the root first and children after their parent. A row goes to ``left_node``
if its ``feature`` is at most ``threshold``, otherwise to ``right_node``.
A leaf has no feature and predicts ``value``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from flatscope.operators.sizing import repartition_small_input

NODE_COLUMNS = [
    "tree",
    "node",
    "feature",
    "threshold",
    "left_node",
    "right_node",
    "value",
]

# Every Python worker holds a copy of the forest, at 40 bytes per node.
MAX_NODES = 10_000_000


class InvalidForestError(ValueError):
    """The nodes are too many, or do not form trees over the known features."""


@dataclass(frozen=True)
class ImportedForest:
    """A forest with each tree as arrays indexed by node: feature index (-1 for a leaf), threshold, children and value.

    The right child is stored before the left. A leaf points to itself, so traversal can be vectorised over all rows.
    """

    features: list[str]
    trees: list[tuple[np.ndarray, ...]]

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame, features: Sequence[str]) -> Self:
        """Validate and load a table with ``NODE_COLUMNS``."""
        n_nodes = nodes_df.count()
        if not 0 < n_nodes <= MAX_NODES:
            raise InvalidForestError(
                f"A forest needs between 1 and {MAX_NODES:,} nodes, not {n_nodes:,}."
            )
        by_tree = (
            nodes_df.select(*NODE_COLUMNS)
            .toArrow()
            .to_pandas()
            .sort_values("node")
            .groupby("tree", dropna=False)
        )
        return cls(
            list(features),
            [_tree_arrays(tree_id, nodes, features) for tree_id, nodes in by_tree],
        )

    def predict(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add the mean prediction of all trees as ``output_column``. Rows must have every feature."""
        prediction_sum = self.total_vote(
            rows.sparkSession, F.array(*self.features).cast("array<double>")
        )
        return repartition_small_input(rows).withColumn(
            output_column, prediction_sum / len(self.trees)
        )

    def total_vote(
        self, spark: SparkSession, features: Column, voters: Column | None = None
    ) -> Column:
        """Return the sum of the trees' predictions for an array of ``features``.

        ``voters`` is a per-row mask with one boolean per tree. By default, all trees are included.
        """
        trees = spark.sparkContext.broadcast(self.trees)
        n_features = len(self.features)

        @F.arrow_udf(DoubleType())
        def score_forest(*arrays: pa.Array) -> pa.Array:
            inputs, *masks = (
                array.flatten().to_numpy(zero_copy_only=False) for array in arrays
            )
            row_offsets = np.arange(len(arrays[0])) * n_features
            total = np.zeros(len(arrays[0]))
            for tree_index, (feature, threshold, children, value) in enumerate(
                trees.value
            ):
                node_ids = np.zeros_like(row_offsets)
                while (feature_indices := feature.take(node_ids)).max(initial=-1) >= 0:
                    goes_left = inputs.take(
                        row_offsets + feature_indices
                    ) <= threshold.take(node_ids)
                    node_ids = children.take(2 * node_ids + goes_left)
                predictions = value.take(node_ids)
                total += (
                    np.where(masks[0][tree_index :: len(trees.value)], predictions, 0.0)
                    if masks
                    else predictions
                )
            return pa.array(total)

        return (
            score_forest(features) if voters is None else score_forest(features, voters)
        )


def _tree_arrays(
    tree_id: int, nodes: pd.DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, ...]:
    splits = nodes[nodes.feature.notna()]
    leaves = nodes[nodes.feature.isna()]
    children = splits[["left_node", "right_node"]]
    requirements = {
        "number its nodes from 0 without gaps": nodes.node == np.arange(len(nodes)),
        "split on known features": splits.feature.isin(features)
        & splits.threshold.notna(),
        "have both children after each split": children.gt(splits.node, axis=0)
        & children.lt(len(nodes)),
        "have a value in each leaf": leaves.value.notna(),
    }
    for requirement, is_met in requirements.items():
        if not is_met.all(axis=None):
            raise InvalidForestError(f"Tree {tree_id} must {requirement}.")
    feature = pd.Index(features).get_indexer(nodes.feature)
    child_ids = [
        nodes[side].where(feature >= 0, nodes.node).to_numpy(int)
        for side in ("right_node", "left_node")
    ]
    return (
        feature,
        nodes.threshold.to_numpy(),
        np.column_stack(child_ids),
        nodes.value.to_numpy(),
    )
