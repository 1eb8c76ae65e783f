"""Spark ML random forests with deterministic training: the same rows always produce the same trees."""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.functions.draws import is_out_of_bag, bootstrap_count, uniform
from flatscope.ml.imported import ImportedForest
from flatscope.ml.store import NoTrainingRowsError
from flatscope.operators.quantiles import exact_quantiles, value_counts
from flatscope.operators.sizing import repartition_small_input
from flatscope.session import run_concurrently
from flatscope.storage import files
from flatscope.storage.scratch import scratch_folder

# Each partition shuffles statistics for all active nodes, an overhead equivalent to processing this many rows.
PARTITION_COST_IN_ROWS = 2000
_MAX_ROWS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Every split may use any feature, at one of ``bins`` quantile thresholds."""

    trees: int = 100
    depth: int = 10
    bins: int = 32
    seed: int = 0


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class ForestModel:
    """A trained forest, stored at ``path`` in Spark ML's format, and its expected feature order.

    ``importances`` holds each feature's share of a tree's squared error reduction, averaged over the
    trees. Neither reading importances nor predicting reloads the Spark ML model into the driver's heap.
    """

    spark: SparkSession
    path: str
    features: list[str]
    importances: dict[str, float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        id_column: str,
        settings: ForestSettings,
    ) -> Self:
        """Train the forest. Rows must have the label and every feature."""
        regressor = RandomForestRegressor(
            numTrees=settings.trees,
            maxDepth=settings.depth,
            maxBins=settings.bins,
            featureSubsetStrategy="all",
            cacheNodeIds=True,
            seed=settings.seed,
        )
        with _training_vectors(rows, features, label, id_column) as train_df:
            model = regressor.fit(train_df)
        path = scratch_folder(rows.sparkSession)
        model.save(path)
        return cls(
            rows.sparkSession,
            path,
            list(features),
            _feature_importances(model, features),
        )

    @property
    def forest(self) -> RandomForestRegressionModel:
        """The underlying Spark ML model, reloaded on every access."""
        return RandomForestRegressionModel.load(self.path)

    def predict(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add the mean prediction of all trees as ``output_column``. Rows must have every feature."""
        prediction_sum = self._arrays.total_vote(
            rows.sparkSession, _to_float_array(self.features)
        )
        return repartition_small_input(rows).withColumn(
            output_column, prediction_sum / len(self._arrays.trees)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.copy_folder(spark, self.path, f"{folder}/forest")
        metadata = {"features": self.features, "importances": self.importances}
        files.create_file(
            spark, f"{folder}/forest.json", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model, recomputing its feature importances if it was saved without them."""
        metadata = json.loads(files.read_file(spark, f"{folder}/forest.json"))
        path = f"{folder}/forest"
        if "importances" not in metadata:
            metadata["importances"] = _feature_importances(
                RandomForestRegressionModel.load(path), metadata["features"]
            )
        return cls(spark, path, metadata["features"], metadata["importances"])

    @cached_property
    def _arrays(self) -> ImportedForest:
        return _flatten_forest(
            self.spark.read.parquet(f"{self.path}/data").select("treeID", "nodeData.*"),
            self.features,
        )


def predict_out_of_bag(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    id_column: str,
    is_holdout: Column,
    settings: ForestSettings,
) -> DataFrame:
    """Train a forest and add ``predicted``, the mean prediction of the ``n_trees`` trees not trained on the row.

    Spark's random forest does not expose which rows each tree was trained on, so each tree is fitted
    separately on a bootstrap sample derived from the row ids, which can be reproduced at scoring time.
    The features are binned once, and all trees share that input. Each fitted tree is written to storage,
    so that neither the driver's heap nor the scoring plan holds a model per tree.
    """
    spark = rows.sparkSession
    bin_columns = [f"{feature}_bin" for feature in features]
    binned_df = _with_bins(
        rows,
        rows.where(~is_holdout),
        dict(zip(features, bin_columns, strict=True)),
        settings.bins,
    )
    draws = [
        uniform(id_column, F.lit(tree_id), seed=settings.seed)
        for tree_id in range(settings.trees)
    ]
    folder = scratch_folder(spark)
    paths = [f"{folder}/tree_{tree_id}" for tree_id in range(settings.trees)]

    def fit_tree(df: DataFrame, draw: Column, path: str) -> None:
        sample_df = df.withColumn("draw", draw).withColumn(
            "copies", bootstrap_count("draw")
        )
        regressor = DecisionTreeRegressor(
            maxDepth=settings.depth,
            maxBins=settings.bins,
            seed=settings.seed,
            weightCol="copies",
        )
        regressor.fit(sample_df.where(~is_out_of_bag(F.col("draw")))).save(path)

    with _training_vectors(
        binned_df.where(~is_holdout), bin_columns, label, id_column
    ) as df:
        run_concurrently(
            spark,
            [
                partial(fit_tree, df, draw, path)
                for draw, path in zip(draws, paths, strict=True)
            ],
        )

    tree_id = F.regexp_extract(
        "_metadata.file_path", r"/tree_(\d+)/data/[^/]+$", 1
    ).cast("int")
    nodes_df = spark.read.parquet(*(f"{path}/data" for path in paths)).withColumn(
        "treeID", tree_id
    )
    oob_mask = F.array(
        *((is_holdout | is_out_of_bag(draw)).eqNullSafe(True) for draw in draws)
    )
    total = _flatten_forest(nodes_df, bin_columns).total_vote(
        spark, _to_float_array(bin_columns), F.col("voters")
    )
    return (
        repartition_small_input(binned_df)
        .withColumn("voters", oob_mask)
        .withColumn("n_trees", F.size(F.array_remove("voters", False)))
        .select(
            *rows.columns, "n_trees", F.try_divide(total, "n_trees").alias("predicted")
        )
    )


def _feature_importances(
    model: RandomForestRegressionModel, features: Sequence[str]
) -> dict[str, float]:
    return dict(zip(features, model.featureImportances.toArray().tolist(), strict=True))


def _flatten_forest(
    saved_nodes_df: DataFrame, features: Sequence[str]
) -> ImportedForest:
    """Convert tree nodes saved by Spark ML to flat arrays, which avoids several objects per node."""
    is_split = F.col("leftChild") >= 0
    nodes_df = saved_nodes_df.select(
        F.col("treeID").alias("tree"),
        F.col("id").alias("node"),
        F.when(
            is_split, F.get(F.lit(list(features)), F.col("split.featureIndex"))
        ).alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.col("leftChild").alias("left_node"),
        F.col("rightChild").alias("right_node"),
        F.col("prediction").alias("value"),
    )
    return ImportedForest.from_nodes(nodes_df, features)


def _with_bins(
    rows: DataFrame, train_df: DataFrame, bin_columns: dict[str, str], n_bins: int
) -> DataFrame:
    """Add each feature's bin index. The splits are exact quantiles, so they do not depend on the partitioning."""
    rounded = {
        bin_column: F.col(feature).cast("float").cast("double")
        for feature, bin_column in bin_columns.items()
    }
    values_df = train_df.withColumns(rounded).unpivot(
        [], list(rounded), "feature", "value"
    )
    fractions = {f"cut_{k}": Fraction(k, n_bins - 1) for k in range(1, n_bins)}
    quantiles = exact_quantiles(
        value_counts(values_df, ["feature"], "value"), ["feature"], fractions
    ).collect()
    if not quantiles:
        raise NoTrainingRowsError()
    splits = {
        row.feature: sorted({-math.inf, math.inf, *(row[name] for name in fractions)})
        for row in quantiles
    }
    inputs = {f"{bin_column}_value": rounded[bin_column] for bin_column in splits}
    bucketizer = Bucketizer(
        splitsArray=list(splits.values()),
        inputCols=list(inputs),
        outputCols=list(splits),
    )
    return bucketizer.transform(rows.withColumns(inputs))


def _to_float_array(features: Sequence[str]) -> Column:
    """Cast to single precision to drop the low-order bits of standardised values, which depend on summation order."""
    return F.array(*features).cast("array<float>")


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return rows.withColumn("features", array_to_vector(_to_float_array(features)))


def _choose_num_partitions(rows: DataFrame) -> int:
    """Return the partition count that balances per-partition processing time against the time to merge results."""
    n_rows = rows.count()
    if not n_rows:
        raise NoTrainingRowsError()
    return math.ceil(
        max(
            math.sqrt(n_rows / PARTITION_COST_IN_ROWS), n_rows / _MAX_ROWS_PER_PARTITION
        )
    )


@contextmanager
def _training_vectors(
    rows: DataFrame, features: Sequence[str], label: str, id_column: str
) -> Iterator[DataFrame]:
    """Yield the rows as cached feature vectors, partitioned and sorted deterministically.

    Spark samples by row position, which must not depend on the input files or the cluster. Sorting
    by the label also sends adjacent rows to the same tree nodes, which improves CPU cache locality.
    """
    sorted_df = rows.repartition(
        _choose_num_partitions(rows), id_column
    ).sortWithinPartitions(label, id_column)
    train_df = (
        _assemble_features(sorted_df, features)
        .select(id_column, "features", F.col(label).alias("label"))
        .cache()
    )
    try:
        yield train_df
    finally:
        train_df.unpersist()
