"""Train the two price models, score with their latest versions, and report metrics and feature importance.

The linear model predicts the natural log of the real price; the forest predicts the price itself.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatscope.functions.text import sentence_case
from flatscope.ml.forest import (
    DEFAULT_FOREST,
    ForestModel,
    ForestSettings,
    predict_out_of_bag,
)
from flatscope.ml.linear import LinearModel
from flatscope.ml.store import ModelStore
from flatscope.operators.columns import labelled
from flatscope.operators.metrics import adjusted_r2, r2, regression_metrics
from flatscope.operators.summaries import compute_square_grid
from flatscope.plans import features
from flatscope.plans.features import (
    LABEL,
    PRICE_FEATURES,
    FeatureEncoding,
    ModelDataset,
)
from flatscope.schemas import column_names
from flatscope.session import run_concurrently, create_local_df
from flatscope.storage.scratch import materialize
from flatscope.storage.versions import publish_tables

log = logging.getLogger(__name__)

LINEAR_MODEL = "linear_price"
FOREST_MODEL = "forest_price"
GRID_BINS = 50
PREDICTION_SCHEMA = "flat_id bigint, is_test boolean, observed double, predicted double"
PREDICTION_COLUMNS = column_names(PREDICTION_SCHEMA)

_STORED_MODEL_NAMES = {"linear": LINEAR_MODEL, "forest": FOREST_MODEL}
_METRICS = {
    "linear": ["r2", "adjusted_r2", "spearman", "pearson", "mae"],
    "forest": ["r2", "spearman", "pearson", "mae"],
}


def filter_training_rows(examples: DataFrame) -> DataFrame:
    """Return the examples that are not in the test set."""
    return examples.where(~F.col("is_test"))


def train_linear(store: ModelStore, examples: ModelDataset) -> int:
    """Fit the linear model on all given examples, save it with their feature encoding, and return its version."""
    model = LinearModel.fit(_with_log_price(examples.rows), PRICE_FEATURES, "observed")
    return store.save(LINEAR_MODEL, model, examples.encoding)


def train_forest(
    store: ModelStore, examples: ModelDataset, settings: ForestSettings = DEFAULT_FOREST
) -> int:
    """Fit the forest on all given examples, save it with their feature encoding, and return its version."""
    model = ForestModel.fit(examples.rows, PRICE_FEATURES, LABEL, "flat_id", settings)
    return store.save(FOREST_MODEL, model, examples.encoding)


def build_examples_for_model(
    store: ModelStore, name: str, enriched_flats: DataFrame, version: int | None = None
) -> DataFrame:
    """Encode flats as examples for a saved model, using the scaling and storey codes that it was trained with."""
    return features.prepare_examples(
        store.load(name, FeatureEncoding, version).matrix(enriched_flats),
        PRICE_FEATURES,
    )


def linear_predictions(
    store: ModelStore, examples: DataFrame, version: int | None = None
) -> DataFrame:
    """Return each example's observed and predicted log price, using the given or latest linear model version."""
    model = store.load(LINEAR_MODEL, LinearModel, version)
    return model.predict(_with_log_price(examples), "predicted").select(
        *PREDICTION_COLUMNS
    )


def forest_predictions(
    store: ModelStore,
    examples: DataFrame,
    version: int | None = None,
    name: str = FOREST_MODEL,
) -> DataFrame:
    """Return each example's observed and predicted price, using the given or latest version of the named forest."""
    scored = store.load(name, ForestModel, version).predict(examples, "predicted")
    return scored.withColumnRenamed(LABEL, "observed").select(*PREDICTION_COLUMNS)


def prediction_grid(predictions: dict[str, DataFrame]) -> DataFrame:
    """Bin each model's observed and predicted values into counts on a square grid for plotting."""
    grids = {
        model: compute_square_grid(df, "observed", "predicted", GRID_BINS)
        for model, df in predictions.items()
    }
    return labelled("model", grids)


def linear_coefficients(store: ModelStore) -> DataFrame:
    """Return the latest linear model's terms with the statistics saved at fit time, which are null where undefined."""
    statistics = ["coefficient", "std_error", "t_value", "p_value", "ci_low", "ci_high"]
    schema = ", ".join(
        ["term string", "n bigint", *(f"{name} double" for name in statistics)]
    )
    return create_local_df(
        store.spark, store.load(LINEAR_MODEL, LinearModel).coefficient_rows(), schema
    )


def metric_history(store: ModelStore) -> DataFrame:
    """Return every version's test metrics, with the ``change`` from the previous version and an ``is_worse`` flag."""
    history = labelled(
        "model",
        {model: store.metrics(name) for model, name in _STORED_MODEL_NAMES.items()},
    )
    change = F.col("value") - F.lag("value").over(
        Window.partitionBy("model", "metric").orderBy("version")
    )
    is_worse = F.when(F.col("metric") == "mae", F.col("change") > 0).otherwise(
        F.col("change") < 0
    )
    return history.withColumn("change", change).withColumn("is_worse", is_worse)


def linear_importance(store: ModelStore) -> DataFrame:
    """Rank the latest linear model's features by absolute coefficient."""
    ranked = _rank_features(store.load(LINEAR_MODEL, LinearModel).coefficients)
    return create_local_df(
        store.spark, ranked, "feature string, coefficient double, rank int"
    ).select(
        "feature",
        sentence_case(F.col("feature")).alias("label"),
        "coefficient",
        F.abs("coefficient").alias("importance"),
        (F.col("coefficient") > 0).alias("is_positive"),
        "rank",
    )


def linear_summary(predictions: DataFrame) -> DataFrame:
    """Summarise the linear model's fit on the training set in one row, for comparison with the test metrics."""
    return filter_training_rows(predictions).agg(
        F.count("*").alias("n"),
        r2().alias("r2"),
        adjusted_r2(len(PRICE_FEATURES)).alias("adjusted_r2"),
    )


def forest_importance(store: ModelStore) -> DataFrame:
    """Rank the latest forest's features by the error reduction from their splits."""
    ranked = _rank_features(store.load(FOREST_MODEL, ForestModel).importances)
    return create_local_df(
        store.spark, ranked, "feature string, importance double, rank int"
    )


def compute_test_metrics(predictions: DataFrame, model: str) -> DataFrame:
    """Compute a model's test set metrics, one row per metric. The intercept counts as a parameter."""
    metrics = regression_metrics(
        predictions.where("is_test"), n_parameters=len(PRICE_FEATURES) + 1
    )
    return metrics.unpivot("n", _METRICS[model], "metric", "value").select(
        "metric",
        "value",
        F.lit(predictions.count()).cast("long").alias("n_rows"),
        F.col("n").alias("n_test"),
    )


def train_price_models(
    store: ModelStore, examples: ModelDataset, settings: ForestSettings = DEFAULT_FOREST
) -> tuple[dict[str, int], dict[str, DataFrame]]:
    """Train and save both models concurrently. Return the new versions and materialized predictions, keyed by model."""

    def train_and_predict(train: Callable, predict: Callable) -> tuple[int, DataFrame]:
        version = train(store, examples.for_training())
        return version, materialize(predict(store, examples.rows, version))

    linear_task = partial(train_and_predict, train_linear, linear_predictions)
    forest_task = partial(
        train_and_predict, partial(train_forest, settings=settings), forest_predictions
    )
    versions, predictions = zip(
        *run_concurrently(store.spark, [linear_task, forest_task]), strict=True
    )
    return dict(zip(_STORED_MODEL_NAMES, versions, strict=True)), dict(
        zip(_STORED_MODEL_NAMES, predictions, strict=True)
    )


def train_and_publish(
    store: ModelStore,
    examples: ModelDataset,
    results_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> dict[str, DataFrame]:
    """Train and save both models, record their metrics under their versions, and publish all results together."""
    versions, predictions = train_price_models(store, examples, settings)

    def record_test_metrics(model: str) -> DataFrame:
        return store.record_metrics(
            _STORED_MODEL_NAMES[model],
            versions[model],
            compute_test_metrics(predictions[model], model),
        )

    metrics = run_concurrently(
        store.spark, [partial(record_test_metrics, model) for model in versions]
    )
    return publish_tables(
        store.spark,
        results_dir,
        {
            "metrics": partial(
                labelled, "model", dict(zip(versions, metrics, strict=True))
            ),
            "observed_predicted_grid": partial(prediction_grid, predictions),
            "linear_coefficients": partial(linear_coefficients, store),
            "linear_predictions": lambda: predictions["linear"],
            "forest_predictions": lambda: predictions["forest"],
            "linear_summary": partial(linear_summary, predictions["linear"]),
            "linear_importance": partial(linear_importance, store),
            "forest_importance": partial(forest_importance, store),
        },
    )


def validate_and_publish(
    examples: DataFrame, results_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> dict[str, DataFrame]:
    """Publish the forest's out-of-bag ``predictions``, and their R2 on the training set as ``score``."""
    scored = predict_out_of_bag(
        examples, PRICE_FEATURES, LABEL, "flat_id", F.col("is_test"), settings
    )
    predictions = materialize(
        scored.selectExpr(
            "flat_id", "is_test", f"{LABEL} AS observed", "n_trees", "predicted"
        )
    )
    score = (
        filter_training_rows(predictions)
        .dropna()
        .agg(F.count("*").alias("n"), r2().alias("out_of_bag_r2"))
    )
    builders = {"predictions": lambda: predictions, "score": lambda: score}
    results = publish_tables(examples.sparkSession, results_dir, builders)
    log.info(
        "Out-of-bag R2 of the price forest: %s", results["score"].first().out_of_bag_r2
    )
    return results


def _with_log_price(rows: DataFrame) -> DataFrame:
    return rows.withColumn("observed", F.ln(LABEL))


def _rank_features(weights: dict[str, float]) -> list[tuple[str, float, int]]:
    sorted_features = sorted(
        weights, key=lambda feature: (-abs(weights[feature]), feature)
    )
    return [
        (feature, weights[feature], rank)
        for rank, feature in enumerate(sorted_features, start=1)
    ]
