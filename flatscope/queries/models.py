"""Queries for feature engineering and for training and evaluating the two price models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.ml.linear import LinearModel
from flatscope.ml.store import ModelStore
from flatscope.plans import features, runs, training
from flatscope.plans.features import ModelDataset
from flatscope.queries.context import QueryContext
from flatscope.session import create_local_df

# When a query trains two model versions, the first uses only sales before this date.
DEFAULT_EARLIER_CUTOFF = date(2024, 3, 1)


def flat_model_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each flat model spelling with its canonical name and flat count."""
    return features.count_flat_model_variants(
        QueryContext(spark, input_dir).read("flats")
    )


def cleaned_flats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each sale's unit price, canonical flat model, lease start date and remaining lease in years."""
    cleaned = features.clean_flats(QueryContext(spark, input_dir).read("flats"))
    return cleaned.select(
        "flat_id",
        "price_per_sqm",
        "flat_model",
        "lease_commence_date",
        "remaining_lease",
    )


def encoded_flats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode storey, flat type, lease start and flat model as numeric features, excluding rare flat types."""
    encoded = features.encode_flats(QueryContext(spark, input_dir).read("flats"))
    return encoded.select(
        "flat_id",
        "storey_code",
        "flat_type_code",
        "lease_epoch",
        *features.MODEL_INDICATORS,
    )


def feature_scaler_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the standard scaler and return the mean and scale of each of the six continuous features."""
    scaler_params = features.fit_scaler(QueryContext(spark, input_dir).counted_flats())
    return create_local_df(
        spark, scaler_params, "feature string, n bigint, mean double, scale double"
    )


def price_feature_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the matrix of 18 encoded and standardised features, with the real price as the label."""
    return features.build_feature_matrix(
        QueryContext(spark, input_dir).enriched_flats()
    ).drop("transaction_month")


def train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag a deterministic, pseudo-random 10% of flats as the held-out test set."""
    return (
        QueryContext(spark, input_dir)
        .read("flats")
        .select("flat_id", features.is_test().alias("is_test"))
    )


def model_training_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the linear and random forest price models on the warehouse and return their test metrics."""
    ctx = QueryContext(spark, input_dir)
    warehouse = ctx.trial_warehouse()
    warehouse.flats.append(ctx.enriched_flats())
    return runs.run_model_training(spark, warehouse.folder, ctx.trial_store().folder)[
        "metrics"
    ].drop("version")


def model_version_metrics(
    spark: SparkSession, input_dir: str, cutoff: date = DEFAULT_EARLIER_CUTOFF
) -> DataFrame:
    """Train on sales before ``cutoff``, then on all sales, and return test metrics with any degradation flagged."""
    ctx = QueryContext(spark, input_dir)
    warehouse = ctx.trial_warehouse()
    store = ctx.trial_store()
    flats = ctx.enriched_flats()
    is_before_cutoff = (F.col("transaction_month") < cutoff).eqNullSafe(True)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        warehouse.flats.append(flats.where(batch_filter))
        runs.run_model_training(spark, warehouse.folder, store.folder)
    return training.metric_history(ModelStore(spark, store.folder))


def observed_predicted_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count flats on a 50 by 50 grid of observed against predicted price for each model."""
    store, dataset = _store_and_examples(spark, input_dir)
    if dataset.rows.isEmpty():
        return training.prediction_grid(
            {"linear": create_local_df(spark, [], training.PREDICTION_SCHEMA)}
        )
    _, predictions = training.train_price_models(store, dataset)
    return training.prediction_grid(predictions)


def linear_coefficient_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each linear model coefficient with its standard error, t value, p-value and 95% confidence interval."""
    store, dataset = _store_and_examples(spark, input_dir)
    training.train_linear(store, dataset.for_training())
    return training.linear_coefficients(store)


def linear_price_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit least squares on the training set and return the observed and predicted log real price of each valid flat."""
    store, dataset = _store_and_examples(spark, input_dir)
    if dataset.rows.isEmpty():
        return create_local_df(spark, [], training.PREDICTION_SCHEMA)
    training.train_linear(store, dataset.for_training())
    return training.linear_predictions(store, dataset.rows)


def linear_feature_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the linear model's features by absolute coefficient and report each coefficient's sign."""
    store, dataset = _store_and_examples(spark, input_dir)
    training.train_linear(store, dataset.for_training())
    return training.linear_importance(store)


def linear_fit_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the linear model's R2 and adjusted R2 on the training set."""
    store, dataset = _store_and_examples(spark, input_dir)
    training.train_linear(store, dataset.for_training())
    return training.linear_summary(training.linear_predictions(store, dataset.rows))


def forest_price_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a random forest on the training set and return the observed and predicted real price of each valid flat."""
    store, dataset = _store_and_examples(spark, input_dir)
    if dataset.rows.isEmpty():
        return create_local_df(spark, [], training.PREDICTION_SCHEMA)
    training.train_forest(store, dataset.for_training())
    return training.forest_predictions(store, dataset.rows)


def forest_feature_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the random forest's features by the impurity reduction from their splits."""
    store, dataset = _store_and_examples(spark, input_dir)
    training.train_forest(store, dataset.for_training())
    return training.forest_importance(store)


def forest_out_of_bag_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the out-of-bag price prediction for each valid flat and report the out-of-bag R2."""
    store, dataset = _store_and_examples(spark, input_dir)
    if dataset.rows.isEmpty():
        return create_local_df(
            spark,
            [],
            "flat_id bigint, is_test boolean, observed double, n_trees int, predicted double",
        )
    return training.validate_and_publish(dataset.rows, f"{store.folder}/out_of_bag")[
        "predictions"
    ]


def model_version_reload(
    spark: SparkSession, input_dir: str, cutoff: date = DEFAULT_EARLIER_CUTOFF
) -> DataFrame:
    """Predict log prices with two reloaded linear models: one trained on sales before ``cutoff``, one on all sales."""
    store, dataset = _store_and_examples(spark, input_dir)
    if dataset.rows.isEmpty():
        schema = "flat_id bigint, latest_version int, predicted_first double, predicted_latest double"
        return create_local_df(spark, [], schema)
    first_version = training.train_linear(
        store, dataset.where(F.col("transaction_month") < cutoff)
    )
    training.train_linear(store, dataset)

    first_model = store.load(training.LINEAR_MODEL, LinearModel, first_version)
    latest_model = store.load(training.LINEAR_MODEL, LinearModel)
    scored = latest_model.predict(
        first_model.predict(dataset.rows, "predicted_first"), "predicted_latest"
    )
    latest_version = F.lit(store.latest_version(training.LINEAR_MODEL)).alias(
        "latest_version"
    )
    return scored.select(
        "flat_id", latest_version, "predicted_first", "predicted_latest"
    )


def _store_and_examples(
    spark: SparkSession, input_dir: str
) -> tuple[ModelStore, ModelDataset]:
    ctx = QueryContext(spark, input_dir)
    return ctx.trial_store(), ModelDataset.of(ctx.enriched_flats())
