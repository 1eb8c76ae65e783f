"""Test the price models: least squares against NumPy, forest holdout accuracy, and model versioning."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flatscope.ml.forest import ForestSettings
from flatscope.ml.store import ModelStore, NoTrainingRowsError
from flatscope.plans import features, training
from flatscope.plans.features import PRICE_FEATURES, ModelDataset
from flatscope.queries import models
from flatscope.queries.context import QueryContext
from flatscope.session import create_local_df
from flatscope.storage.scratch import materialize
from tests import awkward_inputs, brute_force
from tests.support import (
    assert_same_rows,
    run_named_query,
    to_sorted_tuples,
    write_inputs,
)

SMALL_FOREST = ForestSettings(trees=11, depth=4)


@pytest.fixture(scope="module")
def usable(spark, medium_input) -> pd.DataFrame:
    """Return the training and test rows, sorted by flat ID."""
    feature_matrix = (
        run_named_query(medium_input, "price_feature_matrix")
        .to_pandas()
        .dropna(subset=PRICE_FEATURES)
    )
    months = (
        run_named_query(medium_input, "stored_sales")
        .select(["flat_id", "transaction_month"])
        .to_pandas()
    )
    split = models.train_test_split(spark, medium_input).toPandas()
    examples = (
        feature_matrix.query("real_resale_price > 0")
        .merge(months)
        .merge(split)
        .sort_values("flat_id", ignore_index=True)
    )
    return examples.assign(log_price=np.log(examples.real_resale_price))


@pytest.fixture(scope="module")
def linear(spark, medium_input) -> pd.DataFrame:
    return (
        models.linear_price_predictions(spark, medium_input)
        .toPandas()
        .sort_values("flat_id", ignore_index=True)
    )


@pytest.fixture(scope="module")
def forest(spark, medium_input) -> pd.DataFrame:
    return (
        models.forest_price_predictions(spark, medium_input)
        .toPandas()
        .sort_values("flat_id", ignore_index=True)
    )


@pytest.fixture
def steps(spark):
    """Return labelled rows with one predictive feature, one noise feature and one constant feature."""
    columns = [
        "id",
        "id % 10 AS step",
        "hash(id) % 7 AS noise",
        "1 AS constant",
        "id % 10 * 100 + sin(id) AS label",
    ]
    return spark.range(400).selectExpr(*columns)


def test_clean_flats_skips_steps_with_missing_columns(spark):
    flats_df = create_local_df(
        spark,
        [("dbss", 1.0, "61")],
        "flat_model string, resale_price double, remaining_lease string",
    )
    assert to_sorted_tuples(features.clean_flats(flats_df)) == [("Special", 1.0, "61")]


def test_split_holds_out_ten_percent_of_each_town_and_year(spark, medium_input):
    split = models.train_test_split(spark, medium_input).toPandas()
    flats = (
        run_named_query(medium_input, "stored_sales")
        .to_pandas()
        .merge(split, validate="1:1")
    )
    years = pd.to_datetime(flats.transaction_month).dt.year
    for is_test in [
        flats.is_test,
        *(
            is_test
            for key in (flats.town, years)
            for _, is_test in flats.is_test.groupby(key)
        ),
    ]:
        assert abs(is_test.sum() - len(is_test) / 10) <= 2 + 1.5 * len(is_test) ** 0.5
    assert abs(flats.is_test.corr(flats.resale_price.rank())) < 0.04


def test_linear_predictions_match_least_squares_fit(linear, usable):
    assert linear[["flat_id", "is_test"]].equals(usable[["flat_id", "is_test"]])
    np.testing.assert_allclose(linear.observed, usable.log_price)
    expected = brute_force.predict_least_squares(
        usable[PRICE_FEATURES], usable.log_price, ~usable.is_test
    )
    np.testing.assert_allclose(linear.predicted, expected, rtol=0, atol=1e-6)


def test_linear_importances_match_model_coefficients(
    spark, medium_input, linear, usable
):
    ranked = (
        models.linear_feature_importance(spark, medium_input).orderBy("rank").toPandas()
    )
    assert (
        np.ptp(
            linear.predicted - usable[ranked.feature].to_numpy() @ ranked.coefficient
        )
        < 1e-8
    )
    assert (
        ranked["rank"].tolist() == list(range(1, 19))
        and ranked.importance.is_monotonic_decreasing
    )
    assert (ranked.importance == ranked.coefficient.abs()).all()
    assert (ranked.is_positive == (ranked.coefficient > 0)).all()
    assert "Floor area sqm" in set(ranked.label)


def test_coefficient_table_matches_ols_statistics(spark, medium_input, usable):
    table = (
        models.linear_coefficient_table(spark, medium_input)
        .toPandas()
        .set_index("term")
    )
    table, train = table.loc[["const", *PRICE_FEATURES]], usable[~usable.is_test]
    design_matrix = np.column_stack([np.ones(len(train)), train[PRICE_FEATURES]])
    pseudoinverse = np.linalg.pinv(design_matrix)
    weights = pseudoinverse @ train.log_price
    residual_variance = ((train.log_price - design_matrix @ weights) ** 2).sum() / (
        len(train) - 19
    )
    std_errors = np.sqrt(residual_variance * (pseudoinverse**2).sum(axis=1))

    assert set(table.n) == {len(train)}
    expected = np.column_stack([weights, std_errors, weights / std_errors])
    np.testing.assert_allclose(
        table[["coefficient", "std_error", "t_value"]], expected, rtol=1e-6
    )
    # With thousands of rows, the t distribution is approximately normal.
    np.testing.assert_allclose(
        table.p_value, [math.erfc(abs(t) / 2**0.5) for t in table.t_value], atol=1e-4
    )
    np.testing.assert_allclose(
        [weights - table.ci_low, table.ci_high - weights],
        [1.96 * std_errors] * 2,
        rtol=1e-3,
    )


def test_observed_predicted_grid_matches_histogram_for_both_models(
    spark, medium_input, linear, forest
):
    grid = (
        models.observed_predicted_grid(spark, medium_input)
        .orderBy("observed_bin", "predicted_bin")
        .toPandas()
    )
    for model, predictions in (("linear", linear), ("forest", forest)):
        cells = grid[grid.model == model]
        values = predictions[["observed", "predicted"]].to_numpy()
        edges = np.linspace(values.min(), values.max(), 51)
        assert (
            cells.n.tolist()
            == np.histogram2d(*values.T, bins=edges)[0].ravel().tolist()
        )
        np.testing.assert_allclose(cells.observed_low, edges[cells.observed_bin])
        np.testing.assert_allclose(
            cells.predicted_low + cells.bin_width, edges[cells.predicted_bin + 1]
        )


def test_version_metrics_are_stored_and_compared_with_previous_version(
    spark, small_input
):
    history = (
        models.model_version_metrics(spark, small_input)
        .toPandas()
        .set_index(["model", "metric"])
        .sort_index()
    )
    first = history[history.version == 1]
    second = history[history.version == 2]
    latest = (
        models.model_training_run(spark, small_input)
        .toPandas()
        .set_index(["model", "metric"])
        .sort_index()
    )
    pd.testing.assert_frame_equal(second[latest.columns], latest)
    assert len(history) == 18 and (first.n_rows < second.n_rows).all()
    assert first[["change", "is_worse"]].isna().all(axis=None)
    np.testing.assert_allclose(second.change, second.value - first.value)
    expected_is_worse = [
        change > 0 if metric == "mae" else change < 0
        for (_, metric), change in second.change.items()
    ]
    assert second.is_worse.tolist() == expected_is_worse


def test_old_version_predictions_are_unchanged_after_retraining_on_more_data(
    spark, small_input, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    flats_df = materialize(QueryContext(spark, small_input).enriched_flats())
    _, original_predictions = training.train_price_models(
        store, ModelDataset.of(flats_df), SMALL_FOREST
    )
    outlier_columns = {
        "flat_id": -1 - F.col("flat_id"),
        "floor_area_sqm": F.lit(500.0),
        "storey_range": F.lit("00 TO 00"),
    }
    extended_df = flats_df.union(flats_df.withColumns(outlier_columns))
    training.train_price_models(store, ModelDataset.of(extended_df), SMALL_FOREST)
    for model, predict in (
        ("linear", training.linear_predictions),
        ("forest", training.forest_predictions),
    ):
        rescored_df = predict(
            store,
            training.build_examples_for_model(store, f"{model}_price", extended_df, 1),
            1,
        )
        assert_same_rows(rescored_df.where("flat_id >= 0"), original_predictions[model])


def test_linear_summary_reports_training_metrics(spark, medium_input, linear):
    expected = brute_force.metrics(linear[~linear.is_test], n_parameters=18)
    summary = tuple(models.linear_fit_summary(spark, medium_input).first())
    assert summary == pytest.approx(
        ((~linear.is_test).sum(), expected["r2"], expected["adjusted_r2"])
    )


def test_reloaded_versions_match_their_original_fits(spark, medium_input, usable):
    scored = (
        models.model_version_reload(spark, medium_input).orderBy("flat_id").toPandas()
    )
    assert set(scored.latest_version) == {2}
    for column, cutoff_date in (
        ("predicted_first", date(2024, 3, 1)),
        ("predicted_latest", date.max),
    ):
        train_mask = usable.transaction_month < cutoff_date
        expected = brute_force.predict_least_squares(
            usable[PRICE_FEATURES], usable.log_price, train_mask
        )
        np.testing.assert_allclose(scored[column], expected, rtol=0, atol=1e-6)


def test_forest_beats_floor_area_baseline_on_holdout(medium_input, forest, usable):
    assert forest[["flat_id", "is_test"]].equals(usable[["flat_id", "is_test"]])
    np.testing.assert_allclose(forest.observed, usable.real_resale_price)
    brute_force.assert_beats_floor_area_baseline(forest, medium_input, held_out=True)


def test_forest_importances_are_ranked_and_sum_to_one(spark, small_input):
    ranked = (
        models.forest_feature_importance(spark, small_input).orderBy("rank").toPandas()
    )
    assert sorted(ranked.feature) == sorted(PRICE_FEATURES) and ranked[
        "rank"
    ].tolist() == list(range(1, 19))
    assert ranked.importance.is_monotonic_decreasing and ranked.importance.min() >= 0
    assert ranked.importance.sum() == pytest.approx(1)


def test_training_run_reports_holdout_metrics_for_both_models(
    spark, medium_input, linear, forest
):
    expected = {
        (model, metric, len(linear), linear.is_test.sum()): value
        for model, predictions in (("linear", linear), ("forest", forest))
        for metric, value in brute_force.metrics(
            predictions[predictions.is_test], n_parameters=19
        ).items()
        if (model, metric) != ("forest", "adjusted_r2")
    }
    rows = to_sorted_tuples(
        models.model_training_run(spark, medium_input),
        "model",
        "metric",
        "n_rows",
        "n_test",
        "value",
    )
    assert {row[:-1]: row[-1] for row in rows} == pytest.approx(expected, rel=1e-9)


def test_out_of_bag_predictions_use_about_one_third_of_trees(spark, small_input):
    predictions = models.forest_out_of_bag_predictions(spark, small_input).toPandas()
    assert set(predictions.n_trees[predictions.is_test]) == {100}
    assert 35 <= predictions.n_trees[~predictions.is_test].mean() <= 39
    brute_force.assert_beats_floor_area_baseline(
        predictions, small_input, held_out=False
    )


def test_out_of_bag_r2_is_negative_on_random_noise(spark, tmp_path):
    noise_exprs = (
        f"double(abs(hash(id, '{name}')) % 1000) AS {name}"
        for name in (*PRICE_FEATURES, features.LABEL)
    )
    examples = features.prepare_examples(
        spark.range(300).selectExpr("id AS flat_id", *noise_exprs), PRICE_FEATURES
    )
    results = training.validate_and_publish(
        examples, str(tmp_path), ForestSettings(trees=6)
    )
    assert results["score"].first().out_of_bag_r2 < 0
    assert set(
        to_sorted_tuples(results["predictions"].where("n_trees = 0"), "predicted")
    ) == {(None,)}


def test_missing_landmark_yields_no_training_rows_or_predictions(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, awkward_inputs.TABLES | {"geocoder_responses": []}
    )
    assert models.linear_price_predictions(spark, input_dir).isEmpty()
    with pytest.raises(NoTrainingRowsError):
        models.linear_feature_importance(spark, input_dir)
