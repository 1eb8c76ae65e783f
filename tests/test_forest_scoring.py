"""Tests that scoring random forests from saved tree nodes matches the native Spark ML models."""

import json

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressionModel
from pyspark.sql import functions as F

from flatscope.functions.draws import bootstrap_count, uniform
from flatscope.ml.forest import ForestModel, ForestSettings, predict_out_of_bag
from tests.support import get_physical_plan, to_sorted_tuples

SETTINGS = ForestSettings(trees=3, depth=2)


@pytest.fixture
def rows(spark):
    columns = [
        "id",
        "id % 9 = 0 AS held_out",
        "id % 10 AS step",
        "cos(id) AS wave",
        "id % 10 + 5 * sin(id) AS label",
    ]
    return spark.range(300).selectExpr(*columns)


def test_out_of_bag_scoring_matches_spark_ml_without_per_tree_udfs(rows):
    scored_df = predict_out_of_bag(
        rows, ["step"], "label", "id", F.col("held_out"), SETTINGS
    )
    assert "UDF(" not in get_physical_plan(scored_df)

    predictions_by_id = {row_id: [] for row_id in range(rows.count())}
    features_df = rows.withColumn("features", array_to_vector(F.array("step")))
    for tree_index in range(SETTINGS.trees):
        bootstrap_df = features_df.withColumn(
            "draw", uniform("id", F.lit(tree_index), seed=0)
        ).withColumn("copies", bootstrap_count("draw"))
        in_bag_df = bootstrap_df.where("NOT held_out AND copies > 0")
        model = DecisionTreeRegressor(maxDepth=SETTINGS.depth, weightCol="copies").fit(
            in_bag_df
        )
        for row_id, prediction in to_sorted_tuples(
            model.transform(bootstrap_df.where("held_out OR copies = 0")),
            "id",
            "prediction",
        ):
            predictions_by_id[row_id].append(prediction)
    expected = [
        (row_id, len(predictions), np.mean(predictions) if predictions else np.nan)
        for row_id, predictions in predictions_by_id.items()
    ]
    np.testing.assert_allclose(
        np.array(to_sorted_tuples(scored_df, "id", "n_trees", "predicted"), float),
        expected,
        rtol=1e-12,
    )


def test_saved_forest_returns_predictions_and_importances_without_loading_spark_ml_model(
    spark, rows, tmp_path, monkeypatch
):
    feature_names = ["step", "wave"]
    fitted = ForestModel.fit(
        rows.where("NOT held_out"),
        feature_names,
        "label",
        "id",
        ForestSettings(trees=12),
    )
    fitted.save(spark, str(tmp_path))
    spark_model = fitted.forest
    features_df = rows.withColumn(
        "features", array_to_vector(F.array(*feature_names).cast("array<float>"))
    )

    monkeypatch.setattr(
        RandomForestRegressionModel,
        "load",
        lambda path: pytest.fail(f"{path} was loaded."),
    )
    loaded = ForestModel.load(spark, str(tmp_path))
    assert to_sorted_tuples(
        loaded.predict(rows, "price"), "id", "price"
    ) == to_sorted_tuples(spark_model.transform(features_df), "id", "prediction")
    assert loaded.importances == dict(
        zip(feature_names, spark_model.featureImportances.toArray(), strict=True)
    )


def test_loads_forest_saved_without_importances(spark, rows, tmp_path):
    fitted = ForestModel.fit(rows, ["step", "wave"], "label", "id", SETTINGS)
    fitted.forest.save(str(tmp_path / "forest"))
    (tmp_path / "forest.json").write_text(json.dumps({"features": fitted.features}))
    loaded = ForestModel.load(spark, str(tmp_path))
    assert loaded.importances == fitted.importances
    assert to_sorted_tuples(loaded.predict(rows, "price")) == to_sorted_tuples(
        fitted.predict(rows, "price")
    )
