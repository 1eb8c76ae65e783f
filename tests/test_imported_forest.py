"""Test forests imported from a node table, using synthetic trees."""

import shutil

import numpy as np
import pytest

from flatscope.cli import main
from flatscope.ml import imported
from flatscope.ml.imported import ImportedForest, InvalidForestError
from flatscope.session import create_local_df
from flatscope.storage.versions import latest_version
from tests.support import to_sorted_tuples

NODE_SCHEMA = "tree int, node int, feature string, threshold double, left_node int, right_node int, value double"
FEATURES = ["storey_code", "floor_area_sqm"]
NODES = [
    (7, 0, None, None, None, None, 1000.0),
    (3, 4, None, -2.0, -1, -1, 9000.0),
    (3, 0, "floor_area_sqm", 89.0, 1, 2, None),
    (3, 1, None, None, None, None, 3000.0),
    (3, 2, "storey_code", 0.5, 3, 4, None),
    (3, 3, None, None, None, None, 5000.0),
]


def test_prediction_is_mean_of_leaf_values(spark):
    forest = ImportedForest.from_nodes(
        create_local_df(spark, NODES, NODE_SCHEMA), FEATURES
    )
    df = create_local_df(
        spark,
        [(89.0, 9), (89.5, 0), (120.0, 1)],
        "floor_area_sqm double, storey_code int",
    )
    assert to_sorted_tuples(forest.predict(df, "price")) == [
        (89.0, 9, 2000.0),
        (89.5, 0, 3000.0),
        (120.0, 1, 5000.0),
    ]


def test_value_equal_to_threshold_takes_left_branch(spark):
    nodes = [
        (0, 0, "x", 0.1, 1, 2, None),
        (0, 1, None, None, None, None, 1.0),
        (0, 2, None, None, None, None, 2.0),
    ]
    forest = ImportedForest.from_nodes(
        create_local_df(spark, nodes, NODE_SCHEMA), ["x"]
    )
    df = create_local_df(spark, [(0.1,), (0.1 + 1e-12,)], "x double")
    assert [price for _, price in to_sorted_tuples(forest.predict(df, "price"))] == [
        1.0,
        2.0,
    ]


@pytest.mark.parametrize(
    "node, problem",
    [
        ((3, 9, "storey_code", 0.5, 3, 4, None), "without gaps"),
        ((3, 2, "colour", 0.5, 3, 4, None), "known features"),
        ((3, 2, "storey_code", 0.5, 0, 4, None), "both children"),
        ((3, 2, "storey_code", 0.5, 3, None, None), "both children"),
        ((3, 2, None, None, None, None, None), "value in each leaf"),
    ],
)
def test_rejects_invalid_tree(spark, node, problem):
    nodes = [other for other in NODES if other[:2] != (3, 2)] + [node]
    with pytest.raises(InvalidForestError, match=f"Tree 3 .*{problem}"):
        ImportedForest.from_nodes(create_local_df(spark, nodes, NODE_SCHEMA), FEATURES)


@pytest.mark.parametrize("nodes", [[], NODES])
def test_rejects_empty_or_oversized_forest(spark, monkeypatch, nodes):
    monkeypatch.setattr(imported, "MAX_NODES", 5)
    with pytest.raises(InvalidForestError, match="between 1 and 5"):
        ImportedForest.from_nodes(create_local_df(spark, nodes, NODE_SCHEMA), FEATURES)


def test_cli_prices_requests_without_training(spark, awkward_input, tmp_path):
    forest_dir = str(tmp_path / "forest")
    output_dir = str(tmp_path / "prices")
    create_local_df(spark, NODES, NODE_SCHEMA).write.parquet(forest_dir)
    main(
        [
            "value-imported",
            "--input-dir",
            awkward_input,
            "--forest-dir",
            forest_dir,
            "--output-dir",
            output_dir,
        ]
    )

    exported_df = spark.read.csv(latest_version(spark, output_dir).path, header=True)
    results = [
        row[1:]
        for row in to_sorted_tuples(exported_df, "request_id", "status", "price_text")
    ]
    unpriced = [("incomplete", None)] * 2 + [("no_location", None)] * 3
    assert results == [("ok", "3,000"), ("ok", "3,000"), ("ok", "5,000"), *unpriced]
