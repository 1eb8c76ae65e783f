"""Tests for quantiles, ranks, linear fits and metrics, using NumPy and pandas as references."""

import numpy as np
import pandas as pd
import pytest

from flatscope.operators import summaries
from flatscope.operators.ranking import with_preceding_weight
from flatscope.session import create_local_df
from tests.support import spark_setting, to_sorted_tuples

POINT_SCHEMA = "point_id bigint, x double, y double"
PREDICTION_SCHEMA = "flat_id bigint, observed double, predicted double"


def to_indexed_rows(*columns) -> list[tuple]:
    return [(index, *values) for index, values in enumerate(zip(*columns, strict=True))]


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "single": np.array([4.0]),
        "pair": np.array([1.0, 2.0]),
        "equal": np.full(50, 0.1),
        "ties": rng.integers(-5, 30, 400).astype(float),
        "long tail": np.append(rng.lognormal(0, 3, 900), [1e15, -1e12]),
        "tight cluster": np.append(1 + rng.random(300) * 1e-12, [0.0, 1e6]),
    }


def test_preceding_weight_accumulates_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS weight")
    with spark_setting(spark, "spark.sql.adaptive.enabled", False):
        actual = to_sorted_tuples(with_preceding_weight(df, ["id"]))
    assert [preceding_weight for *_, preceding_weight in actual] == [
        sum(i % 7 for i in range(row_id)) for row_id in range(500)
    ]


@pytest.mark.parametrize("values", [[0.0, 0.3, 0.35, 9.9, 10.0], [7.0, 7.0]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=5)
    df = create_local_df(spark, [(value,) for value in [*values, None]], "area double")
    np.testing.assert_allclose(
        to_sorted_tuples(summaries.compute_histogram(df, "area", 5)),
        to_indexed_rows(edges[:-1], edges[1:], counts),
    )


def test_rank_top_and_bottom_breaks_near_ties_by_name(spark):
    df = create_local_df(
        spark,
        [("b", 1 + 1e-9), ("a", 1.0), ("c", 1 - 1e-9), ("d", 2.0)],
        "name string, score double",
    )
    rankings = to_sorted_tuples(
        summaries.rank_top_and_bottom(df, "score", "name", places=2),
        "side",
        "rank",
        "name",
    )
    assert rankings == [
        ("bottom", 1, "a"),
        ("bottom", 2, "b"),
        ("top", 1, "d"),
        ("top", 2, "a"),
    ]


def test_standardise_uses_population_stddev(spark):
    df = create_local_df(
        spark,
        [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)],
        "a int, b double, c double",
    )
    scaling_params = summaries.fit_scaling_params(df, ["a", "b", "c"])
    assert scaling_params == [
        ("a", 2, 2.0, 1.0),
        ("b", 3, pytest.approx(0.1), 1.0),
        ("c", 0, None, None),
    ]
    assert to_sorted_tuples(summaries.standardise(df, scaling_params), "a", "c") == [
        (None, None),
        (-1.0, None),
        (1.0, None),
    ]
