"""Test that training does not broadcast tables whose size grows with the input."""

import re
from functools import partial

import pytest

from flatscope.ml.forest import ForestSettings
from flatscope.operators.sizing import estimated_bytes
from flatscope.plans import runs, training
from flatscope.plans.proximity import group_amenities_by_location
from flatscope.queries import models
from flatscope.queries.context import QueryContext
from flatscope.schemas import COUNT_COLUMNS
from tests import awkward_inputs
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    recorded_plans,
    spark_setting,
    write_inputs,
)


@pytest.fixture(scope="module")
def spread_input(spark, tmp_path_factory) -> str:
    """Write synthetic flats at enough distinct locations that the radius join replicates the amenities side."""
    locations = [(1.3 + i / 7919, 103.8 + i / 104_729) for i in range(3000)]
    flats = [
        awkward_inputs.make_flat(location, resale_price=3e5 + i)
        for i, location in enumerate(locations)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("spread"), awkward_inputs.TABLES | {"flats": flats}
    )


@pytest.fixture(autouse=True)
def quick_forests(monkeypatch):
    """Train small forests for speed; the joins under test do not depend on forest size."""
    for module, name in (
        (runs, "run_model_training"),
        (training, "validate_and_publish"),
    ):
        monkeypatch.setattr(
            module,
            name,
            partial(getattr(module, name), settings=ForestSettings(trees=2, depth=2)),
        )


def find_broadcast_joins(plans: list[str], join_key: str) -> list[str]:
    """Return the broadcast joins on the join key, asserting that at least one join of any type uses it."""
    nodes = [node for plan in plans for node in plan.split("\n\n")]
    joins = [node for node in nodes if re.search(rf"Left keys .*\b{join_key}#", node)]
    assert joins
    return [node for node in joins if "BroadcastHashJoin" in node]


@pytest.mark.parametrize(
    "query",
    [
        models.linear_feature_importance,
        models.linear_price_predictions,
        models.model_version_reload,
        models.forest_out_of_bag_predictions,
    ],
)
def test_training_does_not_broadcast_amenities_near_threshold(
    spark, spread_input, query
):
    amenities_df = group_amenities_by_location(
        QueryContext(spark, spread_input).read("amenities"), COUNT_COLUMNS
    )
    # The amenities exceed this threshold once the join adds its columns, but fit again after column pruning.
    threshold = estimated_bytes(amenities_df) * 3 // 2
    with spark_setting(spark, BROADCAST_THRESHOLD_KEY, threshold), recorded_plans(
        spark
    ) as plans:
        query(spark, spread_input)
    assert not find_broadcast_joins(plans, "_cell")


@pytest.mark.parametrize(
    "query", [models.model_training_run, models.model_version_metrics]
)
def test_rank_tables_for_holdout_metrics_are_not_broadcast(spark, spread_input, query):
    with recorded_plans(spark) as plans:
        query(spark, spread_input)
    assert not find_broadcast_joins(plans, "observed") and not find_broadcast_joins(
        plans, "predicted"
    )
