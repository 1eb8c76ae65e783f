"""Test diffing two snapshots of flat-amenity pairs without shuffling individual pairs."""

import re

import pytest
from pyspark.sql import functions as F

from flatscope.plans.audits import diff_pairs
from flatscope.schemas import COUNT_COLUMNS
from flatscope.session import create_local_df
from tests.support import recorded_plans, to_sorted_tuples

PAIR_SCHEMA = "kind string, flat_id bigint, amenity_id bigint, distance_km double"
DISTANCES_BEFORE = {
    1: {7: 0.5, 8: 1.0},
    2: {7: 0.5, 8: 1.0},
    3: {7: 1.5},
    4: {},
    5: {},
    None: {8: 0.1},
}
DISTANCES_AFTER = {
    1: {8: 0.9, 9: 1.2},
    2: {8: 0.9, 9: 1.2},
    3: {},
    4: {9: 0.2},
    5: {},
    None: {8: 0.3},
}


@pytest.mark.parametrize("scattered", [False, True])
def test_diff_is_exact_for_any_row_order_and_does_not_shuffle_pair_distances(
    spark, scattered
):
    def build_snapshot(park_distances: dict) -> tuple:
        pairs = [
            ("park", flat_id, *pair)
            for flat_id, distances in park_distances.items()
            for pair in distances.items()
        ]
        if scattered:
            pairs = sorted(pairs, key=lambda pair: pair[2]) + pairs[:1]
        flats_df = create_local_df(
            spark,
            [
                (flat_id, len(distances))
                for flat_id, distances in park_distances.items()
            ],
            "flat_id bigint, n bigint",
        )
        counts = {
            column: F.col("n") * int(kind == "park")
            for kind, column in COUNT_COLUMNS.items()
        }
        return flats_df.withColumns(counts), create_local_df(
            spark, pairs, PAIR_SCHEMA
        ).coalesce(1)

    expected = {
        (flat_id, kind): (0, 0, 0, 0, None)
        for flat_id in DISTANCES_BEFORE
        for kind in COUNT_COLUMNS
    }
    for flat_id, old in DISTANCES_BEFORE.items():
        new = DISTANCES_AFTER[flat_id]
        change_counts = len(new.keys() - old), len(old.keys() - new)
        expected[flat_id, "park"] = (
            len(old),
            len(new),
            *change_counts,
            min(new.values(), default=None),
        )

    with recorded_plans(spark) as plans:
        actual = to_sorted_tuples(
            diff_pairs(
                *build_snapshot(DISTANCES_BEFORE), *build_snapshot(DISTANCES_AFTER)
            )
        )
    assert {row[:2]: row[2:] for row in actual} == expected and len(actual) == len(
        expected
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    assert shuffle_inputs and set(re.findall(r"\w+_km", "".join(shuffle_inputs))) == {
        "nearest_km"
    }
