"""Tests for grid-based spatial joins against brute force, focusing on geographic edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from flatscope.operators.sizing import estimated_bytes
from flatscope.operators.spatial import radius_join
from flatscope.session import create_local_df
from flatscope.storage.scratch import materialize
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    get_physical_plan,
    spark_setting,
    to_sorted_tuples,
)

POINT_SCHEMA = "point_id bigint, latitude double, longitude double"
TARGET_SCHEMA = "target_id bigint, kind string, latitude double, longitude double"
KINDS = ["a", "b", "c"]

# A city, the equator at the prime meridian, the antimeridian, the Arctic and the South Pole.
CENTRES = [(1.3, 103.8), (0.0, 0.0), (-17.0, 180.0), (78.0, 15.0), (-89.97, 0.0)]


def generate_random_points(
    seed: int, points_per_centre: int, spread_degrees: float
) -> list[tuple[float, float]]:
    rng = np.random.default_rng(seed)
    centres = np.repeat(CENTRES, points_per_centre, axis=0)
    latitudes = np.clip(
        centres[:, 0] + rng.uniform(-spread_degrees, spread_degrees, len(centres)),
        -90,
        90,
    )
    longitudes = centres[:, 1] + rng.uniform(
        -spread_degrees, spread_degrees, len(centres)
    ) / np.cos(np.radians(centres[:, 0]))
    return list(
        zip(latitudes.tolist(), ((longitudes + 180) % 360 - 180).tolist(), strict=True)
    )


def haversine_distance_km(start: tuple, end: tuple) -> float:
    if None in (*start, *end):
        return np.inf
    (lat1, lon1), (lat2, lon2) = np.radians([start, end])
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return float(2 * 6371 * np.arcsin(np.sqrt(min(haversine, 1))))


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    coordinates = generate_random_points(1, 30, 0.03)
    duplicates = [coordinates[0]] * 70
    return [
        (point_id, *lat_lon)
        for point_id, lat_lon in enumerate(
            [*coordinates, *duplicates, (None, 103.8), (40.0, 40.0)]
        )
    ]


@pytest.fixture(scope="module")
def targets(points) -> list[tuple]:
    coordinates = [
        *generate_random_points(2, 20, 0.03),
        points[0][1:],
        points[0][1:],
        (1.3, None),
    ]
    return [
        (target_id, "ab"[target_id % 2], *lat_lon)
        for target_id, lat_lon in enumerate(coordinates)
    ]


def test_radius_join_matches_boundary_target_only_when_inclusive(spark):
    point_df = create_local_df(spark, [(1, 1.3, 103.8)], POINT_SCHEMA)
    target_df = create_local_df(spark, [(1, "a", 1.31, 103.81)], TARGET_SCHEMA)
    distance_km = radius_join(point_df, target_df, 5.0).first().distance_km
    assert radius_join(point_df, target_df, distance_km).count() == 1
    assert radius_join(point_df, target_df, distance_km, inclusive=False).count() == 0


@pytest.mark.parametrize("radius", [-1.0, 201.0])
def test_radius_join_rejects_out_of_range_radius(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        radius_join(
            create_local_df(spark, [], POINT_SCHEMA),
            create_local_df(spark, [], TARGET_SCHEMA),
            radius,
        )


def test_replicated_rows_count_towards_broadcast_threshold(spark, points, targets):
    def get_join_plan(threshold_bytes: int) -> str:
        with spark_setting(spark, BROADCAST_THRESHOLD_KEY, threshold_bytes):
            join_inputs = create_local_df(spark, points, POINT_SCHEMA), create_local_df(
                spark, targets, TARGET_SCHEMA
            )
            return get_physical_plan(radius_join(*join_inputs, 2.0))

    assert "BroadcastHashJoin" in get_join_plan(100_000)
    assert "Broadcast" not in get_join_plan(10_000)


def test_replicated_rows_are_not_broadcast_after_column_pruning(spark, points, targets):
    large_points_df = materialize(
        create_local_df(
            spark,
            [(1, *lat_lon) for lat_lon in generate_random_points(5, 2000, 0.03)],
            POINT_SCHEMA,
        )
    )
    unused_columns = {f"note_{i}": F.lit("unread") for i in range(20)}
    wide_targets_df = materialize(
        create_local_df(spark, targets, TARGET_SCHEMA).withColumns(unused_columns)
    )
    with spark_setting(
        spark, BROADCAST_THRESHOLD_KEY, estimated_bytes(wide_targets_df) // 2
    ):
        assert "Broadcast" not in get_physical_plan(
            radius_join(large_points_df, wide_targets_df, 2.0).select(
                "point_id", "kind"
            )
        )


def test_filters_do_not_recompute_trigonometric_expressions(spark, points, targets):
    join_inputs = materialize(
        create_local_df(spark, points, POINT_SCHEMA)
    ), materialize(create_local_df(spark, targets, TARGET_SCHEMA))
    filters = [
        line
        for line in get_physical_plan(radius_join(*join_inputs, 2.0)).splitlines()
        if line.startswith("Condition")
    ]
    assert filters and not any("COS" in condition for condition in filters)
