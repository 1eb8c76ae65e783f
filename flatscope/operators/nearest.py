"""Nearest-neighbour search per target kind, using radius joins that expand only for unmatched locations.

The closest match within a fully searched radius is the true nearest neighbour, so the result is exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.functions.geo import Earth, has_coordinates
from flatscope.operators.columns import union_by_name
from flatscope.operators.spatial import radius_join
from flatscope.schemas import LOCATION_COLUMNS
from flatscope.storage.scratch import materialize

# If the unmatched locations can produce at most this many pairs, skip straight to the maximum radius.
MAX_BRUTE_FORCE_PAIRS = 10_000_000

_RADIUS_GROWTH = 4


def find_nearest_by_kind(
    locations: DataFrame,
    targets: DataFrame,
    kinds: Sequence[str],
    count_radius_km: float,
    max_radius_km: float,
    earth: Earth,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the nearest-target distance and nearby-target count per kind for each of the distinct ``locations``.

    The result has the coordinates and one struct per kind, with ``n_within`` and ``distance_km``. The distance
    is null if no target is closer than ``max_radius_km``. If ``id_columns`` are given, the struct also identifies
    the nearest ``target``, with ties broken by those columns. This requires a sort, so pass them only if needed.
    """
    if not 0 < count_radius_km < max_radius_km:
        raise ValueError("The counting radius must be positive and below the limit.")
    target_locations = materialize(
        _group_targets_by_location(targets, kinds, id_columns)
    )
    n_target_locations = target_locations.count()
    agg_exprs = [
        _summarize_kind(kind, count_radius_km, bool(id_columns)) for kind in kinds
    ]
    is_complete = F.least(
        F.lit(True), *(F.col(kind)["distance_km"].isNotNull() for kind in kinds)
    )

    radius, completed = count_radius_km, []
    candidates = union_by_name(
        [radius_join(locations, target_locations, radius, earth), locations]
    )
    while True:
        nearest = materialize(candidates.groupBy(*LOCATION_COLUMNS).agg(*agg_exprs))
        incomplete = nearest.where(~is_complete)
        if radius == max_radius_km or not (n_incomplete := incomplete.count()):
            return union_by_name([*completed, nearest])
        completed.append(nearest.where(is_complete))

        radius = (
            max_radius_km
            if n_incomplete * n_target_locations <= MAX_BRUTE_FORCE_PAIRS
            else min(radius * _RADIUS_GROWTH, max_radius_km)
        )
        partial_results = unpivot_kinds(incomplete, kinds)
        unmatched = partial_results.where(F.col("distance_km").isNull()).select(
            *LOCATION_COLUMNS, "kind"
        )
        candidates = union_by_name(
            [
                radius_join(
                    unmatched,
                    target_locations,
                    radius,
                    earth,
                    on=["kind"],
                    inclusive=False,
                ),
                partial_results,
            ]
        )


def unpivot_kinds(nearest: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Unpivot the structs from ``find_nearest_by_kind`` into rows with a ``kind`` and the struct fields."""
    id_columns = [column for column in nearest.columns if column not in kinds]
    return nearest.unpivot(id_columns, list(kinds), "kind", "nearest").select(
        *id_columns, "kind", "nearest.*"
    )


def _group_targets_by_location(
    targets: DataFrame, kinds: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Aggregate targets to one row per kind and location, so co-located targets are searched only once."""
    target_aggs = [F.min(F.struct(*id_columns)).alias("target")] if id_columns else []
    return (
        targets.where(F.col("kind").isin(*kinds) & has_coordinates())
        .groupBy("kind", *LOCATION_COLUMNS)
        .agg(F.count("*").alias("n_within"), *target_aggs)
    )


def _summarize_kind(kind: str, count_radius_km: float, include_target: bool) -> Column:
    distance = F.when(F.col("kind") == kind, F.col("distance_km"))
    fields = [
        F.sum(
            F.when(distance <= count_radius_km, F.col("n_within")).otherwise(0)
        ).alias("n_within"),
        F.min(distance).alias("distance_km"),
    ]
    if include_target:
        fields.append(
            F.min(F.when(distance.isNotNull(), F.struct("distance_km", "target")))[
                "target"
            ].alias("target")
        )
    return F.struct(*fields).alias(kind)
