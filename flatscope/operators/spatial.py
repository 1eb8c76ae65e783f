"""An exact radius join, implemented as an equi-join on grid cells.

Earth-centred 3D space is divided into cubic cells twice as wide as the radius. Everything within the
radius of a point lies in its eight nearest cells, so one side is replicated to those eight and joined
on the other side's containing cell. Each pair is produced exactly once, the cost scales with the number
of neighbours rather than with the Cartesian product, and the equator, the date line and the poles
need no special handling.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.functions.geo import (
    SPHERE,
    Earth,
    Position,
    haversine_km,
    has_coordinates,
    short_geodesic_km,
    squared_chord,
)
from flatscope.operators.joins import lookup_join, pair_join
from flatscope.operators.sizing import estimated_bytes
from flatscope.schemas import LOCATION_COLUMNS
from flatscope.storage.scratch import materialize

MAX_RADIUS_KM = 200.0

# A cell's three indices are packed into one long, 21 bits each, which is enough for cells of 10 m or more.
_AXIS_STRIDES = {"x": 1 << 42, "y": 1 << 21, "z": 1}
_MIN_CELL_KM = 0.01
_CORNER_OFFSETS = [
    sum(steps) for steps in product(*((0, stride) for stride in _AXIS_STRIDES.values()))
]

# Up to MAX_RADIUS_KM, the surface distance exceeds the chord length by less than this fraction.
_CHORD_TOLERANCE = 1e-4
_ROUNDING_TOLERANCE_KM = 1e-9


def radius_join(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    earth: Earth = SPHERE,
    on: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Join each point to every target within ``radius_km`` that also matches on the ``on`` columns.

    Both sides need ``latitude`` and ``longitude``; rows with a null coordinate never match. The result
    has the point columns, the remaining target columns and ``distance_km``.
    """
    if not 0 <= radius_km <= MAX_RADIUS_KM:
        raise ValueError(
            f"The radius must lie between 0 and {MAX_RADIUS_KM} km, not {radius_km}."
        )
    left = _JoinSide.of(points, "_point", earth)
    right = _JoinSide.of(targets, "_target", earth)
    if earth == SPHERE:
        distance = haversine_km(*left.location, *right.location)
    else:
        distance = short_geodesic_km(left.position, right.position, earth)

    # The cheap chord check resolves most candidates; only pairs near the boundary need the exact distance.
    chord_sq = squared_chord(left.position, right.position)
    within_outer_bound = chord_sq <= (radius_km + _ROUNDING_TOLERANCE_KM) ** 2
    within_inner_bound = (
        chord_sq
        < max(radius_km * (1 - _CHORD_TOLERANCE) - _ROUNDING_TOLERANCE_KM, 0.0) ** 2
    )
    within_radius = within_outer_bound & (
        within_inner_bound
        | (distance <= radius_km if inclusive else distance < radius_km)
    )

    larger, smaller = (
        (right, left)
        if estimated_bytes(points) < estimated_bytes(targets)
        else (left, right)
    )
    cell_km = max(2 * (radius_km + _ROUNDING_TOLERANCE_KM), _MIN_CELL_KM)
    pairs = pair_join(
        larger.in_own_cube(cell_km),
        smaller.in_nearest_cubes(cell_km),
        ["_cell", *on],
        within_radius,
        len(_CORNER_OFFSETS),
    )
    target_columns = [
        column for column in targets.columns if column not in (*LOCATION_COLUMNS, *on)
    ]
    pairs_with_coords = pairs.withColumns(
        dict(zip(LOCATION_COLUMNS, left.location, strict=True))
    )
    return pairs_with_coords.select(
        *points.columns, *target_columns, distance.alias("distance_km")
    )


def distinct_locations(points: DataFrame) -> DataFrame:
    """Return the distinct non-null coordinates. Many sales share a block, so this greatly reduces downstream work."""
    return points.where(has_coordinates()).select(*LOCATION_COLUMNS).distinct()


class UniqueLocations(NamedTuple):
    """A DataFrame's distinct coordinates, including nulls, materialized with their row counts (``n_rows``).

    Run searches on ``located``, then join the results back to the input with ``hand_back``. Skewed
    locations are detected from the materialized counts, so the input is scanned only twice.
    """

    sizes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, *extra_aggs: Column) -> Self:
        """Materialize the row count and any ``extra_aggs`` per location."""
        return cls(
            materialize(
                df.groupBy(*LOCATION_COLUMNS).agg(
                    F.count("*").alias("n_rows"), *extra_aggs
                )
            )
        )

    @property
    def located(self) -> DataFrame:
        return self.sizes.where(has_coordinates()).select(*LOCATION_COLUMNS)

    def hand_back(
        self,
        df: DataFrame,
        location_results: DataFrame,
        how: str = "left",
        condition: Column | None = None,
    ) -> DataFrame:
        return lookup_join(
            df, location_results, LOCATION_COLUMNS, how, condition, self.sizes
        )


class _JoinSide(NamedTuple):
    """One side of a radius join, filtered to rows with coordinates, with prefixed coordinate and position columns.

    The position and cell columns are made non-nullable. Otherwise the optimizer would add a null check
    for each before the join, and re-evaluate all the trigonometry in every check.
    """

    rows: DataFrame
    prefix: str
    location: list[Column]
    position: Position

    @classmethod
    def of(cls, df: DataFrame, prefix: str, earth: Earth) -> Self:
        renames = {axis: f"{prefix}_{axis}" for axis in LOCATION_COLUMNS}
        location = list(map(F.col, renames.values()))
        axes = earth.position(*location)._asdict()
        position = {
            f"{prefix}_{axis}": F.coalesce(value, F.lit(0.0))
            for axis, value in axes.items()
        }
        # In skewed cells, rows without an id column are distributed by a hash of their location.
        location_hash = {f"{prefix}_spot_id": F.xxhash64(*location)}
        prepared = (
            df.where(has_coordinates())
            .withColumnsRenamed(renames)
            .withColumns(position | location_hash)
        )
        return cls(prepared, prefix, location, Position(*map(F.col, position)))

    def in_own_cube(self, cell_km: float) -> DataFrame:
        return self.rows.selectExpr("*", f"{self._cube(cell_km, shift=0.0)} AS _cell")

    def in_nearest_cubes(self, cell_km: float) -> DataFrame:
        replicated = self.rows.withColumn("_corner", F.explode(F.lit(_CORNER_OFFSETS)))
        return replicated.selectExpr(
            "*", f"{self._cube(cell_km, shift=-0.5)} + _corner AS _cell"
        )

    def _cube(self, cell_km: float, shift: float) -> str:
        indices = {
            axis: f"floor({self.prefix}_{axis} / {cell_km!r}D + {shift!r}D)"
            for axis in _AXIS_STRIDES
        }
        cell_id = " + ".join(
            f"{indices[axis]} * {stride}L" for axis, stride in _AXIS_STRIDES.items()
        )
        return f"coalesce({cell_id}, 0L)"
