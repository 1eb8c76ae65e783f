"""Positions and distances on the earth as native expressions. Angles are degrees, lengths km."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Point(NamedTuple):
    """A fixed place, such as a landmark."""

    latitude: float | None
    longitude: float | None


class Position(NamedTuple):
    """Cartesian coordinates around the earth's centre; ``z`` points to the north pole."""

    x: Column
    y: Column
    z: Column


@dataclass(frozen=True)
class Earth:
    """A model of the earth's shape."""

    radius_km: float
    flattening: float

    @property
    def polar_radius_km(self) -> float:
        return self.radius_km * (1 - self.flattening)

    @property
    def second_eccentricity_squared(self) -> float:
        return (self.radius_km / self.polar_radius_km) ** 2 - 1

    def position(self, latitude: Column, longitude: Column) -> Position:
        """Where a place on the surface lies in space."""
        phi = F.radians(latitude)
        lam = F.radians(longitude)
        squash = (1 - self.flattening) ** 2
        normal = (
            self.radius_km / F.sqrt(1 - (1 - squash) * F.sin(phi) ** 2)
            if self.flattening
            else self.radius_km
        )
        from_axis = normal * F.cos(phi)
        return Position(
            from_axis * F.cos(lam), from_axis * F.sin(lam), normal * squash * F.sin(phi)
        )


SPHERE = Earth(6371.0, 0.0)
WGS84 = Earth(6378.137, 1 / 298.257223563)


def has_coordinates() -> Column:
    """Whether the row has both coordinates."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on ``SPHERE``; null if a coordinate is."""
    north = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    east = (
        F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    )
    half_angle = F.asin(F.sqrt(F.least(north + east, F.lit(1.0))))
    return F.when(
        (lat1 + lon1 + lat2 + lon2).isNotNull(), 2 * SPHERE.radius_km * half_angle
    )


def squared_chord(start: Position, end: Position) -> Column:
    """The squared length of the straight line between two positions, which no path on the surface undercuts."""
    dx, dy, dz = (b - a for a, b in zip(start, end, strict=True))
    return dx * dx + dy * dy + dz * dz


def short_geodesic_km(start: Position, end: Position, earth: Earth = WGS84) -> Column:
    """The distance along the ellipsoid, right to a millimetre up to 200 km.

    So short a geodesic is an arc over the chord, bent as the surface is in that direction at the
    midpoint. That needs no iteration and so stays inside generated code.
    """
    chord = F.sqrt(squared_chord(start, end))
    stretch = earth.second_eccentricity_squared
    steepness = F.coalesce(F.try_divide(end.z - start.z, chord), F.lit(0.0))
    height = (start.z + end.z) / (2 * earth.polar_radius_km)
    diameter = (
        2
        * earth.radius_km
        * F.sqrt(1 + stretch * height**2)
        / (1 + stretch * steepness**2)
    )
    return diameter * F.asin(chord / diameter)
