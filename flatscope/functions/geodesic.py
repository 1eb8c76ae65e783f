"""WGS-84 geodesic distance at any range (Vincenty, 1975), computed on Arrow batches.

The algorithm is iterative and a poor fit for column expressions, so it is vectorized with NumPy.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from flatscope.functions.geo import WGS84, Point

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FLATTENING = WGS84.flattening
_POLAR_RADIUS_KM = WGS84.polar_radius_km
_SECOND_ECCENTRICITY_SQUARED = WGS84.second_eccentricity_squared
_TOLERANCE_RADIANS = 1e-14
_MAX_STEPS = 20
_BISECTION_STEPS = 100


def geodesic_km(latitude: Column, longitude: Column, target: Point) -> Column:
    """Return the geodesic distance to a fixed point, or null if either coordinate is null."""
    target_lat, target_lon = target

    @F.pandas_udf(DoubleType())
    def geodesic(latitudes: pd.Series, longitudes: pd.Series) -> pd.Series:
        return pd.Series(
            _distances(
                latitudes.to_numpy(float),
                longitudes.to_numpy(float),
                target_lat,
                target_lon,
            )
        )

    return geodesic(latitude, longitude)


def _distances(
    latitudes: np.ndarray, longitudes: np.ndarray, target_lat: float, target_lon: float
) -> np.ndarray:
    u1, u2 = (
        np.arctan((1 - _FLATTENING) * np.tan(np.radians(lat)))
        for lat in (latitudes, target_lat)
    )
    delta_lon = np.abs(longitudes - target_lon) % 360
    delta_lon = np.radians(np.minimum(delta_lon, 360 - delta_lon))
    lam = delta_lon
    for _ in range(_MAX_STEPS):
        distance, correction = _arc_length_and_correction(
            u1, u2, np.sin(lam), np.cos(lam)
        )
        unconverged = np.abs(delta_lon + correction - lam) > _TOLERANCE_RADIANS
        if not unconverged.any():
            return distance
        lam = delta_lon + correction
    distance[unconverged] = _antipodal_distances(
        u1[unconverged], u2, np.pi - delta_lon[unconverged]
    )
    return distance


def _antipodal_distances(
    u1: np.ndarray, u2: float, lon_supplement: np.ndarray
) -> np.ndarray:
    """Solve by bisection for nearly antipodal points, where fixed-point iteration does not converge."""
    # Exactly opposite latitudes have two shortest paths; perturb by a few micrometres to break the tie.
    u1 = np.where(np.abs(u1 + u2) < 1e-12, 1e-12 - u2, u1)
    low = np.zeros_like(lon_supplement)
    high = lon_supplement
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        distance, correction = _arc_length_and_correction(
            u1, u2, np.sin(mid), -np.cos(mid)
        )
        overshoots = mid + correction > lon_supplement
        low = np.where(overshoots, low, mid)
        high = np.where(overshoots, mid, high)
    return distance


def _arc_length_and_correction(
    u1: np.ndarray, u2: float, sin_lam: np.ndarray, cos_lam: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ellipsoidal length and longitude correction for an arc on the auxiliary sphere.

    In Vincenty's notation, ``u1`` and ``u2`` are the reduced latitudes, lambda is the longitude difference
    on the sphere, sigma is the angular distance and alpha is the azimuth at the equator.
    """
    sin_u1 = np.sin(u1)
    cos_u1 = np.cos(u1)
    sin_u2 = np.sin(u2)
    cos_u2 = np.cos(u2)
    sin_sigma = np.hypot(cos_u2 * sin_lam, cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam)
    cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
    sigma = np.arctan2(sin_sigma, cos_sigma)
    sin_alpha = _safe_divide(cos_u1 * cos_u2 * sin_lam, sin_sigma)
    cos_sq_alpha = 1 - sin_alpha**2
    cos_2sigma_m = np.clip(
        cos_sigma - _safe_divide(2 * sin_u1 * sin_u2, cos_sq_alpha), -1, 1
    )
    second_order_term = cos_sigma * (2 * cos_2sigma_m**2 - 1)

    c = _FLATTENING / 16 * cos_sq_alpha * (4 + _FLATTENING * (4 - 3 * cos_sq_alpha))
    correction = (
        (1 - c)
        * _FLATTENING
        * sin_alpha
        * (sigma + c * sin_sigma * (cos_2sigma_m + c * second_order_term))
    )

    root = np.sqrt(1 + _SECOND_ECCENTRICITY_SQUARED * cos_sq_alpha)
    k = (root - 1) / (root + 1)
    b = k * (1 - 3 * k**2 / 8)
    third_order_term = (
        b / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (4 * cos_2sigma_m**2 - 3)
    )
    delta_sigma = (
        b * sin_sigma * (cos_2sigma_m + b / 4 * (second_order_term - third_order_term))
    )
    return (
        _POLAR_RADIUS_KM * (1 + k**2 / 4) / (1 - k) * (sigma - delta_sigma),
        correction,
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(denominator), where=denominator != 0
    )
