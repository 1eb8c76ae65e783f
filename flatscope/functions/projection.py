"""Convert national grid coordinates (EPSG:3414) to WGS-84 degrees using Krueger's transverse Mercator series."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatscope.functions.geo import WGS84

# EPSG:3414 parameters: origin in degrees, false easting and northing in metres, scale factor 1.
ORIGIN_LATITUDE = 1 + 22 / 60
ORIGIN_LONGITUDE = 103 + 50 / 60
FALSE_EASTING = 28001.642
FALSE_NORTHING = 38744.572

_N = WGS84.flattening / (2 - WGS84.flattening)
_RECTIFYING_RADIUS_M = 1000 * WGS84.radius_km / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Coefficients of sin(2x), sin(4x), sin(6x) and sin(8x), to fourth order in the third flattening.
_TO_RECTIFYING = {
    2: -3 * _N / 2 + 9 * _N**3 / 16,
    4: 15 * _N**2 / 16 - 15 * _N**4 / 32,
    6: -35 * _N**3 / 48,
    8: 315 * _N**4 / 512,
}
_TO_CONFORMAL = {
    2: _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    4: _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    6: 17 * _N**3 / 480 - 37 * _N**4 / 840,
    8: 4397 * _N**4 / 161280,
}
_TO_GEODETIC = {
    2: 2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    4: 7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    6: 56 * _N**3 / 15 - 136 * _N**4 / 35,
    8: 4279 * _N**4 / 630,
}


def grid_to_degrees(easting: Column, northing: Column) -> tuple[Column, Column]:
    """Convert easting and northing in metres to latitude and longitude."""
    xi_origin = math.radians(ORIGIN_LATITUDE)
    xi_origin += sum(c * math.sin(k * xi_origin) for k, c in _TO_RECTIFYING.items())
    xi = (northing - FALSE_NORTHING) / _RECTIFYING_RADIUS_M + xi_origin
    eta = (easting - FALSE_EASTING) / _RECTIFYING_RADIUS_M

    xi_prime = xi - sum(
        c * F.sin(k * xi) * F.cosh(k * eta) for k, c in _TO_CONFORMAL.items()
    )
    eta_prime = eta - sum(
        c * F.cos(k * xi) * F.sinh(k * eta) for k, c in _TO_CONFORMAL.items()
    )
    conformal_lat = F.asin(F.sin(xi_prime) / F.cosh(eta_prime))
    latitude = conformal_lat + sum(
        c * F.sin(k * conformal_lat) for k, c in _TO_GEODETIC.items()
    )
    return F.degrees(latitude), ORIGIN_LONGITUDE + F.degrees(
        F.atan2(F.sinh(eta_prime), F.cos(xi_prime))
    )
