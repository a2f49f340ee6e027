"""Reference map projections of single points, computed from definitions instead of the library's series expansions."""

import cmath
import math

import numpy as np

from landgauge.functions.crs import ECCENTRICITY, SEMI_MAJOR_M

_CYLINDER_SCALE_FACTOR = math.cos(math.radians(30)) / math.sqrt(1 - ECCENTRICITY**2 / 4)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(30)


def transverse_mercator(lon_from_meridian, lat):
    """Return ``northing + i * easting`` by analytically continuing the meridian arc to complex isometric latitudes."""
    e = ECCENTRICITY
    isometric = complex(
        math.asinh(math.tan(lat)) - e * math.atanh(e * math.sin(lat)), lon_from_meridian
    )
    complex_lat = lat
    for _ in range(30):
        complex_lat = 2 * cmath.atan(
            cmath.tanh((isometric + e * cmath.atanh(e * cmath.sin(complex_lat))) / 2)
        )
    curvature_radii = (1 - e**2) / (
        1 - (e * np.sin(complex_lat * (_NODES + 1) / 2)) ** 2
    ) ** 1.5
    return 0.9996 * SEMI_MAJOR_M * complex_lat / 2 * (_WEIGHTS @ curvature_radii)


def utm(lon, lat, epsg):
    point = transverse_mercator(
        math.radians(lon + 183 - 6 * (epsg % 100)), math.radians(lat)
    )
    return float(500_000 + point.imag), float(point.real + (1e7 if epsg > 32700 else 0))


def mollweide(lon, lat):
    angle = _bisect(
        lambda t: 2 * t + math.sin(2 * t),
        math.pi * math.sin(math.radians(lat)),
        math.pi / 2,
    )
    return math.sqrt(2) * SEMI_MAJOR_M * lon / 90 * math.cos(angle), math.sqrt(
        2
    ) * SEMI_MAJOR_M * math.sin(angle)


def equal_area(lon, lat):
    e = ECCENTRICITY
    sin_lat = math.sin(math.radians(lat))
    q = (1 - e**2) * (sin_lat / (1 - (e * sin_lat) ** 2) + math.atanh(e * sin_lat) / e)
    return (
        SEMI_MAJOR_M * _CYLINDER_SCALE_FACTOR * math.radians(lon),
        SEMI_MAJOR_M * q / 2 / _CYLINDER_SCALE_FACTOR,
    )


def from_equal_area(x, y):
    return math.degrees(x / SEMI_MAJOR_M / _CYLINDER_SCALE_FACTOR), _bisect(
        lambda lat: equal_area(0, lat)[1], y, 90
    )


def _bisect(increasing_fn, target, bound):
    low, high = -bound, bound
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if increasing_fn(mid) < target else (low, mid)
    return low
