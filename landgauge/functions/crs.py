"""Conversions between the supported coordinate reference systems (CRS).

All three are cylindrical: x depends only on longitude and y only on latitude. Each axis is therefore
converted independently, and a rectangle in one CRS is a rectangle in the others. The formulas are from
Snyder, *Map Projections: A Working Manual* (USGS Professional Paper 1395).

``source`` and ``target`` are each either one of the CRS names below or a SQL expression that evaluates to one.
An unknown CRS yields null.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from numpy.polynomial import Polynomial

from landgauge.functions.expressions import clamp, double

LON_LAT = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"
EQUAL_AREA = "EPSG:6933"
KNOWN_CRS = (LON_LAT, WEB_MERCATOR, EQUAL_AREA)

# WGS84 ellipsoid parameters.
SEMI_MAJOR_M = 6378137.0
FLATTENING = 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
ECCENTRICITY = math.sqrt(ECCENTRICITY_SQUARED)

# The cylindrical equal-area projection has standard parallels at 30 degrees north and south.
_CYLINDER_SCALE = math.cos(math.radians(30)) / math.sqrt(1 - ECCENTRICITY_SQUARED / 4)
_X_PER_RADIAN = {WEB_MERCATOR: SEMI_MAJOR_M, EQUAL_AREA: SEMI_MAJOR_M * _CYLINDER_SCALE}
_Y_PER_SINE = SEMI_MAJOR_M * (1 - ECCENTRICITY_SQUARED) / _CYLINDER_SCALE

# Coordinate bounds: x at the antimeridian and y at the north pole. Mercator y is unbounded, but beyond about
# 37 Earth radii its latitude is indistinguishable from 90 degrees in double precision.
X_LIMIT = {LON_LAT: 180.0} | {
    crs: scale * math.pi for crs, scale in _X_PER_RADIAN.items()
}
Y_LIMIT = {
    LON_LAT: 90.0,
    WEB_MERCATOR: 37 * SEMI_MAJOR_M,
    EQUAL_AREA: _Y_PER_SINE
    / 2
    * (1 / (1 - ECCENTRICITY_SQUARED) + math.atanh(ECCENTRICITY) / ECCENTRICITY),
}


def _compute_inverse_area_series(num_terms: int = 8) -> list[float]:
    """Compute the coefficients of sin(latitude) in odd powers of the equal-area y by series reversion.

    Each term is over 100 times smaller than the previous one, so eight terms reach double precision and the
    inverse projection needs no iteration.
    """
    t = Polynomial([0, 1])
    correction = sum(
        (k + 1) / (2 * k + 1) * ECCENTRICITY_SQUARED**k * t ** (2 * k + 1)
        for k in range(1, num_terms)
    )
    sin_lat = t
    for _ in range(num_terms):
        sin_lat = (t - correction(sin_lat)).cutdeg(2 * num_terms - 1)
    return list(sin_lat(t / _Y_PER_SINE).coef[1::2])


_INVERSE_AREA_SERIES = _compute_inverse_area_series()


def convert_x(x: str, source: str, target: str) -> str:
    """Convert an x coordinate to the target CRS."""
    return _case_by_crs(
        source, lambda s: _case_by_crs(target, lambda t: _convert_x(f"({x})", s, t))
    )


def convert_y(y: str, source: str, target: str) -> str:
    """Convert a y coordinate to the target CRS. An equal-area y beyond a pole is clamped to that pole."""
    return _case_by_crs(
        source, lambda s: _case_by_crs(target, lambda t: _convert_y(f"({y})", s, t))
    )


def _case_by_crs(crs: str, build_expr: Callable[[str], str]) -> str:
    if crs in KNOWN_CRS:
        return build_expr(crs)
    branches = " ".join(f"WHEN '{name}' THEN {build_expr(name)}" for name in KNOWN_CRS)
    return f"(CASE {crs} {branches} END)"


def _convert_x(x: str, source: str, target: str) -> str:
    if source == target:
        return x
    if source == LON_LAT:
        return f"(radians({x}) * {double(_X_PER_RADIAN[target])})"
    if target == LON_LAT:
        return f"degrees({x} / {double(_X_PER_RADIAN[source])})"
    return f"({x} * {double(_X_PER_RADIAN[target] / _X_PER_RADIAN[source])})"


def _convert_y(y: str, source: str, target: str) -> str:
    if source == target:
        return y
    if (source, target) == (WEB_MERCATOR, LON_LAT):
        return f"degrees(atan(sinh({y} / {double(SEMI_MAJOR_M)})))"
    return _y_from_sine(_sine_of_latitude(y, source), target)


def _sine_of_latitude(y: str, crs: str) -> str:
    if crs == LON_LAT:
        return f"sin(radians({y}))"
    if crs == WEB_MERCATOR:
        return f"tanh({y} * {double(1 / SEMI_MAJOR_M)})"
    series = double(_INVERSE_AREA_SERIES[-1])
    for coefficient in reversed(_INVERSE_AREA_SERIES[:-1]):
        series = f"({double(coefficient)} + {y} * {y} * {series})"
    return f"if({y} IS NULL, NULL, {clamp(f'{y} * {series}', '-1D', '1D')})"


def _y_from_sine(sine: str, crs: str) -> str:
    if crs == LON_LAT:
        return f"degrees(asin({sine}))"
    if crs == WEB_MERCATOR:
        return f"({double(SEMI_MAJOR_M)} * atanh({sine}))"
    e = double(ECCENTRICITY)
    e2 = double(ECCENTRICITY_SQUARED)
    return f"({double(_Y_PER_SINE / 2)} * ({sine} / (1D - {e2} * {sine} * {sine}) + atanh({e} * {sine}) / {e}))"
