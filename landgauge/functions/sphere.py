"""Great-circle distances computed from 3D chord lengths.

Chord length increases monotonically with arc length, needs no trigonometry per pair of points and has no
special cases at the poles or the antimeridian.
"""

from __future__ import annotations

from landgauge.functions.expressions import double

EARTH_RADIUS_M = 6371008.8
_DIAMETER = double(2 * EARTH_RADIUS_M)


def is_valid_lon_lat(lon: str = "lon", lat: str = "lat") -> str:
    """Check whether longitude and latitude are within their valid ranges."""
    return f"(abs({lon}) <= 180D AND abs({lat}) <= 90D)"


def cartesian_columns(
    prefix: str = "", lon: str = "lon", lat: str = "lat"
) -> list[str]:
    """Return Earth-centred ``x``, ``y`` and ``z`` columns in metres, with ``prefix`` prepended to their names."""
    radius = double(EARTH_RADIUS_M)
    return [
        f"{radius} * cos(radians({lat})) * cos(radians({lon})) AS {prefix}x",
        f"{radius} * cos(radians({lat})) * sin(radians({lon})) AS {prefix}y",
        f"{radius} * sin(radians({lat})) AS {prefix}z",
    ]


def bounding_sphere_aggregates() -> list[str]:
    """Aggregate ``cartesian_columns`` points into a bounding sphere: centre ``x``, ``y``, ``z`` and radius ``ball_m``.

    The radius is padded by one micrometre, well above any floating-point error in the distances.
    """
    diagonal_squared = " + ".join(
        f"pow(max({axis}) - min({axis}), 2)" for axis in "xyz"
    )
    centre_exprs = (f"(min({axis}) + max({axis})) / 2D AS {axis}" for axis in "xyz")
    return [*centre_exprs, f"sqrt({diagonal_squared}) / 2D + 1e-6 AS ball_m"]


def chord_distance(prefix: str, other_prefix: str) -> str:
    """Compute the Euclidean distance between two points from ``cartesian_columns``."""
    deltas = [f"({prefix}{axis} - {other_prefix}{axis})" for axis in "xyz"]
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


def arc_to_chord(arc_m: str) -> str:
    """Convert a great-circle distance to a chord length."""
    return f"({_DIAMETER} * sin(least({arc_m} / {_DIAMETER}, pi() / 2)))"


def chord_to_arc(chord_m: str) -> str:
    """Convert a chord length to a great-circle distance."""
    return f"({_DIAMETER} * asin(least({chord_m} / {_DIAMETER}, 1D)))"
