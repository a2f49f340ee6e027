"""UTM and Mollweide, the projections in which thermal and built-surface imagery is usually published.

Each projection is a list of dependent stages that map column names to expressions, for use with ``withColumns``.
"""

from __future__ import annotations

import math
import re

from landgauge.functions.crs import (
    ECCENTRICITY,
    FLATTENING,
    LON_LAT,
    SEMI_MAJOR_M,
    convert_x,
    convert_y,
)
from landgauge.functions.expressions import double

Stages = list[dict[str, str]]

# Projection families. The Mollweide family has a single CRS, so its constant is also the CRS name.
CYLINDRICAL = "cylindrical"
UTM = "UTM"
MOLLWEIDE = "ESRI:54009"
_UTM_CRS_PATTERN = "^EPSG:32[67](0[1-9]|[1-5][0-9]|60)$"

# Krüger's series for the transverse Mercator projection in powers of the third flattening, from Karney,
# "Transverse Mercator with an accuracy of a few nanometers", Journal of Geodesy 85 (2011), equations 35 and 36.
_KRUEGER_SERIES = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
    (212378941 / 319334400,),
)
_KRUEGER_INVERSE_SERIES = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512, 96199 / 604800),
    (1 / 48, 1 / 15, -437 / 1440, 46 / 105, -1118711 / 3870720),
    (17 / 480, -37 / 840, -209 / 4480, 5569 / 90720),
    (4397 / 161280, -11 / 504, -830251 / 7257600),
    (4583 / 161280, -108847 / 3991680),
    (20648693 / 638668800,),
)
_N = FLATTENING / (2 - FLATTENING)
_UTM_RADIUS_M = (
    0.9996 * SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)
)
_MOLLWEIDE_RADIUS_M = math.sqrt(2) * SEMI_MAJOR_M
_NEWTON_ITERATIONS = 4

# Each iteration from conformal to geodetic latitude gains more than two digits of precision.
_LATITUDE_ITERATIONS = 7


def utm_epsg(lon: str, lat: str) -> str:
    """Return the EPSG code of the WGS84 UTM zone containing a point."""
    return f"int(if({lat} < 0D, 32700, 32600) + greatest(least(floor(({lon} + 180D) / 6D) + 1, 60), 1))"


def utm_stages(lon: str, lat: str, epsg: str) -> Stages:
    """Build stages that compute ``easting`` and ``northing`` in the UTM zone with the given EPSG code."""
    e = double(ECCENTRICITY)
    sin_lat = f"sin(radians({lat}))"
    delta_xi, delta_eta = _corrections(_KRUEGER_SERIES, "utm_xi", "utm_eta")
    return [
        {
            "conformal_tan": f"sinh(asinh(tan(radians({lat}))) - {e} * atanh({e} * {sin_lat}))",
            "off_meridian": f"radians({lon} - ({epsg} % 100 * 6 - 183))",
        },
        {
            "utm_xi": "atan2(conformal_tan, cos(off_meridian))",
            "utm_eta": "atanh(sin(off_meridian) / hypot(1D, conformal_tan))",
        },
        {
            "easting": f"500000D + {double(_UTM_RADIUS_M)} * (utm_eta + {delta_eta})",
            "northing": f"if({epsg} > 32700, 10000000D, 0D) + {double(_UTM_RADIUS_M)} * (utm_xi + {delta_xi})",
        },
    ]


def mollweide_stages(lon: str, lat: str) -> Stages:
    """Build stages that compute ``mollweide_x`` and ``mollweide_y`` on a sphere, with central meridian 0.

    The standard equation ``2t + sin 2t = pi sin(lat)`` converges poorly near the poles. Solving for the angle
    ``gap = pi - 2|t|`` gives a series that is exact there and a good initial guess for Newton's method elsewhere.
    """
    newton_step = "if(gap < 0.01D, gap, gap - (gap - sin(gap) - cap) / (1D - cos(gap)))"
    return [
        {"cap": f"2D * pi() * pow(sin(radians(90D - abs({lat})) / 2D), 2)"},
        {"gap": "cbrt(6D * cap) + cap / 10D"},
        *[{"gap": newton_step}] * _NEWTON_ITERATIONS,
        {
            "mollweide_x": f"{double(_MOLLWEIDE_RADIUS_M / 90)} * {lon} * sin(gap / 2D)",
            "mollweide_y": f"{double(_MOLLWEIDE_RADIUS_M)} * signum({lat}) * cos(gap / 2D)",
        },
    ]


def is_native_crs(crs: str) -> str:
    """Check whether a CRS is a WGS84 UTM zone or Mollweide."""
    return f"({crs} RLIKE '{_UTM_CRS_PATTERN}' OR {crs} = '{MOLLWEIDE}')"


def family_of(crs: str) -> str:
    """Return the projection family of a supported CRS, which determines the formulas to use."""
    return (
        UTM
        if re.match(_UTM_CRS_PATTERN, crs)
        else MOLLWEIDE if crs == MOLLWEIDE else CYLINDRICAL
    )


def central_meridian(crs: str) -> str:
    """Return the longitude of the central meridian of a UTM CRS."""
    return f"({_epsg_code(crs)} % 100 * 6 - 183)"


def project_stages(family: str, lon: str, lat: str, crs: str) -> Stages:
    """Build stages that compute ``map_x`` and ``map_y`` in ``crs``, which must belong to ``family``."""
    if family == UTM:
        return [
            *utm_stages(lon, lat, _epsg_code(crs)),
            {"map_x": "easting", "map_y": "northing"},
        ]
    if family == MOLLWEIDE:
        return [
            *mollweide_stages(lon, lat),
            {"map_x": "mollweide_x", "map_y": "mollweide_y"},
        ]
    return [
        {"map_x": convert_x(lon, LON_LAT, crs), "map_y": convert_y(lat, LON_LAT, crs)}
    ]


def unproject_stages(family: str, x: str, y: str, crs: str) -> Stages:
    """Build inverse projection stages that compute ``lon`` and ``lat``."""
    if family == UTM:
        return _inverse_utm_stages(x, y, crs)
    if family == MOLLWEIDE:
        return [
            {"angle": f"asin({y} / {double(_MOLLWEIDE_RADIUS_M)})"},
            {
                "lon": f"{x} / {double(_MOLLWEIDE_RADIUS_M / 90)} / cos(angle)",
                "lat": "degrees(asin((2D * angle + sin(2D * angle)) / pi()))",
            },
        ]
    return [
        {"plane_y": y},
        {"lon": convert_x(x, crs, LON_LAT), "lat": convert_y("plane_y", crs, LON_LAT)},
    ]


def native_to_degrees(polygons: str, crs: str) -> str:
    """Reproject polygons from UTM or Mollweide to longitude and latitude."""
    mollweide, utm = (
        _transform_vertices(
            polygons,
            unproject_stages(family, "vertex.x", "vertex.y", crs),
            "lon",
            "lat",
        )
        for family in (MOLLWEIDE, UTM)
    )
    return f"if({crs} = '{MOLLWEIDE}', {mollweide}, {utm})"


def degrees_to_native(polygons: str, crs: str) -> str:
    """Reproject polygons from longitude and latitude to UTM or Mollweide."""
    mollweide, utm = (
        _transform_vertices(
            polygons,
            project_stages(family, "vertex.x", "vertex.y", crs),
            "map_x",
            "map_y",
        )
        for family in (MOLLWEIDE, UTM)
    )
    return f"if({crs} = '{MOLLWEIDE}', {mollweide}, {utm})"


def _transform_vertices(polygons: str, stages: Stages, x: str, y: str) -> str:
    """Apply the stages to each ``vertex``, binding intermediate values to lambda variables instead of columns."""
    vertex_expr = f"named_struct('x', {x}, 'y', {y})"
    for stage in reversed(stages):
        for name, expr in stage.items():
            vertex_expr = f"transform(array({expr}), {name} -> {vertex_expr})[0]"
    return f"transform({polygons}, part -> transform(part, ring -> transform(ring, vertex -> {vertex_expr})))"


def _epsg_code(crs: str) -> str:
    return f"int(substring({crs}, 6))"


def _corrections(series: tuple, xi: str, eta: str) -> tuple[str, str]:
    """Return the Krüger series corrections to northing ``xi`` and easting ``eta``, in units of the radius."""
    xi_terms, eta_terms = [], []
    for order, row in enumerate(series, start=1):
        amplitude = double(
            sum(
                coefficient * _N**power
                for power, coefficient in enumerate(row, start=order)
            )
        )
        xi_terms.append(
            f"{amplitude} * sin({2 * order} * {xi}) * cosh({2 * order} * {eta})"
        )
        eta_terms.append(
            f"{amplitude} * cos({2 * order} * {xi}) * sinh({2 * order} * {eta})"
        )
    return f"({' + '.join(xi_terms)})", f"({' + '.join(eta_terms)})"


def _inverse_utm_stages(x: str, y: str, crs: str) -> Stages:
    radius = double(_UTM_RADIUS_M)
    e = double(ECCENTRICITY)
    delta_xi, delta_eta = _corrections(_KRUEGER_INVERSE_SERIES, "grid_xi", "grid_eta")
    sin_lat = "tanh(isometric)"
    for _ in range(_LATITUDE_ITERATIONS):
        sin_lat = f"tanh(isometric + {e} * atanh({e} * {sin_lat}))"
    return [
        {
            "grid_xi": f"({y} - if({_epsg_code(crs)} > 32700, 10000000D, 0D)) / {radius}",
            "grid_eta": f"({x} - 500000D) / {radius}",
        },
        {"sphere_xi": f"grid_xi - {delta_xi}", "sphere_eta": f"grid_eta - {delta_eta}"},
        {"isometric": "atanh(sin(sphere_xi) / cosh(sphere_eta))"},
        {
            "lon": f"{central_meridian(crs)} + degrees(atan2(sinh(sphere_eta), cos(sphere_xi)))",
            "lat": f"degrees(asin({sin_lat}))",
        },
    ]
