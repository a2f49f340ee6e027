"""Raster band expressions: validity checks, cloud masks and unit conversions."""

from __future__ import annotations

from landgauge.functions.expressions import double, is_finite

# Gain and offset for converting the thermal band's digital numbers to kelvin.
THERMAL_GAIN = 0.00341802
THERMAL_OFFSET_K = 149.0
ZERO_CELSIUS_K = 273.15

# QA band bits that invalidate an observation: dilated cloud, cloud and cloud shadow.
CLOUD_BITS = {"dilated": 1, "cloud": 3, "shadow": 4}

# Built surface is published every five years, in square metres per 100 m pixel.
EPOCH_STEP = 5
EPOCHS = tuple(range(1975, 2026, EPOCH_STEP))
FULLY_BUILT_M2 = 10000.0
URBAN_SHARE = 0.2
URBAN_PIXEL_M2 = URBAN_SHARE * FULLY_BUILT_M2


def celsius(digital_number: str = "st_b10") -> str:
    """Convert a digital number to surface temperature in Celsius. Linear, so it can be applied after averaging."""
    return f"(({digital_number}) * {double(THERMAL_GAIN)} + {double(THERMAL_OFFSET_K)} - {double(ZERO_CELSIUS_K)})"


def has_thermal_data(digital_number: str = "st_b10", qa_band: str = "qa_pixel") -> str:
    """Check whether a scene pixel has thermal and QA data; 0 is the thermal fill value. Never null."""
    return f"({digital_number} IS NOT NULL AND {digital_number} != 0 AND {qa_band} IS NOT NULL)"


def has_flag(flag: str, qa_band: str = "qa_pixel") -> str:
    """Check whether the given ``CLOUD_BITS`` flag is set."""
    return f"(({qa_band} & {1 << CLOUD_BITS[flag]}) != 0)"


def is_cloud_free(qa_band: str = "qa_pixel") -> str:
    """Check whether the QA band is non-null and has none of the ``CLOUD_BITS`` set. Never null."""
    mask = sum(1 << bit for bit in CLOUD_BITS.values())
    return f"({qa_band} IS NOT NULL AND ({qa_band} & {mask}) = 0)"


def is_clear(digital_number: str = "st_b10", qa_band: str = "qa_pixel") -> str:
    """Check whether a scene pixel has thermal data and is cloud-free. Never null."""
    return f"({has_thermal_data(digital_number, qa_band)} AND {is_cloud_free(qa_band)})"


def has_height(height: str = "height_m") -> str:
    """Check whether a canopy height is finite."""
    return is_finite(height)


def has_built_data(built_surface: str = "built_surface") -> str:
    """Check whether a built surface value is in the valid range, which excludes NaN and no-data codes."""
    return f"({built_surface} >= 0D AND {built_surface} <= {double(FULLY_BUILT_M2)})"


def is_urban(built_surface: str = "built_surface") -> str:
    """Check whether a pixel's built fraction is valid and at least ``URBAN_SHARE``."""
    return f"({built_surface} >= {double(URBAN_PIXEL_M2)} AND {built_surface} <= {double(FULLY_BUILT_M2)})"
