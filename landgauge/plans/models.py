"""Regression and clustering models fitted to raster data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from landgauge.errors import require_positive
from landgauge.execution import materialize, spread
from landgauge.functions.bands import EPOCHS, EPOCH_STEP, FULLY_BUILT_M2, celsius
from landgauge.functions.expressions import clamp, double
from landgauge.functions.grid import Grid
from landgauge.functions.seasons import SECONDS_PER_DAY, Season
from landgauge.operators.built import CURRENT_EPOCH, band_name, stack_epochs
from landgauge.operators.canopy import TREE_HEIGHT_M
from landgauge.operators.clustering import with_clusters
from landgauge.operators.raster import (
    PLOT,
    compute_overlap_weights,
    by_plot,
    with_cells,
)
from landgauge.operators.regression import fit_model, fit_per_group
from landgauge.plans.imagery import HOT_SEASON, Imagery
from landgauge.plans.study import Study
from landgauge.sources.archive import Archive
from landgauge.sources.folders import releases_scratch
from landgauge.sources.metadata import with_grid

_PROFILE_FEATURES = ["temperature_c", "tree_share", "built_share"]

# Growth model features, derived from a pixel's built `share` and its latest change (`step`) in square metres.
_GROWTH_FEATURES = {
    "share": "share",
    "share_squared": "share * share",
    "rise": "greatest(step, 0D)",
    "fall": "least(step, 0D)",
    "rise_when_full": "greatest(step, 0D) * share",
}


@releases_scratch
def temperature_regression(
    spark: SparkSession, data_dir: str, *, min_zones: int = 10
) -> DataFrame:
    """Regress zone temperature on tree share and built share per location; effects are in degrees at full cover.

    The fit is null where a share has near-zero variance or the two shares are nearly collinear.
    """
    is_identifiable = (
        "least(var_pop(tree_share), var_pop(built_share)) >= 1e-10 AND "
        "pow(covar_pop(tree_share, built_share), 2) <= 0.9999D * var_pop(tree_share) * var_pop(built_share)"
    )
    zones = _load_zone_profiles(spark, data_dir)
    fits = fit_per_group(
        zones,
        ["tree_share", "built_share"],
        "temperature_c",
        ["location_id"],
        also=[f"{is_identifiable} AS identifiable"],
    )
    column_aliases = {
        "intercept": "intercept_c",
        "tree_share_effect": "tree_effect_c",
        "built_share_effect": "built_effect_c",
        "rmse": "rmse_c",
    }
    return fits.filter(col("row_count") >= min_zones).selectExpr(
        "location_id",
        "row_count AS zone_count",
        *(
            f"if(identifiable, {column}, NULL) AS {alias}"
            for column, alias in column_aliases.items()
        ),
    )


@releases_scratch
def annual_temperature_cycle(
    spark: SparkSession, data_dir: str, *, min_months: int = 8, min_years: int = 3
) -> DataFrame:
    """Fit a harmonic regression per pixel: an intercept at the start of 2024, a linear trend and an annual sinusoid.

    Only pixels observed in enough distinct months and years are fitted, since otherwise the terms are confounded.
    """
    micros_per_year = double(365.25 * SECONDS_PER_DAY * 1e6)
    elapsed_years = f"(unix_micros(acquired_at) - unix_micros(TIMESTAMP '2024-01-01 00:00:00Z')) / {micros_per_year}"
    observations = (
        Imagery.open(spark, data_dir)
        .dated_observations("acquired_on", t=elapsed_years)
        .transform(by_plot)
        .selectExpr(
            "*",
            "cos(2D * pi() * t) AS cosine",
            "sin(2D * pi() * t) AS sine",
            f"{celsius()} AS celsius",
        )
    )
    # Count distinct months and years with bit masks. Years collide only if they are a multiple of 64 apart.
    distinct_count_exprs = [
        "bit_count(bit_or(shiftleft(1L, month(acquired_on)))) AS months",
        "bit_count(bit_or(shiftleft(1L, year(acquired_on)))) AS years",
    ]
    return (
        fit_per_group(
            observations,
            ["t", "cosine", "sine"],
            "celsius",
            [PLOT, "px", "py"],
            also=distinct_count_exprs,
        )
        .filter((col("months") >= min_months) & (col("years") >= min_years))
        .selectExpr(
            "px",
            "py",
            "row_count AS clear_count",
            "intercept AS level_c",
            "t_effect AS trend_c_per_year",
            "hypot(cosine_effect, sine_effect) AS amplitude_c",
            "rmse AS rmse_c",
        )
    )


@releases_scratch
def zone_typology(spark: SparkSession, data_dir: str, *, types: int = 6) -> DataFrame:
    """Cluster zones into neighbourhood types by temperature, tree share and built share."""
    require_positive(types=types)
    zones = materialize(
        _load_zone_profiles(spark, data_dir).select("zone_id", *_PROFILE_FEATURES)
    )
    return with_clusters(zones, _PROFILE_FEATURES, types, "type_id")


@releases_scratch
def built_surface_forecast(
    spark: SparkSession, data_dir: str, *, epoch: int = CURRENT_EPOCH
) -> DataFrame:
    """Forecast each pixel's built surface one epoch ahead, alongside the actual value where available.

    Development follows an S-curve: growth accelerates on open land and slows as a pixel saturates. The next change is
    therefore regressed on the previous change, the built share and their interaction, using all epochs up to ``epoch``.
    """
    past_epochs = [year for year in EPOCHS if year <= epoch]
    next_epoch = epoch + EPOCH_STEP
    stacked = stack_epochs(
        Archive(spark, data_dir).table("built_pixels"), [*past_epochs, next_epoch]
    ).selectExpr(
        "px",
        "py",
        f"array({', '.join(map(band_name, past_epochs))}) AS history",
        f"{band_name(next_epoch)} AS outcome",
    )
    past_features = _growth_features(
        stacked.selectExpr("*", f"explode(sequence(1, {len(past_epochs) - 1})) AS now")
    )
    training_data = past_features.selectExpr(
        "*", "get(history, now + 1) - built AS growth"
    ).filter("growth IS NOT NULL")
    model = fit_model(training_data, list(_GROWTH_FEATURES), "growth")
    return _growth_features(
        stacked.selectExpr("*", f"{len(past_epochs) - 1} AS now")
    ).selectExpr(
        "px",
        "py",
        f"built AS built_{epoch}",
        f"outcome AS built_{next_epoch}",
        f"{clamp(f'built + {model.prediction()}', '0D', double(FULLY_BUILT_M2))} AS forecast_{next_epoch}",
    )


@releases_scratch
def temperature_downscaling(
    spark: SparkSession, data_dir: str, *, season: Season = HOT_SEASON, factor: int = 3
) -> DataFrame:
    """Downscale a season's temperature raster by ``factor``, using tree cover and built surface as predictors.

    A regression over the thermal pixels estimates the temperature effects of trees and buildings. Each subpixel is
    then offset from its thermal pixel's ``coarse_c`` by the effect of its difference in land cover, so the subpixels
    still average to the observed value (Agam et al., Remote Sensing of Environment 107, 2007). Where built
    surface is missing, only tree cover is used.
    """
    require_positive(factor=factor)
    imagery = Imagery.open(spark, data_dir)
    fine_grid = imagery.archive.thermal_grid.resized(
        imagery.archive.thermal_grid.cell_size / factor
    )
    pixels = materialize(_land_cover_per_subpixel(imagery, season, fine_grid, factor))
    training_data = pixels.selectExpr(
        "*", "double(coarse_built IS NULL) AS unmapped"
    ).fillna({"coarse_built": 0.0})
    coefficients = fit_model(
        training_data, ["coarse_trees", "coarse_built", "unmapped"], "coarse_c"
    ).effects
    adjustment_expr = (
        f"{double(coefficients['coarse_trees'])} * (cover.tree_share - coarse_trees) + "
        f"{double(coefficients['coarse_built'])} * coalesce(cover.built_share - coarse_built, 0D)"
    )
    downscaled = pixels.selectExpr(
        "*", "posexplode(parts) AS (part, cover)"
    ).selectExpr(
        f"cell_x * {factor} + part % {factor} AS px",
        f"cell_y * {factor} + part div {factor} AS py",
        f"coarse_c + {adjustment_expr} AS temperature_c",
        "coarse_c",
        "cover.*",
    )
    return with_grid(downscaled, fine_grid)


def _growth_features(pixels: DataFrame) -> DataFrame:
    """Add growth features at index ``now`` of each pixel's ``history``, dropping rows with no value at that index.

    The latest change is averaged across masked epochs and defaults to 0 if the previous three are all missing.
    """
    delta_exprs = ", ".join(
        f"(built - get(history, now - {lag})) / {lag}" for lag in (1, 2, 3)
    )
    return (
        pixels.selectExpr("*", "get(history, now) AS built")
        .filter("built IS NOT NULL")
        .selectExpr(
            "*",
            f"built / {double(FULLY_BUILT_M2)} AS share",
            f"coalesce({delta_exprs}, 0D) AS step",
        )
        .withColumns({name: F.expr(expr) for name, expr in _GROWTH_FEATURES.items()})
    )


def _land_cover_per_subpixel(
    imagery: Imagery, season: Season, fine_grid: Grid, factor: int
) -> DataFrame:
    """Return each thermal pixel with its subpixels' tree and built shares (``parts``, row-major) and their means."""
    archive = imagery.archive
    tree_weights = compute_overlap_weights(
        imagery.mosaic(TREE_HEIGHT_M).select("px", "py"), archive.canopy_grid, fine_grid
    )
    built_weights = compute_overlap_weights(
        spread(imagery.built(CURRENT_EPOCH), "py"), archive.built_grid, fine_grid
    )
    land_cover = tree_weights.selectExpr(
        "px", "py", "weight AS wooded", "0D AS mapped", "0D AS built"
    ).union(
        built_weights.selectExpr(
            "px",
            "py",
            "0D",
            "weight",
            f"weight * built_surface / {double(FULLY_BUILT_M2)}",
        )
    )

    def build_cover_expr(subpixel_index: int) -> str:
        tree_sum, mapped_sum, built_sum = (
            f"sum(if(part = {subpixel_index}, {name}, 0D))"
            for name in ("wooded", "mapped", "built")
        )
        return f"struct({tree_sum} AS tree_share, try_divide({built_sum}, {mapped_sum}) AS built_share)"

    composite = imagery.composite(season).selectExpr(
        "px AS cell_x", "py AS cell_y", "temperature_c", "0D AS wooded"
    )
    return (
        with_cells(land_cover, factor)
        .selectExpr("*", f"pmod(py, {factor}) * {factor} + pmod(px, {factor}) AS part")
        .unionByName(composite, allowMissingColumns=True)
        .transform(by_plot, "cell_x", "cell_y")
        .groupBy(PLOT, "cell_x", "cell_y")
        .agg(
            F.expr("max(temperature_c) AS coarse_c"),
            F.expr(f"sum(wooded) / {factor**2} AS coarse_trees"),
            F.expr("try_divide(sum(built), sum(mapped)) AS coarse_built"),
            F.expr(
                f"array({', '.join(map(build_cover_expr, range(factor**2)))}) AS parts"
            ),
        )
        .filter("coarse_c IS NOT NULL")
    )


def _load_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Study.open(spark, data_dir)
        .indicators()
        .filter("temperature_c IS NOT NULL AND built_share IS NOT NULL")
    )
