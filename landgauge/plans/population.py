"""Dasymetric mapping of census block populations to pixels and other zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landgauge.execution import join_back, materialize
from landgauge.operators.built import CURRENT_EPOCH
from landgauge.operators.coverage import compact_coverage, join_coverage, pixel_coverage
from landgauge.operators.zonal import join_zone_values, zonal_sum
from landgauge.plans.study import Study
from landgauge.sources.folders import releases_scratch


@releases_scratch
def population_grid(
    spark: SparkSession, data_dir: str, *, epoch: int = CURRENT_EPOCH
) -> DataFrame:
    """Allocate each zone's census residents to pixels in proportion to built surface, or by area if it has none."""
    return _residents_per_pixel(
        _built_surface_per_zone_pixel(
            Study.with_census(spark, data_dir, inhabited_only=True), epoch
        )
    )


@releases_scratch
def zone_residents(
    spark: SparkSession, data_dir: str, *, epoch: int = CURRENT_EPOCH
) -> DataFrame:
    """Estimate every zone's residents from the population grid, to cover districts without census data."""
    study = Study.with_census(spark, data_dir)
    coverage = compact_coverage(study.zones, study.archive.built_grid)
    weighted = join_coverage(
        coverage, _residents_per_pixel(_built_surface_per_zone_pixel(study, epoch))
    )
    return join_zone_values(
        study.zones, zonal_sum(weighted, "residents", "estimate")
    ).selectExpr(
        "zone_id",
        "residents AS census_residents",
        "coalesce(estimate, 0D) AS estimated_residents",
        "coalesce(estimate, 0D) / area_m2 * 1e6 AS residents_per_km2",
    )


def _built_surface_per_zone_pixel(study: Study, epoch: int) -> DataFrame:
    """Return the coverage-weighted ``built`` surface per inhabited zone and pixel; 0 for pixels without data."""
    coverage = pixel_coverage(
        study.zones.filter("residents > 0"),
        study.archive.built_grid,
        ["zone_key", "residents"],
    )
    weighted = join_coverage(coverage, study.imagery.built(epoch), how="left")
    return materialize(
        weighted.selectExpr(
            *coverage.columns, "weight * coalesce(built_surface, 0D) AS built"
        )
    )


def _residents_per_pixel(zone_pixels: DataFrame) -> DataFrame:
    zone_totals = zone_pixels.groupBy("zone_key").agg(
        expr("sum(built) AS zone_built"), expr("sum(weight) AS zone_weight")
    )
    return (
        join_back(zone_pixels, zone_totals, ["zone_key"])
        .selectExpr(
            "px",
            "py",
            "residents * if(zone_built > 0D, built / zone_built, weight / zone_weight) AS given",
        )
        .filter("given > 0D")
        .groupBy("px", "py")
        .agg(expr("sum(given) AS residents"), expr("count(*) AS zone_count"))
    )
