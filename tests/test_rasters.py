"""Test resampling and raster outputs."""

import random
from collections import Counter
from datetime import date

import pytest

from landgauge.errors import NoImageryError, ParameterError
from landgauge.functions.grid import Grid
from landgauge.functions.seasons import (
    SEASONS,
    Season,
    season_first_day,
    season_label,
    season_last_day,
)
from landgauge.plans import catalog, rasters, scenes, trees
from landgauge.sources.metadata import get_grid
from landgauge.sources.store import OutputFolder
from tests.support import brute
from tests.support.compare import (
    assert_matches_sql,
    collect_as_dict,
    collect_sorted_rows,
    read_output_table,
)
from tests.support.world import MERCATOR, rectangle

DEGREES_PER_UNIT = 1 / 111319.49079327357


def test_season_definitions_match_in_python_and_spark(spark):
    assert (Season(2024, "winter").first_day, Season(2024, "winter").last_day) == (
        date(2023, 12, 1),
        date(2024, 2, 29),
    )
    seasons_df = spark.createDataFrame(
        [(season.number,) for season in SEASONS], "season_no int"
    )
    result_df = seasons_df.selectExpr(
        season_label(), season_first_day(), season_last_day()
    )
    assert result_df.collect() == [
        (season.label, season.first_day, season.last_day) for season in SEASONS
    ]


def test_centre_on_pixel_boundary_maps_to_southeast_pixel(spark, world):
    world.scene(1, None, {(0, 0): 44000, (-1, -1): (44000, None)}, grid="ea30s")
    world.scene(
        2,
        None,
        {(px, py): 44000 for px in range(-15, 15) for py in range(-15, 15)},
        mission=8,
        grid="wm32",
    )
    data_dir = world.save()

    aligned_df = scenes.align_to_grid(spark, data_dir)

    assert collect_sorted_rows(
        aligned_df.filter("image_id = 1"), "px", "py", "qa_clear"
    ) == [(-1, -1, False), (0, 0, True)]
    assert_matches_sql(aligned_df, "align_to_grid", data_dir)


def test_mosaic_upsamples_coarse_pixel_to_four_output_pixels(spark, world, output_dir):
    world.tile(1, {(0, 0): 4.0}, grid="wm2")
    world.tile(2, {(0, 0): 9.0, (-1, 0): 1.0})

    mosaic_df = trees.max_mosaic(spark, world.save(), output_dir=output_dir)

    assert collect_sorted_rows(mosaic_df) == [
        (-1, -1, 4.0, 1),
        (-1, 0, 4.0, 2),
        (0, -1, 4.0, 1),
        (0, 0, 9.0, 2),
    ]
    assert get_grid(read_output_table(spark, output_dir, "mosaic")) == Grid(
        "wm1", MERCATOR, 0.0, 0.0, 1.0
    )


def test_mosaic_uses_first_tile_grid_per_location(spark, world, output_dir):
    world.zone("coarse first", rectangle(1, -3, 3, -1), MERCATOR, location=1)
    world.zone("fine first", rectangle(101, -2, 103, -1), MERCATOR, location=2)
    world.tile(1, {(1, 1): 3.0}, grid="wm2")
    world.tile(2, {(1, 1): 9.0, (2, 2): 5.0, (101, 1): 7.0})
    world.tile(3, {(51, 1): 0.0}, grid="wm2")

    mosaic_df = rasters.first_grid_mosaic(spark, world.save(), output_dir=output_dir)

    assert collect_sorted_rows(mosaic_df) == [
        (1, "wm2", 1, 1, 5.0, 2),
        (2, "wm1", 101, 1, 7.0, 2),
        (2, "wm1", 102, 1, 0.0, 1),
    ]
    assert collect_as_dict(
        read_output_table(spark, output_dir, "first_grid_mosaic_grids"),
        "location_id",
        "cell_size",
    ) == {1: 2.0, 2: 1.0}


def test_selects_scene_when_footprint_touches_bbox(spark, world):
    world.scene(1, "2024-01-01", {(0, 0): 44000})
    world.zone("touching", rectangle(60, 30, 90, 60), location=1)
    world.zone("just apart", rectangle(60.001, 30, 90, 60), location=2)
    assert collect_sorted_rows(
        catalog.select_scenes(spark, world.save()), "location_id"
    ) == [(1,)]


@pytest.fixture
def grove(world):
    """Write a zone whose bbox overlaps column -3 and row -3 by 0.0001, enough to include all but their corner pixel."""
    world.zone("grove", rectangle(-2.0001, -2, 2, 2.0001), MERCATOR)
    world.zone("desert", rectangle(900, 0, 910, 10), MERCATOR, location=2)
    world.tile(
        1,
        {
            (-3, -3): 9.0,
            (-3, 0): 9.0,
            (0, 0): 3.0,
            (1, 1): 9.0,
            (1, 0): 2.0,
            (2, 0): 9.0,
        },
    )
    return world.save()


def test_tree_area_raster_is_written_with_extent_and_fill_value(
    spark, grove, output_dir
):
    raster_df = rasters.tree_area_raster(spark, grove, output_dir=output_dir)

    assert collect_sorted_rows(raster_df, "px", "py") == [(-3, 0), (0, 0), (1, 1)]
    extents_df = read_output_table(spark, output_dir, "tree_area_extents")
    assert collect_sorted_rows(extents_df) == [
        (1, -3, 1, -3, 1, "wm1", MERCATOR, 0.0, 0.0, 1.0, 0.0)
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "tree_area_raster_failed_locations"),
        "location_id",
    ) == [(2,)]


def test_tree_fraction_denominator_includes_missing_pixels_in_bbox(
    spark, grove, output_dir
):
    raster_df = rasters.tree_fraction_raster(
        spark, grove, factor=3, output_dir=output_dir
    )

    assert collect_sorted_rows(raster_df) == [
        (1, -1, -1, 8, 0, 0.0),
        (1, -1, 0, 6, 1, 1 / 6),
        (1, 0, -1, 6, 0, 0.0),
        (1, 0, 0, 4, 2, 0.5),
    ]
    assert (
        get_grid(read_output_table(spark, output_dir, "tree_fraction_raster")).cell_size
        == 3
    )


def test_tree_fraction_raster_clips_to_region(spark, grove):
    clip_rings = rectangle(
        *(DEGREES_PER_UNIT * units for units in (0.1, -50, 0.9, -0.1))
    )[0]

    raster_df = rasters.tree_fraction_raster(
        spark, grove, factor=3, clip={"type": "Polygon", "coordinates": clip_rings}
    )

    assert collect_sorted_rows(raster_df) == [(1, 0, 0, 2, 1, 0.5)]
    with pytest.raises(ParameterError, match="clip region"):
        rasters.tree_fraction_raster(
            spark, grove, clip={"type": "Point", "coordinates": [0, 0]}
        )


def test_clip_counts_covered_pixels_without_enumerating_interior(spark, world):
    world.zone("wood", rectangle(-20.5, -17.0000001, 13, 22), MERCATOR)
    world.tile(
        1, {(px, py): 5.0 for px in range(-30, 30, 3) for py in range(-30, 30, 2)}
    )
    data_dir = world.save()
    polygon = [
        brute.star(random.Random(5), 0, 0, 40),
        brute.star(random.Random(6), 0, 0, 8),
    ]

    def build_clipped_raster(rings):
        lon_lat_rings = [
            [(x * DEGREES_PER_UNIT, y * DEGREES_PER_UNIT) for x, y in ring]
            for ring in rings
        ]
        return rasters.tree_fraction_raster(
            spark,
            data_dir,
            factor=4,
            clip={"type": "Polygon", "coordinates": lon_lat_rings},
        )

    covered_pixels = [
        (px, py)
        for px, py in brute.pixel_weights([polygon], 1)
        if -21 <= px < 13 and -22 <= py < 17
    ]
    pixel_counts = Counter((px // 4, py // 4) for px, py in covered_pixels)
    tree_counts = Counter(
        (px // 4, py // 4) for px, py in covered_pixels if px % 3 == py % 2 == 0
    )
    actual = collect_sorted_rows(
        build_clipped_raster(polygon), "cell_x", "cell_y", "pixel_count", "tree_pixels"
    )
    assert actual == sorted(
        (*cell, count, tree_counts[cell]) for cell, count in pixel_counts.items()
    )
    # This clip region covers about a billion pixels, too many to enumerate.
    unclipped_rows = collect_sorted_rows(
        rasters.tree_fraction_raster(spark, data_dir, factor=4)
    )
    assert (
        collect_sorted_rows(
            build_clipped_raster(rectangle(-16_000, -16_000, 16_000, 16_000)[0])
        )
        == unclipped_rows
    )


@pytest.mark.parametrize(
    "job",
    [
        rasters.temperature_raster,
        rasters.tree_area_raster,
        rasters.tree_fraction_raster,
    ],
)
def test_failed_strict_run_preserves_existing_raster(spark, world, output_dir, job):
    existing_df = OutputFolder(spark, output_dir).publish(
        job.__name__, spark.sql("SELECT 7L AS px")
    )
    world.zone("without imagery", rectangle(0, -30, 30, 0))
    with pytest.raises(NoImageryError):
        job(spark, world.save(), output_dir=output_dir, strict=True)
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, job.__name__)
    ) == collect_sorted_rows(existing_df)


def test_temperature_raster_accepts_supported_mission_and_custom_date_range(
    spark, world
):
    world.zone("field", rectangle(0, -30, 30, 0))
    for day in (1, 2, 3):
        world.scene(day, f"2019-05-0{day}", {(0, 0): 44000, (1, 0): 44000})

    raster_df = rasters.temperature_raster(
        spark, world.save(), mission=9, start=date(2019, 5, 1), end=date(2019, 5, 3)
    )

    assert collect_as_dict(raster_df, ["px", "py"], "clear_count") == {(0, 0): 2}
    with pytest.raises(ParameterError, match="mission"):
        rasters.temperature_raster(spark, world.save(), mission=7)
