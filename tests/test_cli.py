"""Tests for the command-line interface."""

import pytest

from landgauge.cli import build_parser, main
from landgauge.functions.seasons import Season
from tests.support.compare import collect_sorted_rows, read_output_table
from tests.support.world import rectangle


def test_parses_options_using_job_parameter_types():
    options = vars(
        build_parser().parse_args(
            ["focal_heat_anomaly", "in", "--season", "2023-winter", "--reach", "2"]
        )
    )
    assert (options["season"], options["reach"], "margin_c" in options) == (
        Season(2023, "winter"),
        2,
        False,
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "temperature in --year 2024",
        "tree_coverage in --min-tree-height 2.5",
        "urbanization_year in --year 2020",
    ],
)
def test_rejects_missing_non_integer_and_unknown_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())


def test_jobs_write_output_tables_and_report_failures(spark, world, output_dir, capsys):
    world.zone("half", rectangle(0, -100, 50, 0))
    world.zone("nowhere", None)
    world.built((0, 0), {2020: 4000.0})
    data_dir = world.save()

    assert (
        main(["urbanized_area", data_dir, "--year", "2020", "--output-dir", output_dir])
        == 0
    )
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "urbanized_area"), "urbanized_area_m2"
    ) == [(2000.0,)]
    assert main(["pixel_urbanization_year", data_dir, "--output-dir", output_dir]) == 0
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "pixel_urbanization_year")
    ) == [(0, 0, 1, 2020, False)]
    assert main(["check_zones", data_dir, "--strict"]) == 1
    assert "no_geometry" in capsys.readouterr().err
