"""Cross-check every job that has reference SQL against DuckDB on the sample tables."""

import pytest

from landgauge.crosscheck import has_crosscheck
from landgauge.jobs import discover_jobs
from tests.support.compare import assert_matches_sql

REQUIRED_PARAMETERS = {
    "temperature": {"year": 2024, "season": "winter"},
    "tree_coverage": {"min_tree_height": 3},
    "urbanized_area": {"year": 2020},
}


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if has_crosscheck(name)]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    result = discover_jobs()[name](
        spark, sample_dir, **REQUIRED_PARAMETERS.get(name, {})
    )
    assert assert_matches_sql(result, name, sample_dir) > 0
