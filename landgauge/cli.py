"""Runs one job: ``python -m landgauge temperature DATA_DIR --year 2024 --season winter --output-dir OUT``."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from landgauge.errors import DataQualityError, NoImageryError, ParameterError
from landgauge.functions.seasons import Season
from landgauge.jobs import discover_jobs
from landgauge.session import build_session
from landgauge.sources.store import OutputFolder

# Maps a job parameter's type annotation to its argparse options.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Season": {"type": Season.from_label, "metavar": "YEAR-SEASON"},
    "dict": {"type": json.loads, "metavar": "JSON"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
}

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(
    jobs: Jobs | None = None, program: str = "landgauge"
) -> argparse.ArgumentParser:
    """Build one subcommand per job, with its keyword-only parameters as options. Defaults to all zonal jobs."""
    parser = argparse.ArgumentParser(
        prog=program, description="Runs one job on the tables of a folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, allow_abbrev=False
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output-dir",
            help="where to write the tables; without it a few rows are shown",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and param.name != "output_dir":
                required = param.default is param.empty
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {param.default}",
                    **_ARGPARSE_OPTIONS_BY_TYPE[
                        param.annotation.removesuffix(" | None")
                    ],
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs | None = None,
    program: str = "landgauge",
) -> int:
    """Run the job specified on the command line and return the exit code."""
    job_kwargs = vars(build_parser(jobs, program).parse_args(argv))
    name, data_dir, output_dir = (
        job_kwargs.pop(key) for key in ("job", "data_dir", "output_dir")
    )
    job = (jobs or discover_jobs())[name]
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    if job_writes_output:
        job_kwargs["output_dir"] = output_dir
    spark = build_session()
    try:
        result_df = job(spark, data_dir, **job_kwargs)
    except (ParameterError, DataQualityError, NoImageryError) as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    if output_dir is None:
        result_df.show(truncate=40)
    elif not job_writes_output:
        OutputFolder(spark, output_dir).publish(name, result_df)
    return 0
