"""The command line: ``python -m starlens JOB DATA_DIR [--output-dir DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from starlens.jobs import Jobs, discover_jobs
from starlens.session import build_session
from starlens.sources.store import TableStore


def code_list(text: str) -> dict[str, int]:
    """Parse ``label=number,label=number`` into a label-to-code mapping."""
    return {
        label: int(code)
        for label, code in (pair.rsplit("=", 1) for pair in text.split(","))
    }


# Job parameters that can be set from the command line.
OPTIONS = {
    "database": (str, "catalog database for the tables (default: a new one)"),
    "seed": (int, "seed of the random choice"),
    "income_codes": (
        code_list,
        "numbers for the income labels, as low=20000,high=100000",
    ),
    "distance_codes": (code_list, "numbers for the distance labels, as near=5,far=20"),
    "min_probability": (float, "lowest probability at which two forms are linked"),
    "math_file": (str, "the mathematics course's file in the input folder"),
    "language_file": (str, "the language course's file in the input folder"),
    "target": (str, "header of the column to explain"),
    "separator": (str, "character between the fields (default: a comma)"),
}


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "starlens", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder that holds the input")
        subparser.add_argument(
            "--output-dir", help="folder for the tables that the job writes"
        )
        subparser.add_argument(
            "--save-as", metavar="TABLE", help="also store the whole result there"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in OPTIONS:
                (arg_type, help_text), flag = (
                    OPTIONS[option],
                    f"--{option.replace('_', '-')}",
                )
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, type=arg_type, required=required, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job and print the first rows of its result."""
    jobs = jobs or discover_jobs()
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    if args.save_as and not args.output_dir:
        parser.error("--save-as needs --output-dir")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starlens").setLevel(logging.INFO)

    spark, job = build_session(), jobs[args.job]
    job_params = inspect.signature(job).parameters
    cli_args = {name: value for name, value in vars(args).items() if value is not None}
    result = job(
        spark, **{name: value for name, value in cli_args.items() if name in job_params}
    )
    if args.save_as:
        result = TableStore(spark, args.output_dir).write(args.save_as, result)
    result.show(args.show, truncate=40)
