"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillbook.jobs import all_jobs
from tillbook.plans.reports import run_reports
from tillbook.session import build_session
from tillbook.sources import files
from tillbook.sources.delimited import publish_report
from tillbook.tables import ALL_TABLES
from tillbook.workspace import tidying_up


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, master, csv_dir, num_rows = (
        options.pop(name) for name in ("job", "master", "csv", "show")
    )
    work_dir = options.pop("work_dir")
    spark = build_session(
        master, {"spark.checkpoint.dir": work_dir} if work_dir else None
    )
    source_dir = options.get("data_dir") or options["input_dir"]
    output_dir = options.get("output_dir")
    for target_dir in filter(None, (csv_dir, output_dir)):
        if _contains_source_tables(spark, target_dir, source_dir):
            parser.error(
                f"{target_dir} holds the input tables and cannot take the output"
            )
    if csv_dir and output_dir and files.is_within_folder(spark, output_dir, csv_dir):
        parser.error(f"--csv would replace what the job stores in {output_dir}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    with tidying_up(spark):
        result_df = job(spark, **options)
        if csv_dir:
            result_df = publish_report(result_df, job.__name__, csv_dir)
        result_df.show(num_rows, truncate=40)


def _contains_source_tables(
    spark: SparkSession, target_dir: str, source_dir: str
) -> bool:
    return any(
        files.is_within_folder(spark, path, target_dir)
        for table in ALL_TABLES
        for path in (table.parquet_path(source_dir), table.delimited_path(source_dir))
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in {
        "run_reports": run_reports,
        **dict(sorted(all_jobs().items())),
    }.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        _add_parameters(command, job)
        command.add_argument(
            "--csv", metavar="DIR", help="also save the whole result here as CSV"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=50, help="rows to print"
        )
        command.add_argument(
            "--master", help="Spark master, when not run through spark-submit"
        )
        command.add_argument(
            "--work-dir", metavar="DIR", help="sets spark.checkpoint.dir"
        )
    return parser


def _add_parameters(command: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is inspect.Parameter.empty:
            command.add_argument(parameter.name)
        elif default is None:
            command.add_argument(flag)
        elif isinstance(default, bool):
            command.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            convert = date.fromisoformat if isinstance(default, date) else type(default)
            command.add_argument(
                flag, type=convert, default=default, help=f"default: {default}"
            )
