"""Command-line interface that runs a corpus report and writes the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillbook.llm.queries import REPORTS
from tillbook.session import build_session
from tillbook.workspace import tidying_up


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named on the command line."""
    parser = argparse.ArgumentParser(
        prog="tillbook.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(title="reports", metavar="REPORT", required=True)
    for report in REPORTS:
        command = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        command.set_defaults(report=report)
        command.add_argument("data_dir", help="the corpus folder")
        command.add_argument("output_dir", help="a new folder for the result")
        command.add_argument(
            "--master", help="Spark master, when not run through spark-submit"
        )
    options = parser.parse_args(argv)

    spark = build_session(options.master)
    with tidying_up(spark):
        options.report(spark, options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
