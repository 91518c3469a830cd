"""Command-line interface: ``python -m branchwork.llm JOB --source FOLDER --save-to FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from branchwork.llm import queries
from branchwork.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and inspect.signature(function).return_annotation is DataFrame
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "branchwork.llm", description="Apply one corpus operator to a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="folder that holds documents.parquet and the other tables",
        )
        subparser.add_argument(
            "--save-to", required=True, help="new folder for the result, as Parquet"
        )
    options = parser.parse_args(argv)
    JOBS[options.job](
        spark or build_session(options.job), options.source
    ).write.parquet(options.save_to)


if __name__ == "__main__":
    main()
