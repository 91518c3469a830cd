"""Command-line interface: ``python -m branchwork JOB --source LOCATION [options]``.

Each job's options are generated from its function's keyword parameters, and its help text from the docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from branchwork.jobs import JOBS
from branchwork.session import build_session
from branchwork.sources.calendar import Calendar

# Always required: a scheduled job must not default to a scratch directory, and restarting it needs a known run id.
REQUIRED = ("output", "run_id")

# Period options that --as-of resolves from the calendar. Scheduled jobs must not use defaults for these either.
PERIODS = {
    "open_period": Calendar.open_period,
    "closed_period": Calendar.closed_period,
    "cutoff": Calendar.closed_period,
}

HELP = {
    "output": "folder to publish to",
    "run_id": "name of this run; give it again to restart after a stop",
    "open_period": "period whose new members are added",
    "closed_period": "period of the ledger to read",
    "cutoff": "last period that the model may see",
    "include_unplaced": "let unplaced members cover one another",
    "live_rank_only": "ignore paid ranks in versions other than the live one",
    "files_per_batch": "most files that one batch takes",
    "database": "JDBC URL of the members' application's database",
    "run_date": "day whose period is open, such as 2022-07-31",
    "loss_percent": "share of the live pairs that a new version may lack and still be published",
    "held_by": "id of the run that held the versions back",
    "despite_changes": "publish a held version although its table has changed since",
    "keep": "number of newest releases that stay readable",
    "every": "keep running and look for new files this often, such as '5 minutes'",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _parser()
    options = vars(parser.parse_args(argv))
    job_name, as_of, save_to, show = (
        options.pop(key, None) for key in ("job", "as_of", "save_to", "show")
    )
    missing_periods = [period for period in PERIODS if options.get(period, 0) is None]
    if missing_periods and not as_of:
        parser.error(
            f"{job_name} needs --as-of or {' and '.join(map(_to_cli_flag, missing_periods))}"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("branchwork").setLevel(logging.INFO)
    spark = spark or build_session(job_name)
    if missing_periods:
        calendar = Calendar.read(spark, options["source"])
        options.update(
            {period: PERIODS[period](calendar, as_of) for period in missing_periods}
        )
    result_df = JOBS[job_name](spark, **options)
    if save_to:
        result_df.write.parquet(save_to)
    elif show:
        result_df.show(show, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "branchwork", description="Run one job of the sales network."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--source",
        action="append",
        required=True,
        help="folder or JDBC URL; if repeated, the first with a table wins",
    )
    parameters = list(inspect.signature(job).parameters.values())[2:]
    for parameter in parameters:
        types = get_args(parameter.annotation) or (parameter.annotation,)
        if bool in types:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": int if int in types else str}
        if parameter.name in REQUIRED or parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.name not in PERIODS:
            kwargs["default"] = parameter.default
        parser.add_argument(
            _to_cli_flag(parameter.name), help=HELP.get(parameter.name), **kwargs
        )
    if any(parameter.name in PERIODS for parameter in parameters):
        parser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="take the periods from the calendar for this day",
        )
    parser.add_argument(
        "--save-to", help="new folder for the job's whole result, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows of the result to print if it is not saved",
    )


def _to_cli_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"
