"""Command-line interface: ``python -m trialmill --help``."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from trialmill.catalog import Job, get_all_jobs
from trialmill.models.outcomes import score_trials
from trialmill.plans.analysis.report import analyse_export
from trialmill.session import build_session
from trialmill.sources.csv_files import HeaderError
from trialmill.sources.exports import read_export

# Commands that read CSV files or saved models rather than just the data directory.
_OTHER_COMMANDS = (analyse_export, read_export, score_trials)

_ARGUMENT_CONVERTERS: dict[object, Callable[[str], object]] = {
    int: int,
    float: float,
    datetime.date: datetime.date.fromisoformat,
}


def build_parser(jobs: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        prog="trialmill", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs or (*_OTHER_COMMANDS, *get_all_jobs().values()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        _add_arguments(subparser, job)
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        elif parameter.name == "output_dir":
            # Required here because the job's stored output would otherwise be lost on exit.
            subparser.add_argument(
                "--output-dir", required=True, help="keeps what the job stores"
            )
        else:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_ARGUMENT_CONVERTERS.get(parameter.annotation, str),
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    subparser.add_argument(
        "--show", metavar="N", type=int, default=50, help="or print N of its rows"
    )


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = ()) -> None:
    """Run the selected job from ``jobs``, which defaults to the trial registry jobs."""
    parser = build_parser(jobs)
    arguments = vars(parser.parse_args(argv))
    job, save_path, num_rows = (arguments.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trialmill").setLevel(logging.INFO)
    try:
        result_df: DataFrame = job(build_session(), **arguments)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(num_rows, truncate=False)
    except (FileNotFoundError, HeaderError) as error:
        parser.exit(1, f"{error}\n")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.exit(1, f"{error}\n")
