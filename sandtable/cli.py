"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from sandtable.operators.limits import Limits
from sandtable.plans import (
    analysis,
    catalog,
    collectors,
    end_to_end,
    lake,
    loading,
    messages,
    monitoring,
    streams,
)
from sandtable.session import build_session

log = logging.getLogger(__name__)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by subcommand name."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = discover_jobs(
    loading,
    end_to_end,
    catalog,
    lake,
    messages,
    analysis,
    collectors,
    monitoring,
    streams,
)

# Jobs that must report failure to the scheduler unless at least one result row meets a condition.
_REQUIRED_RESULTS = {
    loading.process_ready_exercises: ("true", "no exercise is ready"),
    loading.process_exercise: ("job_status = 'success'", "the simulation gave no rows"),
    loading.process_selected_exercise: (
        "job_status = 'success'",
        "no exercise is ready, or its simulation gave no rows",
    ),
}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    hint = parameter.annotation
    default = parameter.default
    arg_type = (get_args(hint) or (hint,))[0]
    option = "--" + parameter.name.replace("_", "-")
    nargs = "+" if get_origin(hint) is Sequence else None
    if default is parameter.empty and not parameter.name.endswith("_dir"):
        parser.add_argument(parameter.name)
    elif default is parameter.empty:
        parser.add_argument(option, required=True)
    elif arg_type is Limits:
        parser.add_argument(
            option, type=Limits.parse, default=default, help="none, or NAME=N,..."
        )
    elif get_origin(hint) is Callable:
        parser.add_argument(
            option, type=pkgutil.resolve_name, default=default, help="MODULE:NAME"
        )
    elif arg_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif arg_type is datetime:
        # A scheduled run must not fall back to the library's fixed default reporting time.
        parser.add_argument(
            option, type=arg_type.fromisoformat, nargs=nargs, required=bool(default)
        )
    else:
        parser.add_argument(option, type=arg_type, nargs=nargs, default=default)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per job."""
    parser = argparse.ArgumentParser(
        prog="sandtable", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the job specified by ``argv`` and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, output_path, num_rows = (
        options.pop(key) for key in ("job", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sandtable").setLevel(logging.INFO)

    job = jobs[name]
    result = job(
        SparkSession.getActiveSession() or build_session(f"sandtable {name}"), **options
    )
    if result is None:
        log.error("%s found nothing", name)
        return 1
    if not isinstance(result, DataFrame):
        print(result)
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=80)
    if job in _REQUIRED_RESULTS:
        condition, error_message = _REQUIRED_RESULTS[job]
        if result.filter(condition).isEmpty():
            log.error(error_message)
            return 1
    return 0
