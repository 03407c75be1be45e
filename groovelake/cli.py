"""Run the scheduled pipeline or a single job from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from types import UnionType
from typing import Union, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.errors import DataError
from groovelake.plans.scheduled_run import RUN_LOG_SCHEMA, lake_scheduled_run
from groovelake.runtime import LOCAL_MODE_OPTIONS, build_session
from groovelake.sinks.lake import Lake
from groovelake.sources.exports import import_export
from groovelake.sources.zone_folders import import_zone_folders

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]
JOB_PACKAGES = (
    "providers",
    "warehouse",
    "quality",
    "operations",
    "analytics",
    "models",
    "streaming",
    "plans",
)
IMPORT_COMMANDS = {
    command.__name__: command for command in (import_zone_folders, import_export)
}


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions in `JOB_PACKAGES` whose first parameters are `spark` and `data_dir`."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"groovelake.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for job_name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if (
                    function.__module__ == module_info.name
                    and parameters[:2] == ["spark", "data_dir"]
                    and job_name[0] != "_"
                ):
                    jobs[job_name] = function
    return jobs


def parse_moment(text: str) -> datetime:
    """Parse an ISO date, an ISO timestamp or "now" into a UTC datetime. Assume UTC if there is no offset."""
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


# Maps each job parameter type to its argparse converter and metavar.
OPTION_TYPES = {
    int: (int, "N"),
    float: (float, "X"),
    str: (str, "TEXT"),
    date: (date.fromisoformat, "DATE"),
    datetime: (parse_moment, "TIME|now"),
    timedelta: (lambda minutes: timedelta(minutes=float(minutes)), "MINUTES"),
}
# CLI overrides for the job defaults: run as of the current time, without replaying earlier loads or reviews.
LIVE_DEFAULTS = {"as_of": "now", "cutoffs": (), "earlier_reviews": ()}


def add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add job-specific parameters as CLI options, e.g. `keep_days` becomes `--keep-days`."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        param_type = parameter.annotation
        nargs = None
        if get_origin(param_type) in (UnionType, Union) and name != "root":
            param_type, _ = get_args(param_type)
        if get_origin(param_type) is Sequence:
            (param_type,), nargs = get_args(param_type), "*"
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param_type in OPTION_TYPES and parameter.kind is not parameter.VAR_KEYWORD:
            (parse, metavar), default = OPTION_TYPES[param_type], LIVE_DEFAULTS.get(
                name, parameter.default
            )
            if default is parameter.empty:
                parser.add_argument(flag, type=parse, metavar=metavar, required=True)
            else:
                default_text = (
                    ", ".join(map(str, default if nargs else [default])) or "none"
                )
                parser.add_argument(
                    flag,
                    type=parse,
                    nargs=nargs,
                    default=default,
                    metavar=metavar,
                    help=f"default: {default_text}",
                )


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="groovelake", description=__doc__)
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="job", title="jobs"
    )
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--lake-root",
            required=True,
            dest="root",
            help="folder for all that the job stores",
        )
        subparser.add_argument(
            "--local",
            action="store_true",
            help="run on this machine instead of under spark-submit",
        )
        add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run the selected job and write its result to `results/<job>`. Return exit code 1 if anything failed."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if not jobs and argv and argv[0].startswith("--") and argv[0] != "--help":
        argv.insert(0, lake_scheduled_run.__name__)
    jobs = jobs or find_jobs() | IMPORT_COMMANDS
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("groovelake").setLevel(logging.INFO)

    job = jobs[args.job]
    options = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(job).parameters
    }
    spark = (
        build_session("local[*]", LOCAL_MODE_OPTIONS) if args.local else build_session()
    )
    try:
        result_df = job(spark, **options)
    except DataError as error:
        log.error("%s failed: %s", args.job, error)
        return 1
    result_df = (
        Lake(spark, args.root).snapshot(f"results/{args.job}").publish(result_df)
    )
    if not set(RUN_LOG_SCHEMA.names) <= set(result_df.columns):
        result_df.show(truncate=40)
        return 0
    result_df.orderBy("job_no").show(truncate=40)
    return int(not result_df.filter(F.col("status") == "failed").isEmpty())
