"""Run any job from the command line: ``riskframe <job> --source <folder> --output <folder>``."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from riskframe import plans, streaming
from riskframe.errors import RiskframeError
from riskframe.session import build_session
from riskframe.sources.inputs import Inputs
from riskframe.sources.tables import FORMATS
from riskframe.sources.workspace import Workspace

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions in the job packages whose first parameters are ``(spark, source)``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(func).parameters)[:2]
                if leading_params == ["spark", "source"] and not name.startswith("_"):
                    jobs[name] = func
    return dict(sorted(jobs.items()))


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param for param in parameters if param.kind is inspect.Parameter.KEYWORD_ONLY
    ]


def _table_location(text: str) -> tuple[str, str]:
    name, separator, location = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=LOCATION, not {text!r}")
    return name, location


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--source", help="folder that holds the input tables")
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_location,
        metavar="NAME=LOCATION",
        help="take one input table from elsewhere; table:<name> reads from the catalog",
    )
    parser.add_argument(
        "--output", help="folder for tables, models, reports and checkpoints"
    )
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the saved tables"
    )
    parser.add_argument(
        "--text-ids", action="store_true", help="read ids as text, not numbers"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    return parser


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    option_type = option.annotation
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=(get_args(option_type) or (option_type,))[0],
        nargs="+" if get_origin(option_type) is Sequence else None,
        default=option.default,
        help=None if option.default is None else f"default: {option.default}",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        "riskframe", description="Payment dispute risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    common_parser = _build_common_parser()
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            parents=[common_parser],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def run(args: argparse.Namespace) -> DataFrame:
    """Run the selected job. For jobs that write no output, ``--output`` saves the result."""
    job = args.job
    spark = build_session(f"riskframe {job.__name__}")
    inputs = Inputs(spark, args.source, dict(args.table), args.text_ids)
    workspace = args.output and Workspace(spark, args.output, args.format)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "output" in inspect.signature(job).parameters:
        return job(spark, inputs, workspace, **options)
    result = job(spark, inputs, **options)
    return workspace.save(f"results/{job.__name__}", result) if workspace else result


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    try:
        result = run(args)
        if args.show:
            result.show(args.show, truncate=60)
    except RiskframeError as error:
        print(f"riskframe: {error}", file=sys.stderr)
        return 1
    return 0
