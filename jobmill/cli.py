"""Command line: ``python -m jobmill <job> --input-dir FOLDER [--output-dir FOLDER] [options]``.

Every public function of the job modules that starts with ``(spark, input_dir)`` is a job, and its further
parameters are its options.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from jobmill.plans import (
    audits,
    employers,
    enrichment,
    extraction,
    ingest,
    learning,
    maintenance,
    matching,
    recovery,
    reports,
    sweeps,
)
from jobmill.session import build_session
from jobmill.streaming import crawls, discovery, probes, updates
from jobmill.streaming.runner import StreamOptions
from jobmill.warehouse import Warehouse

Job = Callable[..., DataFrame]

_TABLE_MODULES = (
    ingest,
    extraction,
    employers,
    enrichment,
    maintenance,
    sweeps,
    recovery,
)
_REPORT_MODULES = (audits, matching, reports, learning)
_STREAM_MODULES = (crawls, updates, probes, discovery)


def _is_job(member: object, module: ModuleType) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module.__name__
        or member.__name__.startswith("_")
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]


def jobs() -> dict[str, Job]:
    """Return all job functions, keyed by name."""
    modules = _TABLE_MODULES + _REPORT_MODULES + _STREAM_MODULES
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module)
    }


def _add_option(parser: argparse.ArgumentParser, name: str, annotation: type) -> None:
    flag = f"--{name.replace('_', '-')}"
    if annotation is StreamOptions:
        for field in dataclasses.fields(StreamOptions):
            _add_option(parser, field.name, field.type)
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type = next(iter(get_args(annotation)), annotation)
        converter = (
            value_type.fromisoformat if value_type in (date, datetime) else value_type
        )
        parser.add_argument(
            flag,
            type=converter,
            nargs="+" if get_origin(annotation) is Sequence else None,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobmill", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--input-dir", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="where to publish; without it the result is only shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "input_dir", "output_dir"):
                _add_option(subparser, parameter.name, parameter.annotation)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and publish its result as ``results/<job>``, or print it if no output directory is given."""
    args = vars(_build_parser().parse_args(argv))
    name, job = args["job"], jobs()[args["job"]]
    stream_fields = (field.name for field in dataclasses.fields(StreamOptions))
    args["options"] = StreamOptions(
        **{field: args[field] for field in stream_fields if field in args}
    )

    spark = spark or build_session(f"jobmill {name}")
    result = job(
        spark,
        **{
            key: value
            for key, value in args.items()
            if key in inspect.signature(job).parameters
        },
    )
    if "output_dir" in args:
        Warehouse(spark, args["output_dir"]).publish(f"results/{name}", result)
    else:
        result.show(truncate=60)
