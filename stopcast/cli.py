"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from stopcast import plans, streaming
from stopcast.validation import InputError

_SHARED_ARGUMENT_HELP = {
    "tables": "the folder of Parquet tables",
    "source": "the folder of tables, one Parquet table, or a CSV file or folder",
    "output_dir": "where outputs go; by default a new folder below spark.checkpoint.dir",
    "seed": "decides which rows are drawn",
    "encoding": "the encoding of CSV input",
    "threshold": "the absolute correlation that a feature must exceed",
    "exclude": "columns that must not become features",
    "missing_target": "mean or drop: what becomes of visits without a count",
}


def _number_or_none(text: str) -> int | None:
    return None if text.lower() == "none" else int(text)


def _get_argparse_options(annotation) -> dict | None:
    """Return the ``add_argument`` options for a type annotation, or None if it is unsupported."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
        if annotation is int:
            return {"type": _number_or_none}
    if get_origin(annotation) is list:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    return {"type": annotation} if annotation in (str, int, float) else None


def _get_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())


def _is_job(func: Callable) -> bool:
    first, *rest = _get_parameters(func)
    required = (param for param in rest if param.default is param.empty)
    return first.annotation is SparkSession and all(
        _get_argparse_options(param.annotation) for param in required
    )


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public job functions that require only a SparkSession and CLI-parsable arguments."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, func in members:
                if func.__module__ == module.name and name[0] != "_" and _is_job(func):
                    jobs_by_name[name] = func
    return jobs_by_name


def _format_help(param: inspect.Parameter) -> str:
    has_default = param.default not in (param.empty, None)
    default_suffix = f" (default: {param.default})" if has_default else ""
    return (_SHARED_ARGUMENT_HELP.get(param.name, "") + default_suffix).strip()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stopcast", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job).replace("``", "`")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for param in _get_parameters(job):
            if options := _get_argparse_options(param.annotation):
                flag = f"--{param.name.replace('_', '-')}"
                name_or_flag = param.name if param.default is param.empty else flag
                subparser.add_argument(
                    name_or_flag,
                    default=argparse.SUPPRESS,
                    help=_format_help(param),
                    **options,
                )
        subparser.add_argument(
            "--result", help="write the result to this new Parquet table"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write its result to Parquet or show the first rows."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    result_path = args.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stopcast").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"stopcast {job.__name__}").getOrCreate()
    try:
        result = job(spark, **args)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)
