"""The command line: ``python -m fieldlake JOB --source FOLDER --destination FOLDER``."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from fieldlake import plans, streaming
from fieldlake.plans.field_mapping import IncompletePull
from fieldlake.run import Run
from fieldlake.session import get_session
from fieldlake.sources.bundles import unpack_bundles
from fieldlake.sources.landing import Landing
from fieldlake.sources.plain_files import (
    to_binary_uploads,
    read_bucket,
    read_lake_listing,
    read_uploads,
)

_UPLOAD_OPTIONS = ("data_source", "id_column", "lon_column", "lat_column")

# argparse settings by type annotation. Job arguments of other types can only be set from Python.
_OPTION_TYPES = {
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int
    | None: {
        "type": lambda text: None if text == "none" else int(text),
        "metavar": "N|none",
    },
    float: {"type": float},
    date: {"type": date.fromisoformat},
    list[str] | None: {"nargs": "+"},
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job packages whose first parameters are ``spark, source``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
                    and name[0] != "_"
                ):
                    jobs[name] = job
    return dict(sorted(jobs.items()))


def _flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    parser.add_argument(
        "--source", help="folder with the landed tables, unless said above"
    )
    parser.add_argument(
        "--destination",
        required=True,
        help="folder for the warehouse, lake and reports",
    )
    for parameter in inspect.signature(job).parameters.values():
        if (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.annotation in _OPTION_TYPES
        ):
            default = (
                datetime.now(UTC).date()
                if parameter.name == "today"
                else parameter.default
            )
            optional_kwargs = {"default": default, "help": "default: %(default)s"}
            parser.add_argument(
                _flag(parameter.name),
                **(
                    {"required": True}
                    if default is parameter.empty
                    else optional_kwargs
                ),
                **_OPTION_TYPES[parameter.annotation],
            )
    group = parser.add_argument_group("ordinary files in place of landed tables")
    group.add_argument("--lake", help="a folder to list as lake_files")
    if "bucket" not in inspect.signature(job).parameters:
        group.add_argument(
            "--bucket", dest="objects", help="a folder to read as bucket_objects"
        )
    group.add_argument(
        "--files", help="a file, a pattern or a folder to read as upload_files"
    )
    group.add_argument(
        "--target", help="the dataset, table or project that --files are for"
    )
    group.add_argument(
        "--unpack", action="store_true", help="open ZIP and SQLite bundles in --files"
    )
    for option in _UPLOAD_OPTIONS:
        group.add_argument(_flag(option))


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "fieldlake", description="Run one job and keep its result as a report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        _add_job_parser(subparsers, name, job)
    options = parser.parse_args(argv)
    if options.files and not options.target:
        parser.error("--files needs --target")
    return options


def _build_landing(spark: SparkSession, options: argparse.Namespace) -> Landing:
    tables = {}
    if options.files:
        upload_options = {name: getattr(options, name) for name in _UPLOAD_OPTIONS}
        uploads_df = read_uploads(
            spark, options.files, options.target, **upload_options
        )
        tables["upload_files"] = (
            unpack_bundles(uploads_df) if options.unpack else uploads_df
        )
        tables["binary_uploads"] = to_binary_uploads(tables["upload_files"])
    if getattr(options, "objects", None):
        tables["bucket_objects"] = read_bucket(spark, options.objects)
    if options.lake:
        tables["lake_files"] = read_lake_listing(spark, options.lake)
    return Landing(spark, options.source, **tables)


def main(argv: Sequence[str] | None = None) -> int:
    options = _parse_args(argv)
    spark = get_session()
    landing = _build_landing(spark, options)
    job_params = list(inspect.signature(options.job).parameters)[2:]
    try:
        result_df = options.job(
            spark,
            landing,
            **{key: getattr(options, key) for key in job_params if key in options},
        )
    except IncompletePull as error:
        print(error, file=sys.stderr)
        return 1
    run = Run(spark, options.job.__name__, landing, options.destination)
    row_count = run.report(result_df, "result").count()
    print(f"{row_count} result rows in {run.versions('reports', 'result').latest()}")
    return 0
