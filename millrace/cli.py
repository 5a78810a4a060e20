"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import discover_jobs
from millrace.session import build_session
from millrace.settings import Exporter, Settings, load_settings
from millrace.sources.bundles import TableBundle
from millrace.sources.flat import FLAT_TABLES
from millrace.sources.published import publish
from millrace.sources.schemas import SCHEMAS, SchemaError
from millrace.sources.tables import TableSource, get_table_locations

# CLI options forwarded to jobs that declare a parameter of the same name.
_JOB_OPTIONS = ("extracts", "first_week", "file_format", "files_per_batch", "force")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, optionally publish its result, and print the first rows."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    options = parser.parse_args(argv)
    job = jobs[options.job]
    parameters = inspect.signature(job).parameters
    try:
        job_kwargs = _get_job_options(options, parameters)
        settings = _resolve_settings(options)
    except (ValueError, OSError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = build_session(f"millrace {options.job}")
    common = {
        "source": _resolve_source(spark, options),
        "settings": settings,
        "output": options.output,
    }
    try:
        result = job(
            spark,
            **job_kwargs,
            **{name: value for name, value in common.items() if name in parameters},
        )
    except (SchemaError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if options.output is not None and "output" not in parameters:
        result = publish(
            result, options.output, options.job, run_date=settings.run_date
        )
    if options.show:
        result.show(options.show, truncate=40)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="millrace",
        description=__doc__,
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="publish the result under this folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default 20)",
    )

    sources = parser.add_argument_group("sources")
    sources.add_argument(
        "--source", metavar="FOLDER", help="folder that holds <table>.parquet"
    )
    sources.add_argument(
        "--replica", metavar="FOLDER", help="tables published by assemble_replica"
    )
    sources.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "LOCATION"),
        help="one table's location",
    )

    rules = parser.add_argument_group("business rules")
    rules.add_argument(
        "--settings", metavar="TOML", help="file with changes to the default settings"
    )
    rules.add_argument(
        "--run-date",
        type=date.fromisoformat,
        metavar="DAY",
        help="the replica's date (default: today)",
    )
    rules.add_argument(
        "--first-day",
        type=date.fromisoformat,
        metavar="DAY",
        help="start of the reporting period",
    )
    rules.add_argument(
        "--material-type", help="material type of the stock family report"
    )
    rules.add_argument(
        "--tax-id",
        action="append",
        help="tax id of the exporter to study; may be repeated",
    )
    rules.add_argument("--name", help="text in that exporter's name")
    rules.add_argument("--brand", help="text in its brands (default: the name)")

    per_job = parser.add_argument_group("options of single jobs")
    per_job.add_argument(
        "--extracts", nargs="+", metavar="PATH", help="movement extracts, oldest first"
    )
    per_job.add_argument(
        "--first-week",
        type=date.fromisoformat,
        metavar="DAY",
        help="first Monday to forecast",
    )
    per_job.add_argument(
        "--file-format", choices=("parquet", "csv"), help="format of a customs study"
    )
    per_job.add_argument(
        "--files-per-batch", type=int, help="files that a stream takes between commits"
    )
    per_job.add_argument(
        "--force",
        action="store_true",
        default=None,
        help="rebuild reports that are already done",
    )
    return parser


def _get_job_options(
    options: argparse.Namespace, parameters: dict[str, inspect.Parameter]
) -> dict[str, Any]:
    job_kwargs = {
        name: getattr(options, name)
        for name in _JOB_OPTIONS
        if getattr(options, name) is not None
    }
    if unsupported := sorted(job_kwargs.keys() - parameters.keys()):
        raise ValueError(f"{options.job} takes no --{unsupported[0].replace('_', '-')}")
    if "extracts" in parameters and "extracts" not in job_kwargs:
        raise ValueError(f"{options.job} needs --extracts")
    if "source" in parameters and not (
        options.source or options.replica or options.table
    ):
        raise ValueError(f"{options.job} needs --source, --replica or --table")
    if unknown_tables := sorted(dict(options.table).keys() - {*SCHEMAS, *FLAT_TABLES}):
        raise ValueError(f"there is no table {unknown_tables[0]}")
    return job_kwargs


def _resolve_settings(options: argparse.Namespace) -> Settings:
    overrides = {
        "run_date": options.run_date,
        "first_day": options.first_day,
        "complement_type": options.material_type,
    }
    if options.tax_id or options.name or options.brand:
        if not (options.tax_id and options.name):
            raise ValueError("an exporter needs both --tax-id and --name")
        exporter = Exporter(
            tuple(options.tax_id), options.name, options.brand or options.name
        )
        overrides |= {"single_id_exporter": exporter, "multi_id_exporter": exporter}
    return load_settings(
        options.settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _resolve_source(spark: SparkSession, options: argparse.Namespace) -> TableSource:
    if not (options.replica or options.table):
        return options.source
    locations = get_table_locations(options.source) if options.source else {}
    if options.replica:
        locations |= TableBundle(spark, options.replica).locations()
    return locations | dict(options.table)
