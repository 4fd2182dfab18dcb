"""Command-line interface with one subcommand per scheduled job and `query` for everything else."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from snaplake.functions.masking import SALT_ENV_VAR, resolve_salt
from snaplake.functions.paths import CURATED_PREFIX, PROCESSED_PREFIX, RAW_PREFIX
from snaplake.plans.catalog import crawlers, datasets
from snaplake.plans.catalog.store import Catalog
from snaplake.plans.index import discover_queries
from snaplake.plans.ingest import backfill, bookmarks, conversion, export
from snaplake.plans.ingest.refresh import Lake, refresh_lake
from snaplake.plans.ingest.schedule import refresh_changed
from snaplake.plans.reports.library import (
    ReportDates,
    export_reports,
    build_report_library,
)
from snaplake.plans.reports.refreshed import read_refreshed_tables
from snaplake.session import get_or_create_session
from snaplake.sinks.daily import DailyTable
from snaplake.sinks.registry import DATABASE
from snaplake.sources.zones import read_zone


def refresh(
    spark: SparkSession,
    raw: str,
    processed: str,
    curated: str,
    logs: str,
    salt: str,
    run_at: datetime | None = None,
    database: str = DATABASE,
    changed_only: bool = False,
) -> DataFrame:
    """Load the raw zone as a daily snapshot: validate, mask, write and catalog the output zones."""
    lake = Lake(processed, curated, logs, database)
    job = refresh_changed if changed_only else refresh_lake
    return job(
        read_zone(spark, raw, RAW_PREFIX), lake, run_at or datetime.now(UTC), salt
    )


def report(
    spark: SparkSession,
    curated: str,
    logs: str,
    results: str,
    before: date,
    after: date,
    names: Sequence[str] | None = None,
    uncompressed: bool = False,
) -> DataFrame:
    """Export the standard reports from a refreshed lake for the `after` date and its month."""
    dates = ReportDates(after.year, f"{after:%Y-%m}", before, after, after)
    library = build_report_library(*read_refreshed_tables(spark, curated, logs), dates)
    return export_reports(spark, library, results, names, uncompressed)


def workbooks_to_csv(
    spark: SparkSession, raw: str, processed: str, fail_fast: bool = False
) -> DataFrame:
    """Export each sheet of every workbook to its own CSV file."""
    return export.export_workbooks(
        read_zone(spark, raw, RAW_PREFIX), processed, fail_fast
    )


def convert(spark: SparkSession, processed: str, curated: str) -> DataFrame:
    """Convert every CSV file to typed Parquet."""
    return conversion.convert_zone(
        read_zone(spark, processed, PROCESSED_PREFIX), curated
    )


def ingest(
    spark: SparkSession,
    raw: str,
    processed: str,
    bookmark_folder: str,
    full_reload: bool = False,
) -> DataFrame:
    """Incrementally ingest sheets from new, changed and previously failed workbooks."""
    raw_zone = read_zone(spark, raw, RAW_PREFIX)
    return bookmarks.ingest_pending(
        raw_zone, processed, bookmark_folder, full_reload=full_reload
    )


def rebuild(
    spark: SparkSession,
    raw: str,
    table: str,
    first: date,
    last: date,
    missing_only: bool = False,
) -> DataFrame:
    """Backfill daily snapshots for a date range from the file versions in the raw zone."""
    raw_zone = read_zone(spark, raw, RAW_PREFIX)
    snapshots = DailyTable(spark, table)
    return backfill.backfill_snapshots(raw_zone, snapshots, first, last, missing_only)


def crawl_processed(
    spark: SparkSession, processed: str, catalog: str, database: str = DATABASE
) -> DataFrame:
    """Crawl the processed zone and update the catalog."""
    zone = read_zone(spark, processed, PROCESSED_PREFIX)
    return crawlers.crawl_processed(zone, Catalog(spark, catalog), database)


def crawl_curated(spark: SparkSession, curated: str, catalog: str) -> DataFrame:
    """Crawl the curated zone and update the catalog."""
    return crawlers.crawl_curated(
        read_zone(spark, curated, CURATED_PREFIX), Catalog(spark, catalog)
    )


def publish(
    spark: SparkSession,
    processed: str,
    curated: str,
    logs: str,
    database: str = DATABASE,
) -> DataFrame:
    """Publish each processed dataset as an all-string and a typed table, and reconcile the two."""
    zone = read_zone(spark, processed, PROCESSED_PREFIX)
    return datasets.publish_datasets(zone, curated, logs, database)


JOBS = (
    refresh,
    report,
    workbooks_to_csv,
    convert,
    ingest,
    rebuild,
    crawl_processed,
    crawl_curated,
    publish,
)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_command(subparsers, name: str, function: Callable[..., DataFrame]) -> None:
    """Add a subcommand whose options are derived from the function's signature."""
    subparser = subparsers.add_parser(name, help=function.__doc__.replace("%", "%%"))
    subparser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name in ("spark", "salt"):
            continue
        arg_type = parameter.annotation
        arg_type = (
            get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
        )
        if arg_type is bool:
            kwargs = {"action": "store_true"}
        elif get_origin(arg_type) is Sequence:
            kwargs = {"nargs": "+"}
        else:
            kwargs = {
                "type": {date: date.fromisoformat, datetime: _instant}.get(
                    arg_type, arg_type
                )
            }
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or not parameter.default
                else f"default: {parameter.default}"
            ),
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="snaplake", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser.add_argument(
        "--save", help="a new folder to store the whole result in, as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a query on the tables of a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in discover_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    function, num_rows, output_dir = (
        options.pop(name) for name in ("function", "show", "save")
    )
    if "salt" in inspect.signature(function).parameters:
        try:
            options["salt"] = resolve_salt(None)
        except ValueError as error:
            parser.error(f"{error}: set {SALT_ENV_VAR}")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("snaplake").setLevel(logging.INFO)
    result_df = function(get_or_create_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = result_df.sparkSession.read.parquet(output_dir)
    result_df.show(num_rows, truncate=False)
