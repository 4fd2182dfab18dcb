"""Entry points that run the ingest jobs and their steps on the tables in a data directory."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snaplake.functions.days import DATE_PARTITION_COLUMNS
from snaplake.functions.masking import resolve_salt
from snaplake.functions.paths import is_csv, is_workbook
from snaplake.operators import sheets
from snaplake.operators.quality import AUDIT_COUNTER_COLUMNS
from snaplake.operators.sheets import SHEET_KEYS
from snaplake.plans.defaults import (
    CUTOFF,
    EARLIER_DAY,
    LATER_DAY,
    MIDDLE_DAY,
    RUN_TIMES,
)
from snaplake.plans.ingest import (
    backfill,
    bookmarks,
    conversion,
    export,
    revisions,
    schedule,
)
from snaplake.plans.ingest.refresh import Lake, refresh_lake
from snaplake.plans.loads.jobs import ROSTER_PATH
from snaplake.plans.members import ATTRIBUTES
from snaplake.sinks.daily import DailyTable
from snaplake.sinks.registry import resolve_database
from snaplake.sources.csv_files import read_csv_records
from snaplake.sources.tables import read_table
from snaplake.sources.workbooks import decode_workbooks, explode_grid_rows
from snaplake.sources.zones import get_latest_version_ids, get_latest_versions
from snaplake.workspace import new_scratch_folder

TEAM_COLUMNS = ("s_no", *ATTRIBUTES, "location", "billable", "experience", "notes")


def file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks and CSV files that the ingest and conversion jobs will pick up."""
    workbooks = get_latest_version_ids(
        read_table(spark, data_dir, "raw_files").filter(is_workbook())
    )
    csv_files = read_table(spark, data_dir, "processed_files").filter(is_csv())
    raw_listing, processed_listing = (
        files.select(lit(zone).alias("zone"), "path", "size_bytes", "modified_at")
        for zone, files in (("raw", workbooks), ("processed", csv_files))
    )
    return raw_listing.union(processed_listing)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every sheet of each workbook's latest version into rows of string cells."""
    workbooks = get_latest_versions(
        read_table(spark, data_dir, "raw_files").filter(is_workbook())
    )
    return explode_grid_rows(decode_workbooks(workbooks), *SHEET_KEYS)


def broken_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks whose latest upload is unreadable, with their fallback version."""
    return backfill.broken_uploads(read_table(spark, data_dir, "raw_files"))


def sheet_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop merged title rows and skip sheets with no data."""
    return sheets.drop_titles_and_empty_sheets(
        read_table(spark, data_dir, "sheet_rows")
    )


def sheet_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sheets have a title row dropped, are skipped, or have a suspect header."""
    return sheets.classify_sheets(read_table(spark, data_dir, "sheet_rows"))


def header_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cell with its column header, so all sheet schemas can be queried together."""
    return sheets.promote_headers(read_table(spark, data_dir, "sheet_rows"))


def column_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sheet's headers to column names and flag name collisions."""
    return sheets.normalize_headers(read_table(spark, data_dir, "sheet_rows"))


def sheet_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sheet's destination keys in the downstream zones and detect key collisions."""
    return export.route_sheets(read_table(spark, data_dir, "sheet_rows"))


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write decoded sheets as the CSV audit trail and return a checksum for each."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return export.export_sheets(
        sheet_rows, output or new_scratch_folder(spark, "processed")
    )


def workbooks_to_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Export each sheet of each workbook as a CSV file in the processed zone at `output`."""
    raw_zone = read_table(spark, data_dir, "raw_files")
    processed_zone = output or new_scratch_folder(spark, "processed")
    manifest = export.export_workbooks(raw_zone, processed_zone, fail_fast)
    written_sheets = manifest.filter(col("error").isNull())
    return written_sheets.select("dest_key", "path", "sheet", "csv_rows", "csv_columns")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each CSV file with its own header, parsing null markers as nulls."""
    files = read_table(spark, data_dir, "processed_files").filter(is_csv())
    return read_csv_records(files).drop("column_names")


def type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column of every CSV file from all its values."""
    columns = conversion.infer_types(read_table(spark, data_dir, "processed_files"))
    return columns.drop("column_name")


def type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose inferred type differs across a dataset's CSV files."""
    return conversion.type_conflicts(read_table(spark, data_dir, "processed_files"))


def convert_csv_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert every CSV file to typed Parquet under `output`; log and skip malformed files."""
    processed_zone = read_table(spark, data_dir, "processed_files")
    curated_zone = output or new_scratch_folder(spark, "curated-parquet")
    return conversion.convert_zone(processed_zone, curated_zone).drop("column_types")


def schema_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the team CSV files, whose schemas differ, into one table aligned by column name."""
    processed_zone = read_table(spark, data_dir, "processed_files")
    table = DailyTable(spark, output or new_scratch_folder(spark, "teams"))
    merged = conversion.merge_dataset(processed_zone, "Teams", table, TEAM_COLUMNS)
    return merged.select(*SHEET_KEYS, *DATE_PARTITION_COLUMNS, *TEAM_COLUMNS)


def audit_sidecar_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON sidecars of the processed CSV files into an audit table."""
    processed_zone = read_table(spark, data_dir, "processed_files")
    return conversion.load_sidecars(
        processed_zone, output or new_scratch_folder(spark, "sidecars")
    )


def ingest_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each workbook's ingest status: written, failed, pending or missing."""
    raw_zone = read_table(spark, data_dir, "raw_files")
    attempts = read_table(spark, data_dir, "ingest_bookmarks")
    return bookmarks.write_manifest(
        raw_zone, attempts, output or new_scratch_folder(spark, "manifest")
    )


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    full_reload: bool = False,
) -> DataFrame:
    """Ingest new, changed and previously failed workbooks, then advance the bookmarks."""
    lake_root = output or new_scratch_folder(spark, "lake")
    return bookmarks.ingest_pending(
        read_table(spark, data_dir, "raw_files"),
        f"{lake_root}/processed",
        f"{lake_root}/bookmarks",
        read_table(spark, data_dir, "ingest_bookmarks"),
        full_reload,
    )


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: date = date(2026, 6, 20),
    last: date = date(2026, 6, 26),
    missing_only: bool = False,
) -> DataFrame:
    """Rebuild a range of full daily snapshots from the raw zone's version history."""
    table = DailyTable(spark, output or new_scratch_folder(spark, "snapshots"))
    raw_zone = read_table(spark, data_dir, "raw_files")
    return backfill.backfill_snapshots(raw_zone, table, first, last, missing_only)


def workbook_membership_diff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: date = EARLIER_DAY,
    after: date = LATER_DAY,
) -> DataFrame:
    """Find members who joined or left between two days, directly from the raw team workbooks."""
    lake_root = output or new_scratch_folder(spark, "lake")
    raw_zone = read_table(spark, data_dir, "raw_files")
    table = DailyTable(spark, f"{lake_root}/{ROSTER_PATH}")
    return backfill.compare_workbooks(
        raw_zone, table, f"{lake_root}/results", before, after
    )


def lake_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_at: datetime = datetime.combine(LATER_DAY, CUTOFF),
    salt: str | None = None,
) -> DataFrame:
    """Ingest, validate and mask all workbooks, write and catalog both zones; return the audit."""
    lake = Lake.under(
        output or new_scratch_folder(spark, "lake"), resolve_database(output)
    )
    audit = refresh_lake(
        read_table(spark, data_dir, "raw_files"), lake, run_at, resolve_salt(salt)
    )
    return audit.select(*SHEET_KEYS, "partition", *AUDIT_COUNTER_COLUMNS)


def bookmarked_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: date = MIDDLE_DAY,
    last: date = LATER_DAY,
    salt: str | None = None,
) -> DataFrame:
    """Run each day's scheduled refreshes, reading only new and changed workbooks."""
    if last < first:
        raise ValueError("The last day is before the first")
    lake = Lake.under(
        output or new_scratch_folder(spark, "lake"), resolve_database(output)
    )
    raw_zone, salt = read_table(spark, data_dir, "raw_files"), resolve_salt(salt)
    days = (first + timedelta(offset) for offset in range((last - first).days + 1))
    run_timestamps = (
        datetime.combine(day, run_time) for day in days for run_time in RUN_TIMES
    )
    run_logs = [
        schedule.refresh_changed(raw_zone, lake, run_at, salt)
        for run_at in run_timestamps
    ]
    return reduce(DataFrame.union, run_logs)


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the sheets, columns and rows that each upload added to or removed from its workbook."""
    return revisions.upload_changes(read_table(spark, data_dir, "raw_files"))
