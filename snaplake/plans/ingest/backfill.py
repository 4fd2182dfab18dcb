"""Backfill historical snapshots from the workbook versions retained in the raw zone."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    explode,
    get,
    lead,
    lit,
    size,
    struct,
    transform,
    when,
)

from snaplake.functions.arrays import find_first_index
from snaplake.functions.days import (
    DATE_PARTITION_COLUMNS,
    date_to_partition_columns,
    is_in_dates,
)
from snaplake.functions.headers import normalize_name
from snaplake.functions.paths import RAW_PREFIX, is_workbook
from snaplake.functions.text import parse_integer_key, marker_to_null
from snaplake.operators.sheets import SHEET_KEYS
from snaplake.operators.skew import splittable_join
from snaplake.plans.defaults import CUTOFF
from snaplake.plans.members import ATTRIBUTES, filter_member_rows
from snaplake.plans.reports.membership import membership_diff
from snaplake.sinks.daily import DailyTable, repartition_by_day
from snaplake.sinks.exports import export_result
from snaplake.sources.tables import DAY_FIELDS
from snaplake.sources.workbooks import (
    data_rows,
    filter_sheets_with_data,
    decode_latest_readable,
)

TEAMS_PREFIX = f"{RAW_PREFIX}Teams/"
DAYS_PER_WRITE = 31


def sheets_in_force(workbooks: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the data sheets of each path's latest readable version as of each day's `CUTOFF`.

    Each version is decoded once, regardless of how many days it covers. It is skipped if a
    readable version superseded it before the next requested day's cutoff.
    """
    days = sorted(set(days))
    all_days = lit(days).cast("array<date>")
    cutoffs = lit([datetime.combine(day, CUTOFF) for day in days]).cast(
        "array<timestamp>"
    )
    # `start` is the index of the first day whose cutoff is at or after the upload time.
    start_idx = size(F.filter(cutoffs, lambda cutoff: cutoff < col("modified_at")))
    eligible_uploads = workbooks.filter(col("modified_at") <= array_max(cutoffs))
    blocks = decode_latest_readable(
        eligible_uploads.withColumn("start", start_idx), ["start"]
    )
    blocks = blocks.filter(col("error").isNull())

    version_keys = ["path", "start"]
    end_idx = lead("start", default=len(days)).over(
        Window.partitionBy("path").orderBy("start")
    )
    effective_days = F.slice(all_days, col("start") + 1, end_idx - col("start"))
    validity_ranges = (
        blocks.select(*version_keys).distinct().withColumn("days", effective_days)
    )
    sheets = splittable_join(
        filter_sheets_with_data(blocks), validity_ranges, version_keys
    )
    return sheets.withColumn("date", explode("days")).select(
        "*", *date_to_partition_columns()
    )


def broken_uploads(raw_zone: DataFrame) -> DataFrame:
    """Find workbooks whose latest version is unreadable, with their fallback version, if any."""
    blocks = decode_latest_readable(raw_zone.filter(is_workbook()))
    readable_version_id = when(col("error").isNull(), col("version_id"))
    latest_versions = blocks.groupBy("path").agg(
        F.max(struct("modified_at", "version_id", "error")).alias("newest"),
        F.max(readable_version_id).alias("stand_in_version_id"),
    )
    unreadable = latest_versions.filter(col("newest.error").isNotNull())
    return unreadable.select(
        "path", "newest.version_id", "stand_in_version_id", "newest.error"
    )


def backfill_snapshots(
    raw_zone: DataFrame,
    table: DailyTable,
    first: date,
    last: date,
    missing_only: bool = False,
) -> DataFrame:
    """Write a full snapshot of all sheets for each day in a range, and return row counts per sheet.

    Days are committed in batches of `DAYS_PER_WRITE`. With `missing_only`, existing partitions are
    skipped, so an interrupted run resumes where it stopped.
    """
    if last < first:
        raise ValueError("The last day is before the first")
    days = [first + timedelta(offset) for offset in range((last - first).days + 1)]
    pending_days = [day for day in days if not (missing_only and table.exists(day))]
    for offset in range(0, len(pending_days), DAYS_PER_WRITE):
        batch_days = pending_days[offset : offset + DAYS_PER_WRITE]
        sheets = sheets_in_force(raw_zone.filter(is_workbook()), batch_days)
        table.replace_days(
            repartition_by_day(
                data_rows(
                    sheets, *DATE_PARTITION_COLUMNS, *SHEET_KEYS, "version_id", "header"
                )
            ),
            batch_days,
        )
    snapshots = table.read(
        f"source string, sheet string, version_id bigint, {DAY_FIELDS}"
    )
    by_sheet = snapshots.filter(is_in_dates(days)).groupBy(
        *DATE_PARTITION_COLUMNS, *SHEET_KEYS, "version_id"
    )
    return by_sheet.agg(count("*").alias("data_rows"))


def build_roster_from_workbooks(raw_zone: DataFrame, days: Sequence[date]) -> DataFrame:
    """Extract member rows from the team workbooks as of each day, mapped to the roster schema."""
    sheets = sheets_in_force(raw_zone.filter(is_workbook(TEAMS_PREFIX)), days)
    sheets = sheets.withColumn("names", transform("header", normalize_name))
    columns = ("s_no", *ATTRIBUTES)
    column_indexes = struct(
        *(find_first_index(col("names"), name).alias(name) for name in columns)
    )
    rows = data_rows(
        sheets, *SHEET_KEYS, *DATE_PARTITION_COLUMNS, column_indexes.alias("at")
    )
    key_cell, *attribute_cells = (get("cells", col("at")[name]) for name in columns)
    attributes = (
        marker_to_null(cell).alias(name)
        for cell, name in zip(attribute_cells, ATTRIBUTES)
    )
    return filter_member_rows(
        rows.select(
            parse_integer_key(key_cell).alias("s_no"),
            *attributes,
            *SHEET_KEYS,
            *DATE_PARTITION_COLUMNS,
        )
    )


def compare_workbooks(
    raw_zone: DataFrame, table: DailyTable, results_zone: str, before: date, after: date
) -> DataFrame:
    """Write roster snapshots for two days, then export and return the members who joined or left."""
    days = [before, after]
    roster = table.updated_with(build_roster_from_workbooks(raw_zone, days), days)
    report = membership_diff(roster, before, after, "source")
    export_result(report, results_zone, "workbook_membership_diff")
    return report
