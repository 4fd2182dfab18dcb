"""Per-workbook data quality checks for issues that daily totals would hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from snaplake.functions.days import DATE_PARTITION_COLUMNS, date_to_partition_columns
from snaplake.functions.ratios import DEFAULT_VOLUME_THRESHOLDS, VolumeThresholds
from snaplake.operators.changes import (
    find_snapshot_gaps,
    join_calendar,
    build_snapshot_calendar,
    build_transitions,
)
from snaplake.plans.members import get_members_with_date, filter_member_rows

SHEET_DAY_KEY = ["source", "sheet", *DATE_PARTITION_COLUMNS]


def _count_rows_by_source(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return member row counts per source and day, along with the calendar of all snapshots."""
    members = get_members_with_date(roster)
    counts = members.filter(col("source").isNotNull()).groupBy("source", "date").count()
    return counts, build_snapshot_calendar(members)


def source_volume_anomalies(
    roster: DataFrame, thresholds: VolumeThresholds = DEFAULT_VOLUME_THRESHOLDS
) -> DataFrame:
    """Flag snapshots in which a workbook went missing, returned or breached the volume thresholds."""
    transitions = build_transitions(
        join_calendar(*_count_rows_by_source(roster)), ["source"], col("count")
    )
    before, after = col("before"), col("after")
    status = when(after.isNull(), "MISSING").when(before.isNull(), "RETURNED")
    flagged = transitions.filter("seen_before").select(
        "source",
        *date_to_partition_columns(),
        coalesce(after, lit(0)).alias("row_count"),
        coalesce(before, lit(0)).alias("prev_count"),
        status.otherwise(thresholds.breach(after, before)).alias("status"),
    )
    return flagged.filter(col("status").isNotNull())


def source_delivery_gaps(roster: DataFrame) -> DataFrame:
    """Find ranges of consecutive snapshots missing a workbook, including ongoing gaps."""
    counts, calendar = _count_rows_by_source(roster)
    return find_snapshot_gaps(counts, ["source"], calendar)


def get_last_logged_counts(audit_runs: DataFrame) -> DataFrame:
    """Return the valid row count logged by the last run per sheet and day. Supports streaming."""
    runs = audit_runs.dropna(subset=["source", "sheet", "processed_at", "valid_rows"])
    last_run = F.max(struct("processed_at", "valid_rows"))
    return runs.groupBy(*SHEET_DAY_KEY).agg(last_run["valid_rows"].alias("logged_rows"))


def audit_reconciliation(audit_runs: DataFrame, roster: DataFrame) -> DataFrame:
    """Find sheets and days whose stored member count differs from the last logged count."""
    stored_counts = (
        filter_member_rows(roster)
        .dropna(subset=["source", "sheet"])
        .groupBy(*SHEET_DAY_KEY)
    )
    stored_counts = stored_counts.agg(count("*").alias("stored_rows"))
    joined = (
        get_last_logged_counts(audit_runs)
        .join(stored_counts, SHEET_DAY_KEY, "full")
        .fillna(0, "stored_rows")
    )
    logged_rows = col("logged_rows")
    stored_rows = col("stored_rows")
    finding = (
        when(logged_rows.isNull(), "NOT LOGGED")
        .when((logged_rows > 0) & (stored_rows == 0), "NOT STORED")
        .otherwise("COUNT DIFFERS")
    )
    return joined.filter(~logged_rows.eqNullSafe(stored_rows)).withColumn(
        "finding", finding
    )
