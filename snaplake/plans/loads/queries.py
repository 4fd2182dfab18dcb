"""Entry points for validation and load jobs that read tables from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from snaplake.functions.days import DATE_PARTITION_COLUMNS
from snaplake.functions.masking import resolve_salt
from snaplake.operators.quality import mask_columns
from snaplake.plans.loads import feed, jobs
from snaplake.sinks.daily import DailyTable
from snaplake.sources.tables import read_table
from snaplake.workspace import new_scratch_folder


def row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each feed row and list the validation rules that it fails."""
    return feed.validate_feed(read_table(spark, data_dir, "roster_feed")).drop(
        *feed.DELIVERY_KEY
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid rows of each delivery and count the duplicates."""
    return feed.select_valid_rows(
        feed.validate_and_deduplicate_feed(read_table(spark, data_dir, "roster_feed"))
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each day's feed arrived late and when the day's data was complete."""
    return feed.late_arrivals(read_table(spark, data_dir, "roster_feed"))


def pii_mask(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("names", "doj"),
    salt: str | None = None,
) -> DataFrame:
    """Return the roster history with PII columns masked."""
    return mask_columns(
        read_table(spark, data_dir, "roster"), columns, resolve_salt(salt)
    )


def reject_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Write masked rejected rows and their rejection reasons to the validation reports."""
    feed_df = read_table(spark, data_dir, "roster_feed")
    return jobs.write_rejects(
        feed_df, output or new_scratch_folder(spark, "lake"), resolve_salt(salt)
    )


def audit_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-delivery counters to the JSON audit table used by the quality reports."""
    feed_df = read_table(spark, data_dir, "roster_feed")
    return jobs.write_audit(feed_df, output or new_scratch_folder(spark, "lake")).drop(
        "sheet_columns"
    )


def roster_daily_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Load the feed into masked daily snapshots, with validation reports and an audit log."""
    feed_df = read_table(spark, data_dir, "roster_feed")
    return jobs.load_daily(
        feed_df, output or new_scratch_folder(spark, "lake"), resolve_salt(salt)
    )


def snapshot_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's daily snapshots to the roster history and summarize every partition."""
    table = DailyTable(spark, output or new_scratch_folder(spark, "roster"))
    history_df = read_table(spark, data_dir, "roster")
    table.add_missing_days(history_df)
    snapshots_df = jobs.write_snapshots(
        read_table(spark, data_dir, "roster_feed"), table
    )
    return snapshots_df.groupBy(*DATE_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count("s_no").alias("keyed_rows"),
        count_distinct("source").alias("sources"),
    )


def snapshot_carry_forward(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write full daily snapshots, carrying forward the unchanged workbooks that a run skipped."""
    table = DailyTable(spark, output or new_scratch_folder(spark, "snapshots"))
    return jobs.write_full_snapshots(read_table(spark, data_dir, "roster_feed"), table)


def roster_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the current members table, keyed by serial number."""
    feed_df, roster = (
        read_table(spark, data_dir, name) for name in ("roster_feed", "roster")
    )
    return jobs.upsert_members(
        feed_df, roster, output or new_scratch_folder(spark, "members")
    )
