"""Entry points that run each streaming job over all available data in a data folder.

Rerun a job with the same `output` to process only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from snaplake.functions.masking import resolve_salt
from snaplake.sources.tables import stream_table
from snaplake.streaming.feed import MemberUpsert, QualityReport, SnapshotLoad
from snaplake.streaming.files import CsvConversion, WorkbookIngest
from snaplake.streaming.monitors import DomainDrift, VolumeAlerts
from snaplake.workspace import new_scratch_folder


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new and re-uploaded workbooks into the processed zone."""
    job = WorkbookIngest(spark, output or new_scratch_folder(spark, "workbook-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "raw_files"))


def stream_csv_convert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert CSV files to Parquet as they land, and maintain totals per dataset and day."""
    job = CsvConversion(spark, output or new_scratch_folder(spark, "csv-conversion"))
    return job.catch_up(stream_table(spark, data_dir, "processed_files"))


def stream_quality_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Validate and deduplicate incoming roster rows, and update the daily quality metrics."""
    job = QualityReport(
        spark, output or new_scratch_folder(spark, "quality-report"), resolve_salt(salt)
    )
    return job.catch_up(stream_table(spark, data_dir, "roster_feed"))


def stream_snapshot_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the daily snapshots. A later run replaces earlier runs from the same day."""
    job = SnapshotLoad(spark, output or new_scratch_folder(spark, "snapshot-load"))
    return job.catch_up(stream_table(spark, data_dir, "roster_feed"))


def stream_roster_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest row for each member from the roster feed."""
    job = MemberUpsert(spark, output or new_scratch_folder(spark, "member-upsert"))
    return job.catch_up(stream_table(spark, data_dir, "roster_feed"))


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on sheets whose logged valid row count drops by over 20% or rises by over 50%."""
    job = VolumeAlerts(spark, output or new_scratch_folder(spark, "volume-alerts"))
    return job.catch_up(stream_table(spark, data_dir, "audit_runs"))


def stream_domain_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each member's domain changes across snapshots, including late-arriving ones."""
    job = DomainDrift(spark, output or new_scratch_folder(spark, "domain-drift"))
    return job.catch_up(stream_table(spark, data_dir, "roster"))
