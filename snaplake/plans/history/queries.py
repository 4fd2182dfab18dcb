"""Entry points that run the history reports on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators import snapshots
from snaplake.plans.defaults import EARLIER_DAY, LATER_DAY
from snaplake.plans.history import change_logs, domains, identities, workbooks
from snaplake.plans.members import filter_member_rows
from snaplake.sinks.versioned import overwrite_versioned_table
from snaplake.sources.tables import read_table
from snaplake.workspace import new_scratch_folder


def latest_snapshot(
    spark: SparkSession, data_dir: str, as_of: date | None = date(2026, 6, 28)
) -> DataFrame:
    """Return the latest roster snapshot on or before `as_of`, or the latest overall if `None`."""
    return snapshots.get_latest_snapshot(
        filter_member_rows(read_table(spark, data_dir, "roster")), as_of
    )


def daily_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members added, removed or changed in each snapshot."""
    return change_logs.daily_row_changes(read_table(spark, data_dir, "roster"))


def member_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table with one row per member version and its validity dates."""
    history = change_logs.member_history(read_table(spark, data_dir, "roster"))
    return overwrite_versioned_table(
        history, output or new_scratch_folder(spark, "member-history")
    )


def service_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the services added, removed or recategorized in each snapshot."""
    return change_logs.service_changes(read_table(spark, data_dir, "services"))


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns added, dropped or retyped between a sheet's consecutive snapshots."""
    return change_logs.schema_changes(read_table(spark, data_dir, "audit_runs"))


def domain_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the moves between each pair of domains across all snapshots."""
    return domains.domain_transitions(read_table(spark, data_dir, "roster"))


def domain_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each domain's monthly headcount change into joiners, leavers and moves."""
    return domains.domain_turnover(read_table(spark, data_dir, "roster"))


def tenure_profile(
    spark: SparkSession, data_dir: str, day: date = LATER_DAY
) -> DataFrame:
    """Compute the mean and median member tenure per domain."""
    return domains.tenure_profile(read_table(spark, data_dir, "roster"), day)


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial numbers that occur more than once in a snapshot."""
    return identities.key_conflicts(read_table(spark, data_dir, "roster"))


def renumbered_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose serial number changed, which would otherwise look like turnover."""
    return identities.renumbered_members(read_table(spark, data_dir, "roster"))


def offboarding_reasons(
    spark: SparkSession,
    data_dir: str,
    before: date = EARLIER_DAY,
    after: date = LATER_DAY,
) -> DataFrame:
    """Distinguish actual leavers from renumbered members, missing workbooks and temporary absences."""
    return identities.offboarding_reasons(
        read_table(spark, data_dir, "roster"), before, after
    )


def member_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group serial numbers that are transitively linked by renumbering or renaming."""
    return identities.member_identity_groups(read_table(spark, data_dir, "roster"))


def source_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag individual workbooks whose row count drops, spikes or falls to zero."""
    return workbooks.source_volume_anomalies(read_table(spark, data_dir, "roster"))


def source_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a workbook was missing from the snapshots."""
    return workbooks.source_delivery_gaps(read_table(spark, data_dir, "roster"))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets and days where the stored row count does not match the audit log."""
    audit_runs, roster = (
        read_table(spark, data_dir, name) for name in ("audit_runs", "roster")
    )
    return workbooks.audit_reconciliation(audit_runs, roster)
