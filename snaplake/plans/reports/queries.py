"""Entry points for the standard reports, reading tables from a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snaplake.plans.defaults import EARLIER_DAY, LATER_DAY, MIDDLE_DAY, MONTH, YEAR
from snaplake.plans.reports import capabilities, membership, monitoring, trends
from snaplake.plans.reports.library import (
    ReportDates,
    export_reports,
    build_report_library,
)
from snaplake.sources.tables import read_table
from snaplake.workspace import new_scratch_folder, scratch_scope


def roster_month(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """List the team members from each snapshot in a month."""
    return membership.roster_month(read_table(spark, data_dir, "roster"), month)


def roster_on_day(
    spark: SparkSession, data_dir: str, day: date = MIDDLE_DAY
) -> DataFrame:
    """List the team members in the given day's snapshot."""
    return membership.roster_on_day(read_table(spark, data_dir, "roster"), day)


def onboarded(
    spark: SparkSession,
    data_dir: str,
    before: date = EARLIER_DAY,
    after: date = LATER_DAY,
) -> DataFrame:
    """List the members who joined between two days."""
    return membership.onboarded(read_table(spark, data_dir, "roster"), before, after)


def offboarded(
    spark: SparkSession,
    data_dir: str,
    before: date = EARLIER_DAY,
    after: date = LATER_DAY,
) -> DataFrame:
    """List the members who left between two days."""
    return membership.offboarded(read_table(spark, data_dir, "roster"), before, after)


def membership_diff(
    spark: SparkSession,
    data_dir: str,
    before: date = EARLIER_DAY,
    after: date = LATER_DAY,
) -> DataFrame:
    """List both joiners and leavers between two days."""
    return membership.membership_diff(
        read_table(spark, data_dir, "roster"), before, after
    )


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose domain changed between consecutive days in the same month."""
    return membership.attribute_drift(read_table(spark, data_dir, "roster"))


def headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members, domains and members with skills per day."""
    return trends.headcount_trend(read_table(spark, data_dir, "roster"))


def headcount_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's headcount with the previous snapshot."""
    return trends.headcount_change(read_table(spark, data_dir, "roster"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose headcount fell by over 20% or rose by over 50%."""
    return trends.volume_anomalies(read_table(spark, data_dir, "roster"))


def domain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per domain and day."""
    return trends.domain_distribution(read_table(spark, data_dir, "roster"))


def services_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count services and categories per day."""
    return trends.services_trend(read_table(spark, data_dir, "services"))


def audit_view(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Publish one year's run log as the view `schema_change_detection`."""
    return monitoring.audit_view(read_table(spark, data_dir, "audit_runs"), year)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the valid, rejected and duplicate row counts per day."""
    return monitoring.quality_report(read_table(spark, data_dir, "audit_runs"))


def snapshot_presence(
    spark: SparkSession,
    data_dir: str,
    previous: date = EARLIER_DAY,
    current: date = MIDDLE_DAY,
) -> DataFrame:
    """Check whether both days have data."""
    return monitoring.snapshot_presence(
        read_table(spark, data_dir, "roster"), previous, current
    )


def services_month(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """List the services from each snapshot in a month."""
    return capabilities.services_month(read_table(spark, data_dir, "services"), month)


def keyword_match(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """Match members to the cloud services that share a keyword with their skills."""
    roster, services = (
        read_table(spark, data_dir, name) for name in ("roster", "services")
    )
    return capabilities.keyword_match(roster, services, month)


def skill_frequency(
    spark: SparkSession, data_dir: str, month: str = MONTH
) -> DataFrame:
    """Rank the top 20 skills by member count."""
    return capabilities.skill_frequency(read_table(spark, data_dir, "roster"), month)


def coverage_gaps(spark: SparkSession, data_dir: str, month: str = MONTH) -> DataFrame:
    """Mark each service as covered by the team's skills or as a gap."""
    roster, services = (
        read_table(spark, data_dir, name) for name in ("roster", "services")
    )
    return capabilities.coverage_gaps(roster, services, month)


def report_library_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    names: Sequence[str] | None = None,
    year: int = YEAR,
    month: str = MONTH,
    before: date = EARLIER_DAY,
    day: date = MIDDLE_DAY,
    after: date = LATER_DAY,
    uncompressed: bool = False,
) -> DataFrame:
    """Run the named reports (default: all) and export each as CSV to the results zone `output`."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("roster", "services", "audit_runs")
    )
    library = build_report_library(
        *tables, ReportDates(year, month, before, day, after)
    )
    results_zone = output or new_scratch_folder(spark, "results")
    with scratch_scope(spark):
        return export_reports(spark, library, results_zone, names, uncompressed)
