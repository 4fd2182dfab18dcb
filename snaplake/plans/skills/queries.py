"""Entry points for the skill reports, reading tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snaplake.plans.defaults import EARLIER_DAY, LATER_DAY
from snaplake.plans.skills import coverage, profiles
from snaplake.sources.tables import read_table


def _read_roster_and_services(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "roster"), read_table(
        spark, data_dir, "services"
    )


def service_staffing(
    spark: SparkSession, data_dir: str, day: date = LATER_DAY
) -> DataFrame:
    """Count the members who can support each service to identify single points of failure."""
    return coverage.service_staffing(*_read_roster_and_services(spark, data_dir), day)


def coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the percentage of each day's services covered by that day's team."""
    return coverage.coverage_trend(*_read_roster_and_services(spark, data_dir))


def offboarding_coverage_loss(
    spark: SparkSession,
    data_dir: str,
    before: date = EARLIER_DAY,
    after: date = LATER_DAY,
) -> DataFrame:
    """Show which services lost skilled members between two days, and which are now uncovered."""
    return coverage.offboarding_coverage_loss(
        *_read_roster_and_services(spark, data_dir), before, after
    )


def covering_team(
    spark: SparkSession, data_dir: str, day: date = LATER_DAY
) -> DataFrame:
    """Select a small team that covers every coverable service, using greedy set cover."""
    return coverage.covering_team(*_read_roster_and_services(spark, data_dir), day)


def skill_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the skills that each member gained or lost over time."""
    return profiles.skill_changes(read_table(spark, data_dir, "roster"))


def skill_pairs(
    spark: SparkSession, data_dir: str, day: date = LATER_DAY, min_members: int = 2
) -> DataFrame:
    """Find pairs of skills that frequently co-occur in member profiles."""
    return profiles.skill_pairs(read_table(spark, data_dir, "roster"), day, min_members)


def leaver_replacements(
    spark: SparkSession,
    data_dir: str,
    before: date = EARLIER_DAY,
    after: date = LATER_DAY,
) -> DataFrame:
    """Match each leaver to the current member in the same workbook with the most similar skills."""
    return profiles.leaver_replacements(
        read_table(spark, data_dir, "roster"), before, after
    )
