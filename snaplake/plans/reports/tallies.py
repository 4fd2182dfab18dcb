"""Pre-aggregated member counts that let multiple reports share one roster scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from snaplake.functions.days import DATE_PARTITION_COLUMNS, is_in_month
from snaplake.plans.members import filter_member_rows

# Column holding the number of member rows that each row represents.
MEMBER_COUNT_COLUMN = "_member_rows"


def with_member_counts(roster: DataFrame) -> DataFrame:
    """Return member rows with `MEMBER_COUNT_COLUMN`, leaving pre-aggregated input unchanged."""
    if MEMBER_COUNT_COLUMN in roster.columns:
        return roster
    return filter_member_rows(roster).withColumn(MEMBER_COUNT_COLUMN, lit(1))


def daily_tally(roster: DataFrame) -> DataFrame:
    """Count member rows by day, domain and whether `skill_set` is non-empty."""
    skill_set_flag = when(col("skill_set") != "", "listed").alias("skill_set")
    return _aggregate_member_counts(
        roster, *DATE_PARTITION_COLUMNS, "domain", skill_set_flag
    )


def profile_tally(roster: DataFrame, month: str) -> DataFrame:
    """Count a month's member rows by name, skill list and domain, which rarely change daily."""
    return _aggregate_member_counts(
        roster.filter(is_in_month(month)),
        "year",
        "month",
        "names",
        "skill_set",
        "domain",
    )


def _aggregate_member_counts(
    roster: DataFrame, *group_columns: Column | str
) -> DataFrame:
    return (
        with_member_counts(roster)
        .groupBy(*group_columns)
        .agg(F.sum(MEMBER_COUNT_COLUMN).alias(MEMBER_COUNT_COLUMN))
    )
