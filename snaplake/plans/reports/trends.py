"""Daily metrics. Window functions run after aggregation, so they process one row per day.

Passing the `daily_tally` aggregate instead of the roster gives the same results.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lag, when

from snaplake.functions.days import DATE_PARTITION_COLUMNS
from snaplake.functions.ratios import (
    DEFAULT_VOLUME_THRESHOLDS,
    VolumeThresholds,
    percent,
)
from snaplake.functions.text import display_label
from snaplake.plans.reports.tallies import MEMBER_COUNT_COLUMN, with_member_counts

# Status labels for the volume report. Dashboards filter on these values.
FIRST_RUN = "FIRST RUN"
DROPPED = "⚠ ANOMALY: Row count dropped >{}%"
INCREASED = "⚠ ANOMALY: Row count increased >{}%"
NORMAL = "✓ NORMAL"


def headcount_trend(roster: DataFrame) -> DataFrame:
    """Count member rows, distinct raw domains and rows with a skill list per day."""
    grouped_by_day = with_member_counts(roster).groupBy(*DATE_PARTITION_COLUMNS)
    count_with_skills = when(
        col("skill_set") != "", col(MEMBER_COUNT_COLUMN)
    ).otherwise(0)
    return grouped_by_day.agg(
        F.sum(MEMBER_COUNT_COLUMN).alias("total_members"),
        count_distinct("domain").alias("domains_covered"),
        F.sum(count_with_skills).alias("members_with_skills"),
    ).orderBy(*DATE_PARTITION_COLUMNS)


def _compute_daily_headcounts(roster: DataFrame) -> DataFrame:
    counts = (
        with_member_counts(roster)
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(F.sum(MEMBER_COUNT_COLUMN).alias("row_count"))
    )
    return counts.withColumn(
        "prev_count", lag("row_count").over(Window.orderBy(*DATE_PARTITION_COLUMNS))
    )


def headcount_change(roster: DataFrame) -> DataFrame:
    """Compare each day's headcount with the previous snapshot."""
    row_count = col("row_count")
    prev_count = col("prev_count")
    changes = _compute_daily_headcounts(roster).select(
        *DATE_PARTITION_COLUMNS,
        row_count.alias("current_count"),
        prev_count.alias("previous_count"),
        (row_count - prev_count).alias("change"),
    )
    return changes.orderBy(*DATE_PARTITION_COLUMNS)


def volume_anomalies(
    roster: DataFrame, thresholds: VolumeThresholds = DEFAULT_VOLUME_THRESHOLDS
) -> DataFrame:
    """Return daily headcounts, flagging changes from the previous snapshot beyond `thresholds`."""
    row_count = col("row_count")
    prev_count = col("prev_count")
    status = (
        when(prev_count.isNull(), FIRST_RUN)
        .when(
            thresholds.dropped(row_count, prev_count),
            DROPPED.format(_format_percent(1 - thresholds.low)),
        )
        .when(
            thresholds.increased(row_count, prev_count),
            INCREASED.format(_format_percent(thresholds.high - 1)),
        )
        .otherwise(NORMAL)
    )
    anomaly_columns = {
        "pct_change": percent(row_count - prev_count, prev_count),
        "status": status,
    }
    return (
        _compute_daily_headcounts(roster)
        .withColumns(anomaly_columns)
        .orderBy(*DATE_PARTITION_COLUMNS)
    )


def _format_percent(ratio: Decimal) -> str:
    return f"{(ratio * 100).normalize():f}"


def domain_distribution(roster: DataFrame, merge_labels: bool = False) -> DataFrame:
    """Count member rows per day and domain, sorted by day and descending count.

    Domains are grouped by raw value and labelled afterwards, so whitespace-padded and blank
    variants appear as separate rows. Set `merge_labels` to group by the display label instead.
    """
    domain = display_label("domain") if merge_labels else col("domain")
    counts = with_member_counts(roster).groupBy(
        *DATE_PARTITION_COLUMNS, domain.alias("domain")
    )
    counts = counts.agg(F.sum(MEMBER_COUNT_COLUMN).alias("member_count"))
    return counts.withColumn("domain", display_label("domain")).orderBy(
        *DATE_PARTITION_COLUMNS, desc("member_count")
    )


def services_trend(services: DataFrame) -> DataFrame:
    """Count services and distinct categories per day, excluding rows with a null category."""
    grouped_by_day = services.filter(col("category").isNotNull()).groupBy(
        *DATE_PARTITION_COLUMNS
    )
    return grouped_by_day.agg(
        count("*").alias("service_count"),
        count_distinct("category").alias("categories"),
    ).orderBy(*DATE_PARTITION_COLUMNS)
