"""Transformations and validation rules for the roster feed.

A *delivery* is one sheet as read by one load run, and its day is the run's UTC date. If a sheet
has several deliveries on the same day, the latest supersedes the others.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lead,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from snaplake.functions.days import (
    DATE_PARTITION_COLUMNS,
    partition_date,
    date_to_partition_columns,
    format_partition_path,
    to_utc_date,
)
from snaplake.functions.text import parse_integer_key
from snaplake.operators.changes import join_calendar, build_snapshot_calendar
from snaplake.operators.quality import (
    AUDIT_COUNTER_COLUMNS,
    compute_audit_counters,
    clean_text_columns,
    deduplicate,
    mask_columns,
    validate,
)
from snaplake.operators.sheets import SHEET_KEYS
from snaplake.operators.skew import splittable_join
from snaplake.plans.members import ATTRIBUTES
from snaplake.workspace import materialize

DELIVERY_KEY = [*SHEET_KEYS, "processed_at"]
TEXT_COLUMNS = ["s_no", *ATTRIBUTES]
PII_COLUMNS = ["names"]


def with_day_columns(df: DataFrame) -> DataFrame:
    """Add `year`, `month` and `day` partition columns from the UTC date of `processed_at`."""
    return df.select("*", *date_to_partition_columns(to_utc_date("processed_at")))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Clean the text columns and validate each row, adding `failed_rules` and `is_valid`."""
    rules = {
        "s_no_integer": parse_integer_key("s_no").isNotNull(),
        "names_present": col("names").isNotNull(),
    }
    return validate(
        clean_text_columns(
            feed.select("row_id", *DELIVERY_KEY, *TEXT_COLUMNS), TEXT_COLUMNS
        ),
        rules,
    )


def validate_and_deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Validate the feed and deduplicate rows within each delivery, keeping the first occurrence.

    '12', '012' and '12.0' normalize to the same serial number. Rejected rows keep the original.
    """
    normalized_key = when(
        col("is_valid"), parse_integer_key("s_no").cast("string")
    ).otherwise(col("s_no"))
    return deduplicate(validate_feed(feed).withColumn("s_no", normalized_key), "row_id")


def select_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows, with `s_no` parsed as an integer."""
    valid = validated.filter("is_valid").drop("is_valid", "failed_rules")
    return valid.withColumn("s_no", parse_integer_key("s_no"))


def select_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with date partition columns and `reasons`."""
    rejected = with_day_columns(validated.filter(~col("is_valid")))
    return rejected.select(
        "row_id",
        *SHEET_KEYS,
        *DATE_PARTITION_COLUMNS,
        *TEXT_COLUMNS,
        col("failed_rules").alias("reasons")
    )


def mask_pii(df: DataFrame, salt: str) -> DataFrame:
    """Mask the PII columns. Call this after validation and before any write."""
    return mask_columns(df, PII_COLUMNS, salt)


def build_delivery_audit(validated: DataFrame) -> DataFrame:
    """Return the audit counters and partition path for each delivery."""
    counters = with_day_columns(compute_audit_counters(validated, DELIVERY_KEY))
    return counters.select(
        *DELIVERY_KEY,
        format_partition_path(),
        *AUDIT_COUNTER_COLUMNS,
        *DATE_PARTITION_COLUMNS
    )


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery per sheet and day, with `stored_rows` and `superseded_rows`."""
    deliveries = with_day_columns(feed.groupBy(*DELIVERY_KEY).count())
    stored_rows = max_by("count", "processed_at")
    return deliveries.groupBy(*SHEET_KEYS, *DATE_PARTITION_COLUMNS).agg(
        F.max("processed_at").alias("processed_at"),
        stored_rows.alias("stored_rows"),
        (F.sum("count") - stored_rows).alias("superseded_rows"),
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Count each day's late-arriving rows and deliveries, and report the last arrival time.

    A row is late if it was received on a later UTC date than it was processed.
    """
    is_late = to_utc_date("received_at") > to_utc_date("processed_at")
    deliveries = feed.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("total_rows"),
        count_if(is_late).alias("late_rows"),
        F.max("received_at").alias("complete_at"),
    )
    by_day = with_day_columns(deliveries).groupBy(*DATE_PARTITION_COLUMNS)
    return by_day.agg(
        count("*").alias("deliveries"),
        count_if(col("late_rows") > 0).alias("late_deliveries"),
        F.sum("total_rows").alias("total_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.max("complete_at").alias("complete_at"),
    )


def filter_by_deliveries(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the feed rows that belong to the given deliveries."""
    return splittable_join(
        feed, deliveries.select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi"
    )


def carry_forward(feed: DataFrame) -> DataFrame:
    """Build a full snapshot for each day in the feed, forward-filling each sheet's last delivery.

    Effective date ranges are computed at the delivery level, and the feed rows are joined last.
    """
    deliveries = get_latest_deliveries(feed).select(*DELIVERY_KEY, partition_date())
    calendar = build_snapshot_calendar(deliveries).select("date", "position")
    calendar_with_end = calendar.withColumn(
        "end", count("*").over(Window.partitionBy())
    )
    next_position = lead("position").over(
        Window.partitionBy(*SHEET_KEYS).orderBy("date")
    )
    intervals = join_calendar(deliveries, calendar_with_end).withColumn(
        "end", coalesce(next_position, "end")
    )
    effective_positions = posexplode(
        sequence(col("position").cast("long"), col("end") - 1)
    )
    # The calendar has only one row per day, so it is small enough to broadcast.
    effective_deliveries = intervals.select(
        *DELIVERY_KEY, effective_positions.alias("age", "position")
    ).join(broadcast(calendar), "position")
    effective_deliveries = effective_deliveries.select(
        *DELIVERY_KEY, *date_to_partition_columns(), (col("age") > 0).alias("carried")
    )
    rows = splittable_join(
        feed, materialize(effective_deliveries, "deliveries"), DELIVERY_KEY
    )
    return rows.select(
        *DATE_PARTITION_COLUMNS, "row_id", *SHEET_KEYS, *TEXT_COLUMNS, "carried"
    )


def get_latest_per_member(feed: DataFrame) -> DataFrame:
    """Return the latest valid row per `s_no`, ordered by `processed_at` and then `row_id`.

    Also supports streaming DataFrames.
    """
    latest = F.max(struct("processed_at", "row_id", *ATTRIBUTES, *SHEET_KEYS)).alias(
        "newest"
    )
    members = (
        select_valid_rows(validate_feed(feed))
        .groupBy("s_no")
        .agg(latest)
        .select("s_no", "newest.*")
    )
    return members.select(*TEXT_COLUMNS, *DELIVERY_KEY, "row_id")
