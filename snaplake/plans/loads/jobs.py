"""Jobs that load the roster feed.

Each job is idempotent: it overwrites whole daily partitions or tables with rows that depend only
on its input, so an interrupted run can safely be retried.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, struct

from snaplake.functions.days import DATE_PARTITION_COLUMNS
from snaplake.functions.text import parse_integer_key
from snaplake.operators.sheets import SHEET_KEYS
from snaplake.operators.snapshots import (
    list_snapshot_dates,
    get_latest_snapshot,
    get_min_row_per_key,
    upsert,
)
from snaplake.plans.loads.feed import (
    DELIVERY_KEY,
    TEXT_COLUMNS,
    select_valid_rows,
    carry_forward,
    build_delivery_audit,
    get_latest_deliveries,
    mask_pii,
    get_latest_per_member,
    select_rejected_rows,
    filter_by_deliveries,
    validate_and_deduplicate_feed,
    validate_feed,
    with_day_columns,
)
from snaplake.plans.members import ATTRIBUTES, filter_member_rows
from snaplake.sinks.daily import DailyTable, repartition_by_day
from snaplake.sinks.versioned import VersionedTable
from snaplake.workspace import materialize, run_concurrently

# Output paths, relative to the data lake root.
ROSTER_PATH = "curated/roster.parquet"
VALIDATION_REPORTS_PATH = "validation-reports"
AUDIT_PATH = "audit"


def _to_snapshot(df: DataFrame) -> DataFrame:
    return with_day_columns(df).select(
        *TEXT_COLUMNS, *SHEET_KEYS, *DATE_PARTITION_COLUMNS
    )


def load_daily(feed: DataFrame, lake_root: str, salt: str) -> DataFrame:
    """Load the latest delivery per sheet and day, and return the curated roster.

    Deduplicated valid rows are written to `ROSTER_PATH` and rejected rows to
    `VALIDATION_REPORTS_PATH`, both with PII masked. `AUDIT_PATH` is written last. Its
    `total_rows` and `superseded_rows` sum to the feed's row count.
    """
    spark = feed.sparkSession
    deliveries = materialize(get_latest_deliveries(feed), "deliveries")
    validated = materialize(
        mask_pii(
            validate_and_deduplicate_feed(filter_by_deliveries(feed, deliveries)), salt
        ),
        "screened",
    )
    days = list_snapshot_dates(deliveries)

    roster_table, reports_table = (
        DailyTable(spark, f"{lake_root}/{path}")
        for path in (ROSTER_PATH, VALIDATION_REPORTS_PATH)
    )
    curated_roster, _ = run_concurrently(
        spark,
        [
            partial(
                roster_table.updated_with,
                _to_snapshot(select_valid_rows(validated)),
                days,
            ),
            partial(reports_table.replace_days, select_rejected_rows(validated), days),
        ],
    )
    audit = build_delivery_audit(validated).join(
        deliveries.select(*DELIVERY_KEY, "superseded_rows"), DELIVERY_KEY
    )
    _write_audit(audit, lake_root)
    return curated_roster


def write_rejects(feed: DataFrame, lake_root: str, salt: str) -> DataFrame:
    """Write the rejected rows of all deliveries, overwriting the reports for the feed's days."""
    rejected = mask_pii(select_rejected_rows(validate_feed(feed)), salt)
    reports_table = DailyTable(
        feed.sparkSession, f"{lake_root}/{VALIDATION_REPORTS_PATH}"
    )
    return reports_table.updated_with(
        rejected,
        list_snapshot_dates(with_day_columns(feed)) if reports_table.exists() else (),
    )


def write_audit(feed: DataFrame, lake_root: str) -> DataFrame:
    """Write counters for all deliveries, including superseded ones, and return the audit table."""
    return _write_audit(
        build_delivery_audit(validate_and_deduplicate_feed(feed)), lake_root
    )


def _write_audit(audit: DataFrame, lake_root: str) -> DataFrame:
    column_types = {"s_no": "long", **dict.fromkeys(ATTRIBUTES, "string")}
    schema_fields = (
        struct(lit(name).alias("name"), lit(dtype).alias("type"))
        for name, dtype in column_types.items()
    )
    table = DailyTable(audit.sparkSession, f"{lake_root}/{AUDIT_PATH}", "json")
    return table.updated_with(audit.withColumn("sheet_columns", array(*schema_fields)))


def write_snapshots(feed: DataFrame, table: DailyTable) -> DataFrame:
    """Overwrite each day in the feed with its latest deliveries, and return the table.

    Rows are not validated, deduplicated or masked.
    """
    rows = filter_by_deliveries(
        feed, materialize(get_latest_deliveries(feed), "deliveries")
    )
    return table.updated_with(
        _to_snapshot(rows.withColumn("s_no", parse_integer_key("s_no")))
    )


def write_full_snapshots(feed: DataFrame, table: DailyTable) -> DataFrame:
    """Write full daily snapshots, forward-filling skipped sheets to avoid false offboardings."""
    return table.updated_with(repartition_by_day(carry_forward(feed)))


def upsert_members(feed: DataFrame, roster: DataFrame, table_path: str) -> DataFrame:
    """Upsert the feed into the current members table, and return each member with its `action`.

    The table is initialized from the roster's latest snapshot, and rows are never deleted.
    """
    updates = get_latest_per_member(feed).select(*TEXT_COLUMNS)
    table = VersionedTable(feed.sparkSession, table_path, updates.schema)
    if table.location():
        current = table.read()
    else:
        current = get_min_row_per_key(
            get_latest_snapshot(filter_member_rows(roster)), ["s_no"], ATTRIBUTES
        )
    merged = materialize(upsert(current, updates, ["s_no"]), "merged")
    table.replace(merged.drop("action"))
    return merged
