"""Change logs derived from full daily snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, sort_array, struct

from snaplake.functions.arrays import matching_names
from snaplake.functions.days import partition_date, date_to_partition_columns
from snaplake.operators.changes import (
    CALENDAR_COLUMNS,
    classify_change,
    filter_changed,
    compact_daily_states,
    join_calendar,
    build_snapshot_calendar,
    build_transitions,
    build_version_history,
    drop_unchanged_days,
)
from snaplake.operators.sheets import SHEET_KEYS
from snaplake.plans.members import ATTRIBUTES, get_members_with_date


def _get_member_states(roster: DataFrame) -> DataFrame:
    """Return one row per member and snapshot, dropping most rows unchanged from the previous one."""
    members = get_members_with_date(roster)
    return compact_daily_states(
        members, ["s_no"], ATTRIBUTES, build_snapshot_calendar(members)
    )


def daily_row_changes(roster: DataFrame) -> DataFrame:
    """Return the members added, removed or changed in each snapshot, with the changed columns."""
    changes = filter_changed(
        build_transitions(_get_member_states(roster), ["s_no"], struct(*ATTRIBUTES))
    )
    before, after = col("before"), col("after")
    in_both = before.isNotNull() & after.isNotNull()
    change_flags = {
        name: in_both & ~before[name].eqNullSafe(after[name]) for name in ATTRIBUTES
    }
    changed_columns = matching_names(change_flags).alias("changed_columns")
    return changes.select(
        *date_to_partition_columns(), "s_no", classify_change(), changed_columns
    )


def member_history(roster: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per member version, with an exclusive end date."""
    return build_version_history(_get_member_states(roster), ["s_no"], ATTRIBUTES)


def service_changes(services: DataFrame) -> DataFrame:
    """Return the services added, removed or recategorized in each snapshot."""
    named_services = services.filter(col("service_name").isNotNull())
    named_services = named_services.select("service_name", "category", partition_date())
    states = named_services.groupBy("service_name", "date").agg(
        sort_array(collect_set("category")).alias("categories")
    )
    states_with_calendar = join_calendar(
        states, build_snapshot_calendar(named_services)
    )
    return filter_changed(
        build_transitions(states_with_calendar, ["service_name"], col("categories"))
    ).select(
        *date_to_partition_columns(),
        "service_name",
        classify_change(),
        col("before").alias("old_categories"),
        col("after").alias("new_categories"),
    )


def schema_changes(audit_runs: DataFrame) -> DataFrame:
    """Return the columns added, dropped or retyped since each sheet's previous logged day.

    Uses the column lists from each day's last run, because a table's merged schema never
    reflects dropped columns.
    """
    runs = audit_runs.dropna(subset=[*SHEET_KEYS, "processed_at", "sheet_columns"])
    runs = runs.select(*SHEET_KEYS, partition_date(), "processed_at", "sheet_columns")
    schema_fields = drop_unchanged_days(
        runs, SHEET_KEYS, "sheet_columns", ["processed_at"]
    ).select(
        *SHEET_KEYS,
        *CALENDAR_COLUMNS,
        inline("sheet_columns").alias("column_name", "type"),
    )
    by_column = schema_fields.dropna(subset=["column_name", "type"]).groupBy(
        *SHEET_KEYS, *CALENDAR_COLUMNS, "column_name"
    )
    column_types = by_column.agg(F.min("type").alias("type"))
    return filter_changed(
        build_transitions(column_types, [*SHEET_KEYS, "column_name"], col("type"))
    ).select(
        *SHEET_KEYS,
        *date_to_partition_columns(),
        "column_name",
        classify_change(removed="DROPPED", changed="RETYPED"),
        col("before").alias("old_type"),
        col("after").alias("new_type"),
    )
