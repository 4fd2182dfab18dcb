"""Select and compare snapshots of a table in which each daily partition is a full copy."""

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from snaplake.functions.days import (
    DATE_PARTITION_COLUMNS,
    partition_date,
    is_on_date,
    is_in_dates,
)
from snaplake.operators.skew import count_duplicates, splittable_join
from snaplake.workspace import collect_bounded, materialize

MAX_DAYS = 100_000


def list_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the dates of all non-empty snapshots in ascending order."""
    dates_df = df.select(*DATE_PARTITION_COLUMNS).distinct().select(partition_date())
    return sorted(
        row.date for row in collect_bounded(dates_df, MAX_DAYS, "snapshot days")
    )


def get_latest_snapshot(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the latest snapshot, or the latest one on or before `as_of`.

    The date is resolved first so that the scan is pruned to one partition. If the table has date
    partition directories, they are probed newest first, so older partitions are never read.
    """
    eligible = df if as_of is None else df.filter(partition_date() <= lit(as_of))
    for day in sorted(_list_partition_dates(df), reverse=True):
        if day <= (as_of or day) and not eligible.filter(is_on_date(day)).isEmpty():
            eligible = eligible.filter(partition_date() >= lit(day))
            break
    latest_date = eligible.agg(F.max(partition_date())).first()[0]
    return df.filter(lit(False) if latest_date is None else is_on_date(latest_date))


def _list_partition_dates(df: DataFrame) -> set[date]:
    pattern = re.compile(r"/year=(\d{4})/month=(\d\d)/day=(\d\d)/")
    matches = filter(None, map(pattern.search, df.inputFiles()))
    return {date(*map(int, match.groups())) for match in matches}


def get_month_end_snapshots(df: DataFrame) -> DataFrame:
    """Return the last snapshot of each month, pruning the scan to those partitions.

    If the table has date partition directories, a month's earlier partitions are read only when
    its last partition is empty.
    """
    eligible = df
    if partition_dates := _list_partition_dates(df):
        month_ends = list_snapshot_dates(
            df.filter(is_in_dates(_last_day_per_month(partition_dates)))
        )
        resolved_months = {day.replace(day=1) for day in month_ends}
        pruned_dates = [
            day
            for day in partition_dates.difference(month_ends)
            if day.replace(day=1) in resolved_months
        ]
        eligible = df.filter(~is_in_dates(pruned_dates))
    return df.filter(is_in_dates(_last_day_per_month(list_snapshot_dates(eligible))))


def _last_day_per_month(days: Iterable[date]) -> list[date]:
    return list({(day.year, day.month): day for day in sorted(days)}.values())


def anti_join_snapshots(
    df: DataFrame, keys: Sequence[str], day: date, other_day: date
) -> DataFrame:
    """Return the distinct rows of `day` whose key is absent on `other_day`, with their `copies`."""
    other_keys = df.filter(is_on_date(other_day)).select(*keys).distinct()
    return splittable_join(
        count_duplicates(df.filter(is_on_date(day))), other_keys, keys, "left_anti"
    )


def diff_snapshots(
    df: DataFrame, keys: Sequence[str], before: date, after: date
) -> DataFrame:
    """Compute `anti_join_snapshots` in both directions at once; `added` marks rows from `after`.

    Snapshots are compared by key only, and full rows are joined back for the few keys that differ.
    """
    both_snapshots = df.filter(is_on_date(before) | is_on_date(after))
    key_presence = both_snapshots.groupBy(*keys).agg(
        bool_or(is_on_date(before)).alias("_earlier"),
        bool_or(is_on_date(after)).alias("added"),
    )
    unmatched_keys = key_presence.filter(col("_earlier") != col("added")).drop(
        "_earlier"
    )
    return splittable_join(count_duplicates(both_snapshots), unmatched_keys, keys)


def check_days_present(df: DataFrame, **days: date) -> DataFrame:
    """Return a single row with one boolean column per named day, true if that day has data."""
    probes = [
        df.filter(is_on_date(day)).select(lit(name).alias("found")).limit(1)
        for name, day in days.items()
    ]
    present_days = probes[0]
    for probe in probes[1:]:
        present_days = present_days.union(probe)
    return present_days.agg(
        *((count_if(col("found") == name) > 0).alias(name) for name in days)
    )


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the first row per key when ordered by `columns` ascending, nulls last."""
    sort_key = struct(
        *(field for name in columns for field in (col(name).isNull(), col(name)))
    )
    min_rows = df.groupBy(*keys).agg(F.min(sort_key).alias("_least"))
    return min_rows.select(
        *keys, *(col("_least")[name].alias(name) for name in columns)
    )


def find_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows whose key occurs more than once, with their `copies`."""
    duplicate_keys = df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    return splittable_join(
        count_duplicates(df), materialize(duplicate_keys, "keys"), keys, "left_semi"
    )


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `current`, overwriting existing values even with nulls.

    Both inputs must have one row per key. Adds an `action` of 'inserted', 'updated' or 'unchanged'.
    """
    values = struct(*(name for name in current.columns if name not in keys))
    joined = current.select(*keys, values.alias("old")).join(
        changes.select(*keys, values.alias("new")), list(keys), "full"
    )
    old = col("old")
    resolved = coalesce("new", "old")
    action = (
        when(old.isNull(), "inserted")
        .when(old != resolved, "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(*keys, resolved.alias("kept"), action.alias("action"))
    return merged.select(*keys, "kept.*", "action")
