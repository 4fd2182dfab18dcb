"""Membership reports: roster listings, joiners, leavers and domain changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, when

from snaplake.functions.days import DATE_PARTITION_COLUMNS, is_in_month
from snaplake.operators.changes import Adjacency, find_drifted_pairs
from snaplake.operators.skew import sort_and_expand, skew_safe_sort
from snaplake.operators.snapshots import anti_join_snapshots, diff_snapshots
from snaplake.plans.members import (
    ATTRIBUTES,
    get_members_with_date,
    filter_member_rows,
    get_members_on_day,
)


def roster_month(roster: DataFrame, month: str) -> DataFrame:
    """Return the members from each snapshot in a month, sorted by serial number."""
    members = filter_member_rows(roster).filter(is_in_month(month))
    report = members.select(
        col("s_no").alias("serial_no"),
        col("names").alias("team_member"),
        "skill_set",
        "domain",
        col("doj").alias("date_of_joining"),
        *DATE_PARTITION_COLUMNS,
    )
    return skew_safe_sort(report, "serial_no")


def roster_on_day(roster: DataFrame, day: date) -> DataFrame:
    """Return the members in the given day's snapshot, sorted by serial number."""
    return skew_safe_sort(
        get_members_on_day(roster, day).select("s_no", *ATTRIBUTES), "s_no"
    )


def onboarded(roster: DataFrame, before: date, after: date) -> DataFrame:
    """Return rows in the `after` snapshot whose serial number is absent from `before`."""
    members = filter_member_rows(roster).select(
        "s_no", *ATTRIBUTES, *DATE_PARTITION_COLUMNS
    )
    joiners = sort_and_expand(
        anti_join_snapshots(members, ["s_no"], after, before), "s_no"
    )
    return joiners.withColumnsRenamed({"names": "new_member", "day": "onboarded_day"})


def offboarded(roster: DataFrame, before: date, after: date) -> DataFrame:
    """Return rows in the `before` snapshot whose serial number is absent from `after`."""
    members = filter_member_rows(roster).select(
        "s_no", "names", "skill_set", "domain", *DATE_PARTITION_COLUMNS
    )
    leavers = sort_and_expand(
        anti_join_snapshots(members, ["s_no"], before, after), "s_no"
    )
    return leavers.withColumnsRenamed(
        {"names": "offboarded_member", "day": "last_seen_day"}
    )


def membership_diff(
    roster: DataFrame, before: date, after: date, *extra_columns: str
) -> DataFrame:
    """Return both joiners and leavers between two days, including any `extra_columns`."""
    members = filter_member_rows(roster).select(
        "s_no", "names", "domain", *extra_columns, *DATE_PARTITION_COLUMNS
    )
    changes = diff_snapshots(members, ["s_no"], before, after).select(
        "s_no",
        col("names").alias("member_name"),
        "domain",
        *extra_columns,
        when(col("added"), "ONBOARDED").otherwise("OFFBOARDED").alias("status"),
        "copies",
    )
    return sort_and_expand(changes, "status", "s_no")


def attribute_drift(
    roster: DataFrame, adjacency: Adjacency = "same_month", null_safe: bool = False
) -> DataFrame:
    """Return members whose raw domain changed from the previous day, once per pair of rows.

    By default, changes across month boundaries and null domains are ignored; see
    `find_drifted_pairs` for the options.
    """
    members = get_members_with_date(roster).select("s_no", "date", "names", "domain")
    domain_changes = find_drifted_pairs(
        members, ["s_no"], "domain", adjacency, null_safe
    ).groupBy(
        "s_no",
        "names",
        col("old_value").alias("old_domain"),
        col("domain").alias("new_domain"),
        lit("DOMAIN CHANGED").alias("change_type"),
        date_format("date", "dd").alias("detected_on_day"),
    )
    return sort_and_expand(
        domain_changes.agg(F.sum("copies").alias("copies")), "detected_on_day", "s_no"
    )
