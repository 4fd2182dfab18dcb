"""Identity resolution for serial numbers that do not map one-to-one to people."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from snaplake.functions.days import DATE_PARTITION_COLUMNS, date_to_partition_columns
from snaplake.functions.text import blank_to_null
from snaplake.operators.changes import (
    join_calendar,
    build_snapshot_calendar,
    with_previous_values,
)
from snaplake.operators.components import connected_components
from snaplake.operators.skew import splittable_join
from snaplake.operators.snapshots import find_duplicate_key_rows
from snaplake.plans.members import (
    ATTRIBUTES,
    get_members_with_date,
    filter_member_rows,
    find_offboarded_members,
    get_members_on_day,
)

_PERSON_KEY = ["person_name", "doj"]


def _extract_persons(members: DataFrame) -> DataFrame:
    """Add the person key (lowercased name and joining date) and drop rows where it is incomplete."""
    normalized = members.withColumns(
        {"person_name": lower(blank_to_null("names")), "doj": blank_to_null("doj")}
    )
    return normalized.dropna(subset=_PERSON_KEY)


def key_conflicts(roster: DataFrame) -> DataFrame:
    """Find duplicate serial numbers per snapshot: 'COPY' if attributes match, else 'CONFLICT'."""
    keys = [*DATE_PARTITION_COLUMNS, "s_no"]
    members = filter_member_rows(roster).select(*keys, *ATTRIBUTES, "source")
    duplicates_by_key = find_duplicate_key_rows(members, keys).groupBy(*keys)
    counts = duplicates_by_key.agg(
        F.sum("copies").alias("row_count"),
        count_distinct(struct(*ATTRIBUTES)).alias("variants"),
        count_distinct("source").alias("sources"),
    )
    return counts.withColumn(
        "kind", when(col("variants") == 1, "COPY").otherwise("CONFLICT")
    )


def renumbered_members(roster: DataFrame) -> DataFrame:
    """Find people with exactly one serial number in a snapshot and a different one in the next.

    People with several serial numbers in either snapshot are excluded.
    """
    members = get_members_with_date(roster)
    single_serial_number = when(F.min("s_no") == F.max("s_no"), F.min("s_no"))
    serial_numbers = (
        _extract_persons(members)
        .groupBy(*_PERSON_KEY, "date")
        .agg(single_serial_number.alias("new_s_no"))
    )
    transitions = with_previous_values(
        serial_numbers, _PERSON_KEY, old_s_no="new_s_no", last_seen="date"
    )
    changes = transitions.filter(col("old_s_no") != col("new_s_no"))
    return (
        join_calendar(changes, build_snapshot_calendar(members))
        .filter(col("last_seen") == col("previous_date"))
        .select(*date_to_partition_columns(), *_PERSON_KEY, "old_s_no", "new_s_no")
    )


def offboarding_reasons(roster: DataFrame, before: date, after: date) -> DataFrame:
    """Classify why each serial number present on `before` is missing on `after`.

    `reason` is the first match of: 'RENUMBERED' (the person has another number), 'WORKBOOK MISSING'
    (the whole source workbook is absent), 'RETURNED' (the number reappears later) or 'LEFT'.
    """
    offboarded = find_offboarded_members(
        roster, before, after, "names", "doj", "source"
    )
    after_members = get_members_on_day(roster, after)
    subsequent_members = get_members_with_date(roster).filter(col("date") > after)

    def filter_by_keys(
        left: DataFrame, right: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        return splittable_join(left, right.select(*keys).distinct(), keys, how)

    candidates_by_reason = {
        "RENUMBERED": filter_by_keys(
            _extract_persons(offboarded),
            _extract_persons(after_members),
            _PERSON_KEY,
            "left_semi",
        ),
        "WORKBOOK MISSING": filter_by_keys(
            offboarded.dropna(subset="source"), after_members, ["source"], "left_anti"
        ),
        "RETURNED": filter_by_keys(
            offboarded, subsequent_members, ["s_no"], "left_semi"
        ),
        "LEFT": offboarded,
    }
    ranked_dfs = (
        df.select("s_no", lit(rank).alias("rank"), lit(reason).alias("reason"))
        for rank, (reason, df) in enumerate(candidates_by_reason.items())
    )
    reasons_by_member = reduce(DataFrame.union, ranked_dfs).groupBy("s_no")
    return reasons_by_member.agg(min_by("reason", "rank").alias("reason"))


def member_identity_groups(roster: DataFrame) -> DataFrame:
    """Group serial numbers into connected components, linking those that share a person key.

    Each number is linked only to its person's minimum number, so a person with n numbers produces
    n edges rather than one per pair.
    """
    members = filter_member_rows(roster)
    serial_numbers = _extract_persons(members).select(*_PERSON_KEY, "s_no").distinct()
    person_stats = serial_numbers.groupBy(*_PERSON_KEY).agg(
        F.min("s_no").alias("least"), count("*").alias("n")
    )
    edges = splittable_join(
        serial_numbers, person_stats.filter(col("n") > 1), _PERSON_KEY
    )
    components = connected_components(edges, "s_no", "least").toDF("s_no", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    groups = splittable_join(components, group_sizes, ["group_id"])
    return (
        members.select("s_no")
        .distinct()
        .join(groups, "s_no", "left")
        .select(
            "s_no",
            coalesce("group_id", "s_no").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
