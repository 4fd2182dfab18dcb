"""Member skill set reports: changes over time, co-occurrence and similarity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from snaplake.functions.days import date_to_partition_columns
from snaplake.operators.changes import (
    CALENDAR_COLUMNS,
    classify_change,
    filter_changed,
    build_transitions,
    drop_unchanged_days,
)
from snaplake.operators.itemsets import find_frequent_pairs
from snaplake.operators.similarity import find_most_similar
from snaplake.plans.members import (
    get_members_with_date,
    find_offboarded_members,
    get_members_on_day,
    get_distinct_skills,
)


def skill_changes(roster: DataFrame) -> DataFrame:
    """Return the skills each member gained or lost since the last snapshot they appeared in."""
    skill_sets = drop_unchanged_days(
        get_members_with_date(roster), ["s_no"], "skill_set"
    )
    member_skills = get_distinct_skills(skill_sets, "s_no", *CALENDAR_COLUMNS)
    changes = filter_changed(
        build_transitions(member_skills, ["s_no", "skill"], lit(True))
    )
    return changes.select(
        "s_no", *date_to_partition_columns(), "skill", classify_change("GAINED", "LOST")
    )


def skill_pairs(roster: DataFrame, day: date, min_members: int = 2) -> DataFrame:
    """Find co-occurring skill pairs. A `lift` above 1 means more often than expected by chance."""
    members = get_members_on_day(roster, day)
    pairs = find_frequent_pairs(
        get_distinct_skills(members, "s_no").toDF("basket", "item"), min_members
    )
    pairs = pairs.toDF("skill_a", "skill_b", "members", "members_a", "members_b")
    headcount = members.agg(count_distinct("s_no")).scalar()
    support_product = col("members_a").cast("double") * col("members_b")
    return pairs.withColumn(
        "lift", col("members").cast("double") * headcount / support_product
    )


def leaver_replacements(roster: DataFrame, before: date, after: date) -> DataFrame:
    """Match each leaver to the current member in the same workbook with the most similar skills."""
    leavers = find_offboarded_members(
        roster, before, after, "source", "skill_set"
    ).dropna(subset="source")
    leaver_skills, candidate_skills = (
        get_distinct_skills(members, "source", "s_no").toDF("scope", "id", "item")
        for members in (leavers, get_members_on_day(roster, after))
    )
    best_matches = find_most_similar(leaver_skills, candidate_skills).toDF(
        "source", "s_no", "replacement_s_no", "shared_skills", "similarity"
    )
    return (
        leavers.select("s_no", "source")
        .distinct()
        .join(best_matches, ["s_no", "source"], "left")
    )
