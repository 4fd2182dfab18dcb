"""Service coverage reports based on member skills.

A service is identified by its trimmed, lowercased name. A member covers it if any of their skill
lists contains that name as a literal, case-insensitive substring, even inside a longer word.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    when,
)

from snaplake.functions.days import (
    DATE_PARTITION_COLUMNS,
    partition_date,
    date_to_partition_columns,
    is_on_date,
)
from snaplake.functions.ratios import percent
from snaplake.functions.text import blank_to_null
from snaplake.operators.cover import greedy_set_cover
from snaplake.operators.matching import containment_join
from snaplake.operators.skew import splittable_join
from snaplake.plans.members import (
    get_members_with_date,
    filter_member_rows,
    get_members_on_day,
)


def _get_distinct_services(services: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct normalized service names for each combination of `group_columns`."""
    normalized_df = services.select(
        *group_columns, lower(blank_to_null("service_name")).alias("service")
    )
    return normalized_df.dropna(subset="service").distinct()


def _join_covered_services(members: DataFrame, services: DataFrame) -> DataFrame:
    """Deduplicate member rows and join each to every `service` that its `skill_set` covers."""
    normalized_df = members.distinct().withColumn("skill_set", lower("skill_set"))
    return containment_join(normalized_df, "skill_set", services, "service").drop(
        "skill_set"
    )


def service_staffing(roster: DataFrame, services: DataFrame, day: date) -> DataFrame:
    """Count members and workbooks per service and label it 'GAP', 'SINGLE' or 'COVERED'."""
    offered_services = _get_distinct_services(services.filter(is_on_date(day)))
    members = get_members_on_day(roster, day).select("s_no", "source", "skill_set")
    staffing = _join_covered_services(members, offered_services).groupBy("service")
    staffing = staffing.agg(
        count_distinct("s_no").alias("members"),
        count_distinct("source").alias("sources"),
        F.min("s_no").alias("least_s_no"),
    )
    member_count = col("members")
    status = (
        when(member_count == 0, "GAP")
        .when(member_count == 1, "SINGLE")
        .otherwise("COVERED")
    )
    sole_s_no = when(member_count == 1, col("least_s_no"))
    report = offered_services.join(staffing, "service", "left").fillna(
        0, ["members", "sources"]
    )
    return report.withColumns({"status": status, "sole_s_no": sole_s_no}).drop(
        "least_s_no"
    )


def coverage_trend(roster: DataFrame, services: DataFrame) -> DataFrame:
    """Compute the percentage of each day's services covered by that day's team.

    Each distinct skill list is matched only once, regardless of how many days and members share it.
    """
    skill_sets = (
        get_members_with_date(roster)
        .groupBy("skill_set")
        .agg(collect_set("date").alias("dates"))
    )
    matches = _join_covered_services(skill_sets, _get_distinct_services(services))
    covered_services = matches.select(
        "service", explode("dates").alias("date"), lit(True).alias("hit")
    )
    daily_services = _get_distinct_services(services, *DATE_PARTITION_COLUMNS).select(
        "service", partition_date()
    )
    grouped_by_day = daily_services.join(
        covered_services.distinct(), ["service", "date"], "left"
    ).groupBy("date")
    counts = grouped_by_day.agg(
        count("*").alias("services"), count("hit").alias("covered")
    )
    return counts.select(
        *date_to_partition_columns(),
        "services",
        "covered",
        (col("services") - col("covered")).alias("gaps"),
        percent(col("covered"), col("services")).alias("coverage_pct"),
    )


def offboarding_coverage_loss(
    roster: DataFrame, services: DataFrame, before: date, after: date
) -> DataFrame:
    """Return services offered on `after` that a leaver covered, with staffing on both days."""
    members = filter_member_rows(roster).withColumns(
        {"before": is_on_date(before), "after": is_on_date(after)}
    )
    presence_aggs = [bool_or(flag).alias(flag) for flag in ("before", "after")]
    skill_sets = (
        members.filter("before OR after")
        .groupBy("s_no", "skill_set")
        .agg(*presence_aggs)
    )
    matches = _join_covered_services(
        skill_sets, _get_distinct_services(services.filter(is_on_date(after)))
    )
    member_coverage = matches.groupBy("service", "s_no").agg(*presence_aggs)
    current_members = (
        get_members_on_day(roster, after)
        .select("s_no", lit(True).alias("stays"))
        .distinct()
    )
    staffing = splittable_join(
        member_coverage, current_members, ["s_no"], "left"
    ).groupBy("service")
    staffing = staffing.agg(
        count_if("before").alias("members_before"),
        count_if(col("stays").isNull()).alias("leavers"),
        count_if("after").alias("members_after"),
    )
    return staffing.filter(col("leavers") > 0).withColumn(
        "now_gap", col("members_after") == 0
    )


def covering_team(roster: DataFrame, services: DataFrame, day: date) -> DataFrame:
    """Select a small team for all coverable services, greedily maximizing new services per pick."""
    members = get_members_on_day(roster, day).select("s_no", "skill_set")
    member_coverage = _join_covered_services(
        members, _get_distinct_services(services.filter(is_on_date(day)))
    )
    team = greedy_set_cover(
        member_coverage.withColumnsRenamed({"s_no": "id", "service": "item"})
    )
    return team.withColumnsRenamed({"id": "s_no", "new_items": "new_services"})
