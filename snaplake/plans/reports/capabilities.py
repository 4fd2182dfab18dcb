"""Reports on offered services and the team's matching skills.

Passing the month's `profile_tally` aggregate instead of the roster gives the same results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc, lit, lower

from snaplake.functions.days import is_in_month
from snaplake.operators.matching import containment_join, keyword_join, match_keywords
from snaplake.operators.skew import sort_and_expand, skew_safe_sort, splittable_join
from snaplake.plans.members import get_distinct_skills
from snaplake.plans.reports.tallies import MEMBER_COUNT_COLUMN, with_member_counts

# Keywords used to match skill lists to cloud services.
CLOUD_KEYWORDS = ("azure", "aws", "docker")


def services_month(services: DataFrame, month: str) -> DataFrame:
    """Return the services from each snapshot in a month, sorted by category and name."""
    sort_keys = (asc_nulls_last("category"), asc_nulls_last("service_name"))
    return skew_safe_sort(services.filter(is_in_month(month)), *sort_keys)


def keyword_match(
    roster: DataFrame,
    services: DataFrame,
    month: str,
    keywords: Sequence[str] = CLOUD_KEYWORDS,
) -> DataFrame:
    """Join a month's member rows to its service rows on shared keywords.

    Both tables repeat their rows daily, so each pair appears hundreds of times in the result.
    Rows are aggregated to counts before the join and only expanded again after the sort.
    """
    members = with_member_counts(roster).filter(is_in_month(month))
    members = members.groupBy("names", "domain", match_keywords("skill_set", keywords))
    monthly_services = services.filter(is_in_month(month))
    monthly_services = monthly_services.groupBy(
        "category", "service_name", match_keywords("service_name", keywords)
    )
    pairs = keyword_join(
        members.agg(F.sum(MEMBER_COUNT_COLUMN).alias("member_rows")),
        monthly_services.agg(count("*").alias("service_rows")),
    ).select(
        col("names").alias("team_member"),
        "domain",
        col("category").alias("service_category"),
        "service_name",
        (col("member_rows") * col("service_rows")).alias("copies"),
    )
    sort_keys = (asc_nulls_last("team_member"), asc_nulls_last("service_category"))
    return sort_and_expand(pairs, *sort_keys)


def skill_frequency(roster: DataFrame, month: str, top_n: int = 20) -> DataFrame:
    """Return a month's `top_n` skills, ranked by the number of distinct member names."""
    skill_sets = (
        with_member_counts(roster)
        .filter(is_in_month(month))
        .select("names", "skill_set")
        .distinct()
    )
    counts = get_distinct_skills(skill_sets, "names").groupBy("skill")
    counts = counts.agg(count("names").alias("team_members_with_skill"))
    return counts.orderBy(desc("team_members_with_skill"), "skill").limit(top_n)


def coverage_gaps(
    roster: DataFrame, services: DataFrame, month: str, wildcards: bool = True
) -> DataFrame:
    """Label a month's service rows 'COVERED' if any skill list contains the name, else 'GAP'.

    Rows with a null name are dropped. Matching is case-insensitive, and '_' and '%' in a name
    are wildcards unless `wildcards` is False.
    """
    named_services = services.filter(
        is_in_month(month) & col("service_name").isNotNull()
    )
    named_services = named_services.withColumn("needle", lower("service_name"))
    skill_sets = (
        with_member_counts(roster)
        .filter(is_in_month(month))
        .select("skill_set")
        .distinct()
    )
    skill_texts = skill_sets.select(lower("skill_set").alias("text"))
    matches = containment_join(
        skill_texts,
        "text",
        named_services.select("needle").distinct(),
        "needle",
        wildcards,
    )
    covered_services = matches.select(
        "needle", lit("COVERED").alias("status")
    ).distinct()
    report = splittable_join(
        named_services, covered_services, ["needle"], "left"
    ).select(
        "category",
        "service_name",
        coalesce("status", lit("GAP")).alias("coverage_status"),
    )
    return skew_safe_sort(report, "coverage_status", asc_nulls_last("category"))
