"""Member transitions, turnover and tenure by domain."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    median,
    when,
)

from snaplake.functions.days import date_to_partition_columns, parse_iso_date
from snaplake.functions.text import display_label
from snaplake.operators.changes import (
    join_calendar,
    build_snapshot_calendar,
    build_transitions,
    with_previous_values,
)
from snaplake.operators.snapshots import get_month_end_snapshots
from snaplake.plans.members import (
    get_daily_domains,
    get_members_with_date,
    filter_member_rows,
    get_members_on_day,
)


def domain_transitions(roster: DataFrame) -> DataFrame:
    """Count the moves between each pair of domains, including across gaps in a member's history."""
    daily_domains = with_previous_values(
        get_daily_domains(get_members_with_date(roster)), ["s_no"], old_domain="domain"
    )
    moves = daily_domains.filter(col("old_domain") != col("domain"))
    return moves.groupBy("old_domain", col("domain").alias("new_domain")).agg(
        count("*").alias("moves"),
        count_distinct("s_no").alias("members"),
        F.max("date").alias("last_moved_on"),
    )


def domain_turnover(roster: DataFrame) -> DataFrame:
    """Break down each domain's headcount change between consecutive month-end snapshots.

    closing = opening + onboarded - offboarded + moved_in - moved_out
    """
    members = get_members_with_date(get_month_end_snapshots(filter_member_rows(roster)))
    domains_with_calendar = join_calendar(
        get_daily_domains(members), build_snapshot_calendar(members)
    )
    transitions = build_transitions(domains_with_calendar, ["s_no"], col("domain"))

    before = col("before")
    after = col("after")
    domain = col("domain")
    affected_domain = explode(array_distinct(array_compact(array(before, after))))
    in_opening = before == domain
    in_closing = after == domain
    year, month, _ = date_to_partition_columns()
    return (
        transitions.select(year, month, affected_domain.alias("domain"), before, after)
        .groupBy("year", "month", "domain")
        .agg(
            count_if(in_opening).alias("opening"),
            count_if(in_closing & before.isNull()).alias("onboarded"),
            count_if(in_opening & after.isNull()).alias("offboarded"),
            count_if(in_closing & ~in_opening).alias("moved_in"),
            count_if(in_opening & ~in_closing).alias("moved_out"),
            count_if(in_closing).alias("closing"),
        )
    )


def tenure_profile(roster: DataFrame, day: date) -> DataFrame:
    """Compute the mean and median tenure in days per domain, ignoring ambiguous joining dates."""
    tenure_days = datediff(lit(day), parse_iso_date("doj"))
    by_member = get_members_on_day(roster, day).groupBy(
        display_label("domain").alias("domain"), "s_no"
    )
    tenures = by_member.agg(F.max(when(tenure_days >= 0, tenure_days)).alias("days"))
    # The exact median keeps one counter per distinct tenure, regardless of domain size.
    return tenures.groupBy("domain").agg(
        count("*").alias("members"),
        count("days").alias("dated_members"),
        avg("days").alias("mean_days"),
        median("days").alias("median_days"),
    )
