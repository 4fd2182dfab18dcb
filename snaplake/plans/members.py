"""Roster definitions and transformations shared by all reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, trim

from snaplake.functions.days import DATE_PARTITION_COLUMNS, partition_date, is_on_date
from snaplake.functions.skills import split_raw_skills
from snaplake.functions.text import display_label
from snaplake.operators.snapshots import anti_join_snapshots
from snaplake.workspace import materialize

# Member attribute columns. Members are keyed by the serial number `s_no`.
ATTRIBUTES = ("names", "skill_set", "domain", "doj")

# Shorter tokens in a skill list are treated as fragments and dropped.
MIN_SKILL_LENGTH = 3


def filter_member_rows(roster: DataFrame) -> DataFrame:
    """Keep rows with a serial number, which excludes footers and blank lines."""
    return roster.filter(col("s_no").isNotNull())


def get_members_on_day(roster: DataFrame, day: date) -> DataFrame:
    """Return the member rows for the given day."""
    return filter_member_rows(roster).filter(is_on_date(day))


def find_offboarded_members(
    roster: DataFrame, before: date, after: date, *columns: str
) -> DataFrame:
    """Return leavers' distinct `before` rows, materialized because they are few and reused."""
    members = filter_member_rows(roster).select(
        "s_no", *columns, *DATE_PARTITION_COLUMNS
    )
    leavers = anti_join_snapshots(members, ["s_no"], before, after)
    return materialize(leavers.select("s_no", *columns), "leavers")


def get_members_with_date(roster: DataFrame) -> DataFrame:
    """Return all member rows, replacing the date partition columns with a `date` column."""
    return (
        filter_member_rows(roster)
        .select("*", partition_date())
        .drop(*DATE_PARTITION_COLUMNS)
    )


def get_daily_domains(members: DataFrame) -> DataFrame:
    """Return the minimum `domain` label per member and date in `get_members_with_date` output."""
    return members.groupBy("s_no", "date").agg(
        F.min(display_label("domain")).alias("domain")
    )


def explode_skills(members: DataFrame) -> DataFrame:
    """Explode `skill_set` into one row per `skill`, preserving case and duplicates."""
    exploded_df = members.withColumn("skill", explode(split_raw_skills("skill_set")))
    return exploded_df.withColumn("skill", trim("skill")).filter(
        length("skill") >= MIN_SKILL_LENGTH
    )


def get_distinct_skills(members: DataFrame, *key_columns: str) -> DataFrame:
    """Return the distinct combinations of `key_columns` (e.g. `s_no`) and `skill`."""
    return explode_skills(members).select(*key_columns, "skill").distinct()
