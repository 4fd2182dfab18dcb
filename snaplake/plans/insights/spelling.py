"""Normalize skill spellings to canonical names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from snaplake.functions.days import is_in_month
from snaplake.functions.skills import parse_skills
from snaplake.functions.text import blank_to_null
from snaplake.operators.skew import splittable_join
from snaplake.operators.typos import find_typos
from snaplake.plans.members import filter_member_rows
from snaplake.workspace import materialize


def get_member_spellings(members: DataFrame) -> DataFrame:
    """Return the distinct (`s_no`, `spelling`) pairs from the members' skill lists."""
    skill_lists = members.select("s_no", "skill_set").distinct()
    spelling = explode(parse_skills("skill_set")).alias("spelling")
    return skill_lists.select("s_no", spelling).distinct()


def build_skill_dictionary(
    member_spellings: DataFrame, services: DataFrame
) -> DataFrame:
    """Map each `spelling` to its canonical `skill`, with its `match` type and count of `members`.

    `match` is 'usual' (the canonical spelling), 'variant' (differs only in case) or 'typo'.
    Service names are assumed to be spelled correctly, and `is_service` flags the matching skills.
    """
    spellings = member_spellings.groupBy("spelling").agg(count("*").alias("members"))
    spellings = spellings.withColumn("word", lower("spelling"))
    # Add each service name as a spelling with zero members, in case every member misspelled it.
    service_name = blank_to_null("service_name")
    service_spellings = services.select(
        service_name, lit(0), lower(service_name)
    ).dropna()
    vocabulary = spellings.union(service_spellings).groupBy("word")
    vocabulary = vocabulary.agg(
        F.sum("members").alias("uses"),
        bool_or(col("members") == 0).alias("trusted"),
        F.min(struct(-col("members"), "spelling"))["spelling"].alias("skill"),
    )
    vocabulary = materialize(vocabulary, "words")

    corrected = splittable_join(spellings, find_typos(vocabulary), ["word"], "left")
    corrected = corrected.withColumn("word", coalesce("meant", "word"))
    match_type = (
        when(col("meant").isNotNull(), "typo")
        .when(col("spelling") == col("skill"), "usual")
        .otherwise("variant")
    )
    return splittable_join(corrected, vocabulary, ["word"]).select(
        "spelling",
        "skill",
        match_type.alias("match"),
        col("trusted").alias("is_service"),
        "members",
    )


def merge_spellings(roster: DataFrame, services: DataFrame) -> DataFrame:
    """Build the roster's skill dictionary, with `skill_members` counted across all spellings."""
    member_spellings = materialize(
        get_member_spellings(filter_member_rows(roster)), "spellings"
    )
    dictionary = materialize(
        build_skill_dictionary(member_spellings, services), "dictionary"
    )
    by_skill = splittable_join(member_spellings, dictionary, ["spelling"]).groupBy(
        "skill"
    )
    totals = by_skill.agg(count_distinct("s_no").alias("skill_members"))
    with_totals = splittable_join(dictionary, totals, ["skill"])
    return with_totals.select(*dictionary.columns, "skill_members")


def with_merged_skills(roster: DataFrame, services: DataFrame) -> DataFrame:
    """Return member rows with `skill_set` in canonical spellings, for use in any roster report."""
    members = filter_member_rows(roster)
    skill_lists = members.select("skill_set").distinct()
    spellings = skill_lists.withColumn("spelling", explode(parse_skills("skill_set")))
    dictionary = build_skill_dictionary(get_member_spellings(members), services)
    canonical_skills = array_join(sort_array(collect_set("skill")), ", ").alias(
        "corrected"
    )
    mapped_spellings = splittable_join(spellings, dictionary, ["spelling"])
    corrected = mapped_spellings.groupBy("skill_set").agg(canonical_skills)
    rows = splittable_join(members, corrected, ["skill_set"], "left")
    return rows.withColumn("skill_set", col("corrected")).select(*roster.columns)


def merged_skill_frequency(
    roster: DataFrame, services: DataFrame, month: str, top_n: int = 20
) -> DataFrame:
    """Return a month's top skills, with member counts for any spelling and the canonical one."""
    merged = merge_spellings(roster.filter(is_in_month(month)), services)
    canonical_count = when(col("match") == "usual", col("members")).otherwise(0)
    skills = merged.groupBy(
        "skill", col("skill_members").alias("members_any_spelling")
    ).agg(
        F.max(canonical_count).alias("members_usual_spelling"),
        count("*").alias("spellings"),
    )
    return skills.orderBy(desc("members_any_spelling"), "skill").limit(top_n)
