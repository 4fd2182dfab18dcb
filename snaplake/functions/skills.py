"""Parsing of free-text skill lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_replace,
    replace,
    split,
    trim,
)


def split_raw_skills(skill_set: Column | str) -> Column:
    """Remove double quotes and split a skill list on commas and ' | ', without trimming."""
    unquoted = replace(skill_set, lit('"'), lit(""))
    return split(replace(unquoted, lit(" | "), lit(",")), ",")


def parse_skills(skill_set: Column | str) -> Column:
    """Parse a skill list into normalized skill names for matching and model training.

    Unlike `split_raw_skills`, this also splits on bare pipes and semicolons, and normalizes all
    Unicode whitespace.
    """
    normalized = regexp_replace(replace(skill_set, lit('"'), lit("")), r"(?U)\s+", " ")
    return array_remove(split(trim(normalized), " ?[,|;] ?"), "")
