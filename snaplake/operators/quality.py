"""Validation, deduplication, PII masking, and audit counters for row reconciliation."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from snaplake.functions.arrays import matching_names
from snaplake.functions.masking import mask_value, require_salt
from snaplake.functions.ratios import percent
from snaplake.functions.text import blank_to_null

AUDIT_COUNTER_COLUMNS = (
    "total_rows",
    "valid_rows",
    "rejected_rows",
    "duplicates_removed",
)


def clean_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim spaces from the given columns and convert empty strings to null."""
    return df.withColumns({name: blank_to_null(name) for name in columns})


def validate(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add `failed_rules` (in rule order) and `is_valid`. A rule that evaluates to null fails."""
    failures = {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}
    is_valid = ~reduce(or_, failures.values(), lit(False))
    return df.withColumns(
        {"failed_rules": matching_names(failures), "is_valid": is_valid}
    )


def deduplicate(validated: DataFrame, position_col: str) -> DataFrame:
    """Keep the first of valid rows that differ only in `position_col`; add `duplicates_removed`.

    All rejected rows are kept because each one is reported. Duplicates are aggregated map-side, so
    a row repeated a million times is shuffled only once per task.
    """
    content_cols = [name for name in validated.columns if name != position_col]
    rejected_key = when(~col("is_valid"), col(position_col)).alias("_kept_apart")
    deduplicated = validated.groupBy(*content_cols, rejected_key).agg(
        F.min(position_col).alias(position_col),
        (count("*") - 1).alias("duplicates_removed"),
    )
    return deduplicated.select(*validated.columns, "duplicates_removed")


def compute_audit_counters(
    deduplicated: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `AUDIT_COUNTER_COLUMNS` for each group in the output of `deduplicate`.

    `valid_rows`, `rejected_rows` and `duplicates_removed` sum to `total_rows`.
    """
    return deduplicated.groupBy(*group_cols).agg(
        F.sum(col("duplicates_removed") + 1).alias("total_rows"),
        count_if("is_valid").alias("valid_rows"),
        count_if(~col("is_valid")).alias("rejected_rows"),
        F.sum("duplicates_removed").alias("duplicates_removed"),
    )


def quality_percent() -> Column:
    """Return `data_quality_pct`, the valid rows as a percentage of total rows."""
    return percent(col("valid_rows"), col("total_rows")).alias("data_quality_pct")


def mask_columns(df: DataFrame, columns: Sequence[str], salt: str) -> DataFrame:
    """Replace the values in PII columns with salted hashes."""
    require_salt(salt)
    return df.withColumns({name: mask_value(col(name), salt) for name in columns})
