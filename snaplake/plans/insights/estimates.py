"""Approximate aggregations over the full history, using bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from snaplake.functions.days import DATE_PARTITION_COLUMNS
from snaplake.functions.text import display_label
from snaplake.plans.members import filter_member_rows, explode_skills

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
REGISTER_BITS = 14
# A frequent-items sketch of this size has a maximum error of 0.035% of total mentions.
MAX_TRACKED_SKILLS = 10_000
MERGE_GROUPS = 256


def build_member_sketches(roster: DataFrame) -> DataFrame:
    """Compute the exact `row_count` and an HLL `sketch` of members per day and `domain`."""
    grouped = filter_member_rows(roster).groupBy(
        *DATE_PARTITION_COLUMNS, display_label("domain").alias("domain")
    )
    return grouped.agg(
        count("*").alias("row_count"),
        hll_sketch_agg("s_no", REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_members(
    sketches: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Merge daily sketches into `row_count` and `approx_members` per group."""
    return sketches.groupBy(*group_columns).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_members"),
    )


def estimate_distinct_members_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per domain and `period`, which is a month or 'all'."""
    periods = explode(array(concat_ws("-", "year", "month"), lit("all")))
    return estimate_distinct_members(
        sketches.withColumn("period", periods), "domain", "period"
    )


def estimate_frequent_skills(roster: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find the skills with an estimated share of mentions of at least `min_share`, in one pass.

    Each task builds a sketch of its partition, and the sketches are merged in two stages so that
    no single task receives them all. The default threshold is guaranteed to include skills with
    a true share of 0.5% and to exclude those with 0.4%.
    """
    mentions = explode_skills(filter_member_rows(roster)).select("skill")
    capacity = lit(MAX_TRACKED_SKILLS)
    grouped = mentions.withColumn("group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "group"
    )
    partial_sketches = grouped.agg(
        call_function("approx_top_k_accumulate", col("skill"), capacity).alias(
            "sketch"
        ),
        count("*").alias("total_mentions"),
    )
    # Group by a constant so that empty input yields no rows instead of merging zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), capacity).alias("sketch"),
        F.sum("total_mentions").alias("total_mentions"),
    )
    k = lit(min(ceil(2 / min_share), MAX_TRACKED_SKILLS))
    top_k = inline(call_function("approx_top_k_estimate", col("sketch"), k))
    skills = merged.select(top_k.alias("skill", "approx_mentions"), "total_mentions")
    return skills.filter(col("approx_mentions") >= col("total_mentions") * min_share)


def estimate_quality_quantiles(
    audit_runs: DataFrame, percentiles: Sequence[int] = (5, 25, 50)
) -> DataFrame:
    """Estimate percentiles of the valid-row percentage across each day's runs."""
    runs = audit_runs.filter((col("total_rows") > 0) & col("valid_rows").isNotNull())
    valid_pct = col("valid_rows") * 100.0 / col("total_rows")
    quantiles = percentile_approx(
        valid_pct, [percentile / 100 for percentile in percentiles]
    )
    return runs.groupBy(*DATE_PARTITION_COLUMNS).agg(
        count("*").alias("runs"),
        *(
            quantiles[i].alias(f"p{percentile:02d}")
            for i, percentile in enumerate(percentiles)
        ),
    )
