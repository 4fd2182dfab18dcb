"""Tests for the data skew helpers that spread hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from snaplake.operators.sheets import extract_sheet_headers
from snaplake.operators.skew import (
    sort_and_expand,
    replicated_join,
    skew_safe_sort,
    splittable_join,
)
from tests.builders import make_df
from tests.compare import assert_rows, get_physical_plan, collect_rows

# Lower the thresholds so a few megabytes trigger the same skew handling as terabytes.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(80_000, numPartitions=16).withColumn(
        "key", col("id") * (col("id") % 2)
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_splittable_join_handles_skew_between_aggregations_on_join_key(
    lopsided, configured
):
    def get_join_plan(join_fn):
        max_ids_df = lopsided.groupBy("key").agg(F.max("id").alias("last"))
        totals_df = (
            join_fn(lopsided, max_ids_df, ["key"]).groupBy("key").sum("last", "id")
        )
        assert totals_df.toArrow().num_rows == 40_001
        return get_physical_plan(totals_df)

    with configured(SKEW_JOIN_CONF):
        assert "skew=true" not in get_join_plan(
            lambda left_df, right_df, join_keys: left_df.join(right_df, join_keys)
        )
        assert "skew=true" in get_join_plan(splittable_join)


def test_skew_safe_sort_spreads_duplicate_rows_across_partitions(lopsided, configured):
    with configured(SKEW_JOIN_CONF):
        sorted_df = skew_safe_sort(lopsided.select("key"), "key")
        keys = collect_rows(sorted_df)

        assert keys == sorted(keys)
        assert largest_partition_fraction(sorted_df) < 0.25


def test_sort_and_expand_spreads_high_count_row_across_partitions():
    counts_df = make_df(
        "text string, copies bigint", [("c", 1), ("b", 800_001), ("a", 2)]
    )
    expanded_df = sort_and_expand(counts_df, "text")

    assert expanded_df.toArrow()["text"].to_pylist() == ["a"] * 2 + ["b"] * 800_001 + [
        "c"
    ]
    assert largest_partition_fraction(expanded_df) < 0.25


def test_sort_and_expand_balances_high_count_row_among_many_low_count_rows():
    counts_df = make_df(
        "n int, copies bigint", [(n, 25_000_001 if n == 7 else 3) for n in range(5000)]
    )
    expanded_df = sort_and_expand(counts_df, "n")

    assert expanded_df.count() == 25_000_001 + 3 * 4999
    assert largest_partition_fraction(expanded_df) < 0.25


@pytest.mark.parametrize(
    ("max_bytes", "method"), [(1000, "BroadcastHashJoin"), (10, "SortMerge")]
)
def test_lookup_is_broadcast_only_within_size_limit(max_bytes, method):
    df = make_df("key int, n int", [(n % 3, n) for n in range(50)])
    lookup_df = make_df("key int, text string", [(0, "x"), (0, "y"), (1, "z")])
    joined_df = replicated_join(df, lookup_df, ["key"], max_bytes)

    assert_rows(joined_df, collect_rows(df.join(lookup_df, "key")))
    assert method in get_physical_plan(joined_df)


def test_header_extraction_limits_rows_before_shuffle():
    sheet_rows_df = make_df(
        "sheet_rows",
        [("a.xlsx", "s", row_index, ["x", "y"]) for row_index in range(10)],
    )

    assert "row_number(), 3, Partial" in get_physical_plan(
        extract_sheet_headers(sheet_rows_df)
    )
