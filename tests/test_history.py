"""Tests for member history over long date ranges with duplicate and conflicting snapshot rows. All members are synthetic."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_add, expr, lit

from snaplake.functions.days import date_to_partition_columns
from snaplake.operators.changes import SPAN_LENGTH
from snaplake.plans.history import change_logs, queries
from snaplake.plans.index import get_equivalent_sql
from snaplake.plans.members import ATTRIBUTES
from tests.builders import make_arrow_table, make_df, date_partition
from tests.compare import assert_rows, collect_rows, run_duckdb_sql

START = date(2026, 1, 1)


def get_shuffle_row_counts(df):
    """Return the number of rows written by each shuffle of an executed DataFrame, last shuffle first."""

    def walk(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for idx in range(node.children().size()):
            yield from walk(node.children().apply(idx))

    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def snapshots(spark, num_rows, num_days, s_no_expr, attribute_expr):
    snapshot_date = date_add(lit(START), (col("id") % num_days).cast("int"))
    attribute_cols = (
        expr(attribute_expr).cast("string").alias(name) for name in ATTRIBUTES
    )
    df = spark.range(num_rows, numPartitions=2)
    return df.select(
        expr(s_no_expr).alias("s_no"),
        *attribute_cols,
        *date_to_partition_columns(snapshot_date)
    )


def test_unchanged_days_are_aggregated_before_shuffle(spark):
    history_df = change_logs.member_history(
        snapshots(spark, 6000, 60, "id div 60", "id div 60")
    )

    assert_rows(history_df, [(n, 1, *[str(n)] * 4, START, None) for n in range(100)])
    assert 0 < sum(get_shuffle_row_counts(history_df)) < 1000


def test_skewed_serial_number_rows_are_not_shuffled_to_one_task(spark):
    history_df = change_logs.member_history(snapshots(spark, 6000, 3, "7", "id div 3"))

    assert_rows(history_df, [(7, 1, *["0"] * 4, START, None)])
    assert get_shuffle_row_counts(history_df)[0] <= 3


@pytest.mark.parametrize("query", [queries.member_history, queries.daily_row_changes])
def test_long_history_handles_nulls_duplicates_conflicts_and_gaps(
    spark, tmp_path, query
):
    rng, rows = random.Random(1), []
    days = [START + timedelta(n) for n in range(3 * SPAN_LENGTH) if n % 7]
    for s_no in [None, *range(30), *range(10), *[0] * 10]:
        attributes = dict.fromkeys(ATTRIBUTES)
        is_present = rng.random() < 0.7
        for day in days:
            is_present ^= rng.random() < 0.08
            if rng.random() < 0.1:
                attributes[rng.choice(ATTRIBUTES)] = rng.choice(
                    [None, "", "a", "B", "É"]
                )
            if is_present:
                rows += [
                    {"s_no": s_no, **attributes, **date_partition(str(day))}
                ] * rng.choice([1, 1, 2])
    rows.append({"s_no": None, **date_partition(str(START + timedelta(7)))})
    pq.write_table(make_arrow_table("roster", rows), tmp_path / "roster.parquet")

    expected = run_duckdb_sql(get_equivalent_sql(query), str(tmp_path))
    assert_rows(query(spark, str(tmp_path)), collect_rows(expected))


@pytest.mark.parametrize("rows", [[], [date_partition("2026-06-22")], [{"s_no": 1}]])
def test_history_is_empty_when_no_row_has_both_key_and_date(rows):
    assert_rows(change_logs.member_history(make_df("roster", rows)), [])
