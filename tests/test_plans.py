"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from snaplake.operators.snapshots import get_latest_snapshot, get_month_end_snapshots
from snaplake.plans.index import discover_queries
from snaplake.plans.ingest.screening import validate_workbooks
from snaplake.plans.reports import queries as reports
from snaplake.sinks.daily import DailyTable
from snaplake.sources import zones
from snaplake.sources.tables import read_table
from tests.builders import DEMO_SALT, make_df, date_partition
from tests.compare import assert_rows, get_physical_plan, collect_rows

QUERIES = discover_queries()
JVM_ONLY_QUERIES = (
    "membership_diff attribute_drift keyword_match skill_frequency coverage_gaps coverage_trend "
    "service_staffing daily_row_changes source_delivery_gaps deduplicate pii_mask sheet_trim "
    "header_promotion csv_scan type_inference schema_grouping approx_skill_frequency"
).split()
FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "10000"}


@pytest.mark.parametrize("name", JVM_ONLY_QUERIES)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))

    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)


def test_membership_diff_prunes_partitions_and_columns(
    spark, awkward_dir, tmp_path, configured
):
    roster_df = read_table(spark, awkward_dir, "roster")
    DailyTable(spark, f"{tmp_path}/roster.parquet").replace_days(roster_df)
    # Add a corrupt file to an unrelated partition so the query fails unless it is pruned.
    (tmp_path / "roster.parquet/year=2026/month=06/day=23/junk.parquet").write_text(
        "made up"
    )

    with configured(FULL_PLAN_CONF):
        report_df = reports.membership_diff(spark, str(tmp_path))

        assert "skill_set" not in get_physical_plan(report_df)
        assert_rows(
            report_df, collect_rows(reports.membership_diff(spark, awkward_dir))
        )


def test_file_discovery_prunes_content_and_pushes_down_path_filter(
    spark, sample_dir, configured
):
    with configured(FULL_PLAN_CONF):
        plan = get_physical_plan(QUERIES["file_discovery"](spark, sample_dir))

    assert "content" not in plan
    assert "StringStartsWith(path,raw/)" in plan


def test_csv_scan_validates_each_file_once(spark, sample_dir):
    plan = get_physical_plan(QUERIES["csv_scan"](spark, sample_dir))

    assert plan.count("A record has more fields than the header") == 1


def test_masking_is_not_recomputed_in_filter(spark, sample_dir):
    plan = get_physical_plan(
        validate_workbooks(read_table(spark, sample_dir, "raw_files"), DEMO_SALT)
    )

    assert "sha2" in plan and not re.search("Filter .*sha2", plan)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_workbook_content_is_shuffled_once(
    spark, sample_dir, configured, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(zones, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(zones, "BYTES_PER_TASK", 10_000)
    files_df = read_table(spark, sample_dir, "raw_files")

    def count_content_shuffles(node):
        children = (node.children().apply(i) for i in range(node.children().size()))
        is_content_shuffle = (
            node.nodeName() == "Exchange" and "content#" in node.output().toString()
        )
        return is_content_shuffle + sum(map(count_content_shuffles, children))

    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(static_plan_conf):
        latest_df = zones.get_latest_versions(files_df)
        plan = latest_df._jdf.queryExecution().executedPlan()

    assert count_content_shuffles(plan) == 1
    version_sizes = collect_rows(
        zones.get_latest_version_ids(files_df).select("version_id", "size_bytes")
    )
    assert (
        plan.outputPartitioning().numPartitions()
        >= sum(dict(version_sizes).values()) // 10_000
        > 2
    )
    assert_rows(latest_df.select("version_id", "size_bytes"), version_sizes)


def test_latest_snapshot_prunes_older_partitions(spark, awkward_dir, tmp_path):
    roster_df = read_table(spark, awkward_dir, "roster")
    DailyTable(spark, f"{tmp_path}/roster.parquet").replace_days(roster_df)
    # Add a corrupt file to an old partition so the query fails unless it is pruned.
    (old_partition := tmp_path / "roster.parquet/year=2001/month=01/day=01").mkdir(
        parents=True
    )
    (old_partition / "junk.parquet").write_text("made up")

    latest_df = get_latest_snapshot(read_table(spark, str(tmp_path), "roster"))

    assert_rows(latest_df, collect_rows(get_latest_snapshot(roster_df)))


def test_month_end_snapshots_scan_earlier_partitions_only_if_last_is_empty(
    spark, tmp_path
):
    key_by_day = {"2026-05-31": 1, "2026-06-28": 2, "2026-06-29": 3, "2026-06-30": None}
    roster_df = make_df(
        "roster",
        [{"s_no": key, **date_partition(day)} for day, key in key_by_day.items()],
    )
    DailyTable(spark, f"{tmp_path}/roster.parquet").replace_days(roster_df)
    # Add a corrupt file to an earlier partition so the query fails unless it is pruned.
    (earlier_partition := tmp_path / "roster.parquet/year=2026/month=05/day=30").mkdir()
    (earlier_partition / "junk.parquet").write_text("made up")

    month_end_df = get_month_end_snapshots(
        read_table(spark, str(tmp_path), "roster").dropna(subset="s_no")
    )

    assert_rows(month_end_df.select("s_no"), [(1,), (3,)])
