"""Tests for the standard reports and their options, using hand-computed cases."""

import csv
import gzip
import io
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from snaplake.functions.ratios import VolumeThresholds, percent
from snaplake.operators.snapshots import get_latest_snapshot
from snaplake.plans.index import discover_queries, get_equivalent_sql
from snaplake.plans.reports import (
    capabilities,
    library,
    membership,
    monitoring,
    queries,
    trends,
)
from snaplake.sinks.exports import export_result
from snaplake.sources.tables import read_table
from tests.builders import make_df, date_partition
from tests.compare import assert_rows, read_files, collect_rows, run_duckdb_sql

MONDAY = date(2026, 6, 22)
WEDNESDAY = date(2026, 6, 24)


def make_roster_df(*rows):
    return make_df(
        "roster",
        [
            {"s_no": key, **date_partition(day), **extra_fields}
            for day, key, extra_fields in rows
        ],
    )


def read_exported_records(directory):
    parts = (
        content.decode()
        for _, content in sorted(read_files(directory, "*.csv").items())
    )
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in parts]


def test_membership_diff_swaps_statuses_when_dates_are_swapped():
    roster_df = make_roster_df(
        *(("2026-06-22", key, {}) for key in (1, 2, None)),
        *(("2026-06-24", key, {}) for key in (2, 10, 10, None)),
    )

    def get_changes(before, after):
        return collect_rows(
            membership.membership_diff(roster_df, before, after).select(
                "s_no", "status"
            )
        )

    assert get_changes(MONDAY, WEDNESDAY) == [
        (1, "OFFBOARDED"),
        (10, "ONBOARDED"),
        (10, "ONBOARDED"),
    ]
    assert get_changes(WEDNESDAY, MONDAY) == [
        (10, "OFFBOARDED"),
        (10, "OFFBOARDED"),
        (1, "ONBOARDED"),
    ]
    assert get_changes(MONDAY, MONDAY) == []


def test_row_count_exactly_at_threshold_is_not_an_anomaly():
    counts = [100, 80, 120, 95, 143]
    roster_df = make_roster_df(
        *((f"2026-06-0{i + 1}", 1, {}) for i, n in enumerate(counts) for _ in range(n))
    )

    assert collect_rows(
        trends.volume_anomalies(roster_df).select("pct_change", "status")
    ) == [
        (None, "FIRST RUN"),
        (-20.0, "✓ NORMAL"),
        (50.0, "✓ NORMAL"),
        (-20.83, "⚠ ANOMALY: Row count dropped >20%"),
        (50.53, "⚠ ANOMALY: Row count increased >50%"),
    ]
    strict_df = trends.volume_anomalies(
        roster_df, VolumeThresholds(Decimal("0.875"), Decimal(2))
    )
    assert collect_rows(strict_df.select("status"))[1] == (
        "⚠ ANOMALY: Row count dropped >12.5%",
    )


def test_percent_rounds_half_away_from_zero():
    cases = [
        (201, 20_000, 1.01),
        (-201, 20_000, -1.01),
        (1, 0, None),
        (2**62, 2**63 - 1, 50.0),
    ]
    counts_df = make_df("part bigint, whole bigint", [case[:2] for case in cases])

    assert_rows(counts_df.select("*", percent(col("part"), col("whole"))), cases)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["b"]),
        ({"adjacency": "calendar"}, ["b", "c"]),
        ({"adjacency": "snapshot"}, ["b", "c", "d"]),
        ({"null_safe": True}, ["b", None]),
    ],
)
def test_drift_options_handle_month_boundaries_gaps_and_nulls(options, expected):
    domain_by_day = {
        "06-29": "a",
        "06-30": "b",
        "07-01": "c",
        "07-05": "d",
        "07-06": None,
    }
    roster_df = make_roster_df(
        *(
            (f"2026-{day}", 1, {"domain": domain})
            for day, domain in domain_by_day.items()
        )
    )

    assert_rows(
        membership.attribute_drift(roster_df, **options).select("new_domain"),
        zip(expected),
    )


def test_domain_variants_are_counted_separately_unless_merged():
    roster_df = make_roster_df(
        *(("2026-06-22", 1, {"domain": domain}) for domain in ("a", " a", "", None))
    )

    def count_by_domain(**options):
        return trends.domain_distribution(roster_df, **options).select(
            "domain", "member_count"
        )

    assert_rows(count_by_domain(), [("a", 1), ("Not Specified", 1)] * 2)
    assert_rows(count_by_domain(merge_labels=True), [("a", 2), ("Not Specified", 2)])


def test_wildcards_in_service_names_can_be_disabled():
    roster_df = make_roster_df(("2026-06-22", 1, {"skill_set": "Spark"}))
    service_names = ("S_ark", "", "Flink")
    services_df = make_df(
        "services",
        [
            {"service_name": name, **date_partition("2026-06-01")}
            for name in service_names
        ],
    )

    def get_covered_services(**options):
        report_df = capabilities.coverage_gaps(
            roster_df, services_df, "2026-06", **options
        )
        return {
            name for _, name, status in collect_rows(report_df) if status == "COVERED"
        }

    assert get_covered_services() == {"S_ark", ""}
    assert get_covered_services(wildcards=False) == {""}


@pytest.mark.parametrize(
    ("days", "result"),
    [
        ([], monitoring.NO_PREVIOUS),
        (["2026-06-24"], monitoring.NO_PREVIOUS),
        (["2026-06-22"], monitoring.NO_CURRENT),
        (["2026-06-22", "2026-06-24"], monitoring.BOTH_PRESENT),
    ],
)
def test_snapshot_presence_counts_rows_with_null_keys(days, result):
    roster_df = make_roster_df(*((day, None, {}) for day in days))

    assert (
        monitoring.snapshot_presence(roster_df, MONDAY, WEDNESDAY).first().result
        == result
    )


def test_latest_snapshot_as_of_date():
    roster_df = make_roster_df(
        ("2025-12-31", 1, {}), ("2026-06-22", 2, {}), ("2026-07-01", 3, {})
    )

    assert [row.s_no for row in get_latest_snapshot(roster_df).collect()] == [3]
    assert [row.s_no for row in get_latest_snapshot(roster_df, MONDAY).collect()] == [2]
    assert get_latest_snapshot(roster_df, date(2020, 1, 1)).isEmpty()


def test_audit_view_can_be_queried_by_name(spark, awkward_dir):
    queries.audit_view(spark, awkward_dir, year=2025)

    partitions_df = spark.sql("SELECT DISTINCT partition FROM schema_change_detection")
    assert_rows(partitions_df, [("year=2025",)])


def test_exported_strings_round_trip_through_python_csv_reader(tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        "a\nb",
        "a\r\nb",
        "cr\r",
        " padded ",
        "back\\",
        "É",
        "#",
    ]
    export_result(
        make_df("n int, text string", enumerate(texts)), str(tmp_path), "texts"
    )

    parts = read_exported_records(tmp_path / "texts")
    assert all(part[0] == ["n", "text"] for part in parts)
    assert [text for part in parts for _, text in part[1:]] == texts


def test_library_export_writes_all_reports_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    summary_rows = queries.report_library_export(
        spark, awkward_dir, str(tmp_path)
    ).collect()

    assert len(summary_rows) == 18
    for report_name, row_count, column_names in summary_rows:
        expected = run_duckdb_sql(
            get_equivalent_sql(discover_queries()[report_name]), awkward_dir
        )
        assert (row_count, column_names) == (expected.num_rows, expected.column_names)
        assert (
            sum(len(part) - 1 for part in read_exported_records(tmp_path / report_name))
            == row_count
        )

    rerun_summary_df = queries.report_library_export(
        spark, awkward_dir, str(tmp_path), ["services_month"], month="1999-01"
    )
    header = ["category", "service_name", "year", "month", "day"]
    assert_rows(rerun_summary_df, [("services_month", 0, header)])
    assert read_exported_records(tmp_path / "services_month") == [[header]]


def test_large_reports_are_gzipped_without_losing_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(library, "SPREADSHEET_RECORDS", 4)
    texts = ["a,b", 'say "hi"', "a\r\nb", " padded ", "É"]
    df = make_df("n int, text string", enumerate(texts)).coalesce(1)
    reports = {"keyword_match": lambda: df, "roster_month": lambda: df.filter("n < 4")}

    summary_df = library.export_reports(spark, reports, str(tmp_path))

    assert_rows(
        summary_df.drop("column_names"), [("keyword_match", 5), ("roster_month", 4)]
    )
    assert [len(part) for part in read_exported_records(tmp_path)] == [5]
    [compressed_bytes] = read_files(tmp_path / "keyword_match", "*.csv.gz").values()

    library.export_reports(spark, reports, str(tmp_path), uncompressed=True)

    [uncompressed_bytes] = read_files(tmp_path / "keyword_match", "part-*").values()
    assert gzip.decompress(compressed_bytes) == uncompressed_bytes
    assert [
        text for _, text in read_exported_records(tmp_path / "keyword_match")[0][1:]
    ] == texts


AGGREGATE_QUERIES = (
    "headcount_trend headcount_change volume_anomalies domain_distribution "
    "keyword_match skill_frequency coverage_gaps"
).split()


def test_reports_share_two_scans_and_large_exports_are_not_reread(
    spark, tmp_path, rows_read
):
    # The member record is synthetic.
    member = {"names": "Ann\nOak", "skill_set": "AWS", "domain": None}
    num_rows = 1000
    tables = {
        "roster": make_roster_df(
            *[("2026-06-22", 1, member)] * num_rows, ("2026-06-22", None, member)
        ),
        "services": make_df(
            "services", [{"service_name": "AWS Glue", **date_partition("2026-06-22")}]
        ),
        "audit_runs": make_df("audit_runs", []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    def run_export():
        summary_df = queries.report_library_export(
            spark, str(tmp_path), f"{tmp_path}/out", AGGREGATE_QUERIES
        )
        assert (
            summary_df.filter("report = 'keyword_match'").first().row_count == num_rows
        )

    assert 2 * num_rows <= rows_read(run_export) < 2.5 * num_rows
    assert (
        sum(
            len(part) - 1
            for part in read_exported_records(tmp_path / "out/keyword_match")
        )
        == num_rows
    )


def test_preaggregated_reports_match_sql_on_null_blank_and_duplicate_rows(
    spark, awkward_dir
):
    tables = (
        read_table(spark, awkward_dir, name)
        for name in ("roster", "services", "audit_runs")
    )
    dates = library.ReportDates(2026, "2026-06", MONDAY, MONDAY, WEDNESDAY)
    reports = library.build_report_library(*tables, dates)

    for name in AGGREGATE_QUERIES:
        expected = run_duckdb_sql(
            get_equivalent_sql(discover_queries()[name]), awkward_dir
        )
        assert_rows(reports[name](), collect_rows(expected))


def test_empty_roster_exports_empty_reports(spark, tmp_path):
    tables = (make_df(name, []) for name in ("roster", "services", "audit_runs"))
    dates = library.ReportDates(2026, "2026-06", MONDAY, MONDAY, WEDNESDAY)
    reports = library.build_report_library(*tables, dates)

    summary_df = library.export_reports(
        spark, reports, str(tmp_path), AGGREGATE_QUERIES
    )

    assert_rows(
        summary_df.drop("column_names"), [(name, 0) for name in AGGREGATE_QUERIES]
    )


def test_unknown_report_is_rejected_before_any_export(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown reports: nope"):
        queries.report_library_export(
            spark, awkward_dir, str(tmp_path), ["onboarded", "nope"]
        )

    assert not read_files(tmp_path)


@pytest.mark.parametrize("name", ["", "..", "a/../b"])
def test_export_rejects_empty_and_path_traversal_names(tmp_path, name):
    with pytest.raises(ValueError, match="plain name"):
        export_result(make_df("n int", []), str(tmp_path / "zone/results"), name)
