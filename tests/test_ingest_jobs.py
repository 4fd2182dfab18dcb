"""Tests for ingest job outputs and rerun behavior."""

import csv
import hashlib
import io
import json
from contextlib import contextmanager
from datetime import date
from functools import partial
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from snaplake import workspace
from snaplake.plans.catalog.store import Catalog
from snaplake.plans.history.change_logs import schema_changes
from snaplake.plans.ingest import backfill, bookmarks, queries, refresh
from snaplake.plans.ingest.backfill import backfill_snapshots
from snaplake.plans.ingest.export import export_workbooks
from snaplake.plans.ingest.refresh import Lake, refresh_lake
from snaplake.plans.ingest.screening import validate_workbooks
from snaplake.plans.reports.monitoring import quality_report
from snaplake.sinks.daily import DailyTable
from snaplake.sources.zones import read_zone
from tests import naive
from tests.builders import make_df, june_timestamp, make_file_row, make_workbook
from tests.compare import assert_rows, dump_folder_text, read_files, collect_rows

# The salt and the personal names are synthetic test data.
SALT = "test-only-salt"
TEAM_ROWS = [
    ["S.No", "Names"],
    [1, "Ann Oak"],
    [1, " Ann Oak "],
    [None, "Bo Elm"],
    [],
    [2, "N/A"],
]


def make_raw_zone(*uploads):
    return make_df("raw_files", uploads)


def make_workbook_upload(version_id, path, rows, day=1):
    return make_file_row(
        version_id, f"raw/{path}", make_workbook({"List": rows}), june_timestamp(day)
    )


def salted_hash(name):
    return hashlib.sha256((SALT + name).encode()).hexdigest()


@contextmanager
def stopped_at_call(number, module, function):
    """Patch a job step to raise InterruptedError on its n-th call, and assert that the block raises it."""
    side_effects = [mock.DEFAULT] * (number - 1) + [InterruptedError]
    mock_step = mock.Mock(wraps=getattr(module, function), side_effect=side_effects)
    with mock.patch.object(module, function, mock_step), pytest.raises(
        InterruptedError
    ):
        yield


def test_each_sheet_is_written_to_its_output_key(spark, awkward_dir, tmp_path):
    for _ in range(2):
        queries.workbooks_to_csv(spark, awkward_dir, str(tmp_path / "processed"))

    expected = {}
    for key, (_, _, rows) in naive.exported_sheets(awkward_dir).items():
        buffer = io.StringIO()
        csv.writer(buffer).writerows(rows)
        expected[key.replace("//", "/")] = buffer.getvalue().encode()
    assert read_files(tmp_path, "*.csv") == expected


def test_export_reports_unreadable_workbook_or_fails_fast(tmp_path):
    raw_df = make_raw_zone(
        make_workbook_upload(1, "T/a.xlsx", TEAM_ROWS),
        make_file_row(2, "raw/T/b.xlsx", b"made-up junk"),
    )

    with pytest.raises(
        (PySparkException, Py4JJavaError), match="Unreadable workbook raw/T/b.xlsx"
    ):
        export_workbooks(raw_df, str(tmp_path), fail_fast=True)
    assert not read_files(tmp_path, "*.csv")

    manifest_df = export_workbooks(raw_df, str(tmp_path))
    assert_rows(
        manifest_df.filter("error IS NOT NULL").select("path"), [("raw/T/b.xlsx",)]
    )
    assert list(read_files(tmp_path, "*.csv")) == ["T/a/List.csv"]


def test_checksums_match_written_files(spark, awkward_dir, tmp_path):
    write_results_df = queries.csv_sink(spark, awkward_dir, str(tmp_path))

    contents = read_files(tmp_path, "*.csv").values()
    assert_rows(
        write_results_df.select("size_bytes", "sha256"),
        [(len(content), hashlib.sha256(content).hexdigest()) for content in contents],
    )


def test_bookmarks_advance_only_after_outputs_are_written(spark, tmp_path):
    processed_dir = tmp_path / "processed"
    bookmarks_dir = str(tmp_path / "bookmarks")
    uploads = [
        make_workbook_upload(1, "A B.xlsx", TEAM_ROWS),
        make_workbook_upload(2, "A_B.xlsx", TEAM_ROWS),
        make_file_row(3, "raw/c.xlsx", b""),
    ]

    def run_ingest(*extra_uploads, **options):
        raw_df = make_raw_zone(*uploads, *extra_uploads)
        results_df = bookmarks.ingest_pending(
            raw_df, str(processed_dir), bookmarks_dir, **options
        )
        return sorted(collect_rows(results_df.select("version_id", "reason", "status")))

    # Create a file at the workbook's output directory path so the first run fails during the write.
    blocking_file = processed_dir / "A_B"
    processed_dir.mkdir()
    blocking_file.touch()
    with pytest.raises((PySparkException, Py4JJavaError)):
        run_ingest()
    assert bookmarks.read_bookmarks(spark, bookmarks_dir).isEmpty()
    blocking_file.unlink()

    assert run_ingest() == [
        (1, "new", "written"),
        (2, "new", "written"),
        (3, "new", "failed"),
    ]
    original_mtime = (processed_dir / "A_B/List.csv").stat().st_mtime_ns

    changed_upload = make_workbook_upload(4, "A B.xlsx", TEAM_ROWS[:2], day=2)
    assert run_ingest(changed_upload) == [
        (3, "retry", "failed"),
        (4, "changed", "written"),
    ]
    assert (
        processed_dir / "A B.xlsx/List.csv"
    ).read_bytes() == b"S.No,Names\r\n1,Ann Oak\r\n"
    assert (processed_dir / "A_B/List.csv").stat().st_mtime_ns == original_mtime

    assert [row[1] for row in run_ingest(changed_upload, full_reload=True)] == [
        "reload",
        "retry",
        "reload",
    ]


def test_interrupted_ingest_resumes_from_next_batch(spark, tmp_path, monkeypatch):
    uploads = [make_workbook_upload(n, f"{n}.xlsx", TEAM_ROWS) for n in range(8)]
    processed_dir = f"{tmp_path}/processed"
    bookmarks_dir = f"{tmp_path}/bookmarks"
    run_ingest = partial(
        bookmarks.ingest_pending, make_raw_zone(*uploads), processed_dir, bookmarks_dir
    )
    monkeypatch.setattr(bookmarks, "INSTALMENT_BYTES", 5 * uploads[0]["size_bytes"])
    with stopped_at_call(2, bookmarks, "write_sheets"):
        run_ingest()
    completed_paths = collect_rows(
        bookmarks.read_bookmarks(spark, bookmarks_dir).select("path")
    )

    remaining_paths = collect_rows(run_ingest().select("path"))

    assert (
        completed_paths
        and remaining_paths
        and sorted(completed_paths + remaining_paths)
        == [(upload["path"],) for upload in uploads]
    )
    assert len(read_files(tmp_path, "*.csv")) == 8


def test_manifest_is_written_with_status_totals(spark, awkward_dir, tmp_path):
    manifest_df = queries.ingest_manifest(spark, awkward_dir, str(tmp_path))

    totals_df = spark.read.parquet(str(tmp_path / "totals/version=1"))
    assert_rows(totals_df, collect_rows(manifest_df.groupBy("status").count()))


def test_malformed_sidecars_are_quarantined(spark, awkward_dir, tmp_path):
    sidecars_df = queries.audit_sidecar_load(spark, awkward_dir, str(tmp_path))

    for table, status in (("audit", "loaded"), ("malformed", "malformed")):
        stored_df = spark.read.parquet(str(tmp_path / table)).select("path")
        assert_rows(
            stored_df,
            collect_rows(
                sidecars_df.filter(sidecars_df.status == status).select("path")
            ),
        )


def test_backfill_writes_missing_days_and_preserves_existing_partitions(
    spark, tmp_path
):
    raw_df = make_raw_zone(
        make_workbook_upload(1, "a.xlsx", TEAM_ROWS),
        make_workbook_upload(2, "a.xlsx", TEAM_ROWS[:2], day=4),
    )
    table = DailyTable(spark, str(tmp_path))
    backfill_snapshots(raw_df, table, date(2026, 6, 2), date(2026, 6, 3))
    files_before = read_files(tmp_path, "*.parquet")

    counts_df = backfill_snapshots(
        raw_df, table, date(2026, 6, 3), date(2026, 6, 4), missing_only=True
    )

    assert_rows(
        counts_df.select("day", "version_id", "data_rows"), [("03", 1, 5), ("04", 2, 1)]
    )
    assert files_before.items() <= read_files(tmp_path, "*.parquet").items()
    assert_rows(
        table.read().filter("day = '04'").select("source", "sheet", "header", "cells"),
        [("a.xlsx", "List", ["S.No", "Names"], ["1", "Ann Oak"])],
    )


def test_interrupted_backfill_preserves_completed_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(backfill, "DAYS_PER_WRITE", 2)
    table = DailyTable(spark, str(tmp_path))
    days = [date(2026, 6, day) for day in (2, 3, 4)]
    run_backfill = partial(
        backfill_snapshots,
        make_raw_zone(make_workbook_upload(1, "a.xlsx", TEAM_ROWS)),
        table,
        days[0],
        days[-1],
    )

    with stopped_at_call(2, backfill, "sheets_in_force"):
        run_backfill()

    assert [table.exists(day) for day in days] == [True, True, False]
    assert run_backfill(missing_only=True).count() == 3


def test_membership_diff_writes_daily_snapshots_and_report(
    spark, awkward_dir, tmp_path
):
    report_df = queries.workbook_membership_diff(spark, awkward_dir, str(tmp_path))

    roster_df = DailyTable(spark, str(tmp_path / "curated/roster.parquet")).read()
    assert_rows(roster_df.select("day").distinct(), [("22",), ("24",)])
    export_path = str(tmp_path / "results/workbook_membership_diff")
    assert (
        spark.read.csv(export_path, header=True, multiLine=True).count()
        == report_df.count()
    )


def test_refresh_populates_all_zones_without_leaking_pii(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        workspace, "checkpoint_root", lambda _: str(tmp_path / "scratch")
    )
    raw_df = make_raw_zone(
        make_workbook_upload(1, "Teams/a.xlsx", TEAM_ROWS),
        make_workbook_upload(
            2, "Teams/one column.xlsx", [["Names"], ["Cy Ash"], ["Di Yew"]]
        ),
        make_workbook_upload(
            3,
            "Teams/titles.xlsx",
            [["Title"], ["Draft"], ["Id", "Full Name"], [1, "Ed Fir"]],
        ),
        make_workbook_upload(
            4, "loose.xlsx", [["Names", "names"], ["Fay Box", "Gus Bay"]]
        ),
        make_file_row(5, "raw/Teams/broken.xlsx", b""),
    )

    audit_df = refresh_lake(
        raw_df, Lake.under(str(tmp_path), "first_run"), june_timestamp(24, 12, 30), SALT
    )

    partition_dir = tmp_path / "processed/Teams/a.xlsx/List/year=2026/month=06/day=24"
    assert (partition_dir / "List.csv").read_bytes().decode() == (
        f"s_no,names\r\n1,{salted_hash('Ann Oak')}\r\n2,\r\n"
    )
    sidecar = json.loads((partition_dir / "schema.json").read_text())
    assert (sidecar["total_rows"], sidecar["rejected_rows"], sidecar["valid_rows"]) == (
        5,
        2,
        2,
    )
    assert [column["name"] for column in sidecar["sheet_columns"]] == ["s_no", "names"]
    assert_rows(
        spark.sql(
            "SELECT s_no, names, day FROM first_run.teams WHERE source = 'Teams/a.xlsx'"
        ),
        [("1", salted_hash("Ann Oak"), "24"), ("2", None, "24")],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "logs/validation-reports")).select(
            "cells", "reasons"
        ),
        [
            ([None, salted_hash("Bo Elm")], ["key_present"]),
            ([None, None], ["row_not_blank", "key_present"]),
        ],
    )
    assert_rows(spark.table("first_run.log_unreadable").select("version_id"), [(5,)])
    assert_rows(
        spark.table("first_run.processed_partitions").select("table_name", "day"),
        [("Teams", "24"), ("Unfiled", "24")],
    )
    assert_rows(spark.table("first_run.log_audit"), collect_rows(audit_df))
    assert quality_report(audit_df).first().total_rows == 9
    stored_text = dump_folder_text(tmp_path).lower().replace("_", " ")
    for secret in (
        SALT,
        "ann oak",
        "bo elm",
        "cy ash",
        "di yew",
        "ed fir",
        "fay box",
        "gus bay",
    ):
        assert secret not in stored_text


def test_refresh_adds_partitions_evolves_schema_and_recovers_from_interruption(
    spark, tmp_path
):
    lake = Lake.under(str(tmp_path), "later_runs")
    raw_df = make_raw_zone(
        make_workbook_upload(1, "Teams/a.xlsx", [["S.No", "Desk"], [1, "north"]]),
        make_workbook_upload(2, "Teams/a.xlsx", [["Floor", "S.No"], [3, 1]], day=24),
        make_workbook_upload(3, "2 Assets/b.xlsx", [["Tag", "Qty"], ["x", 1]]),
        make_file_row(4, "raw/2 Assets/b.xlsx", b"", june_timestamp(24, 9)),
    )
    refresh_lake(raw_df, lake, june_timestamp(23), SALT)

    with stopped_at_call(1, refresh, "record_csv_tables"):
        refresh_lake(raw_df, lake, june_timestamp(24, 6, 30), SALT)
    assert not DailyTable(spark, f"{lake.logs}/audit").exists(date(2026, 6, 24))
    assert (
        Catalog(spark, f"{lake.logs}/catalog/curated")
        .partitions()
        .filter("day = '24'")
        .isEmpty()
    )

    refresh_lake(raw_df, lake, june_timestamp(24, 12, 30), SALT)

    assert_rows(
        spark.table("later_runs.teams").select("day", "s_no", "desk", "floor"),
        [("23", "1", "north", None), ("24", "1", None, "3")],
    )
    assert_rows(
        spark.table("later_runs.t_2_assets_3220417373657473").select("day"), [("23",)]
    )


def test_refresh_requires_salt(tmp_path):
    with pytest.raises(ValueError, match="salt"):
        refresh_lake(
            make_raw_zone(make_workbook_upload(1, "a.xlsx", TEAM_ROWS)),
            Lake.under(str(tmp_path)),
            june_timestamp(24),
            "",
        )

    assert not read_files(tmp_path)


def test_header_is_detected_at_any_offset_and_never_in_data_rows():
    title_rows = [["Title"], ["Draft"], []] * 4
    two_column_sheets = [
        [*title_rows[:n], ["S.No", "Names"], [1, "Zed Three"]] for n in range(11)
    ]
    one_column_sheets = [
        [*title_rows[:n], ["Names"], ["Zed Two"], ["Zed Three"]] for n in range(11)
    ]
    glossary_sheet = [["Field", "Kind"], ["Name", "text"], ["Price", "number"]]
    uploads = (
        make_workbook_upload(n, f"{n}.xlsx", rows)
        for n, rows in enumerate(
            [*two_column_sheets, *one_column_sheets, glossary_sheet]
        )
    )

    rows = collect_rows(
        validate_workbooks(make_raw_zone(*uploads), SALT).select(
            "cells", "column_names"
        )
    )

    assert "zed" not in str(rows).lower()
    assert sum(salted_hash("Zed Three") in cells for cells, _ in rows) == 22
    assert (("Price", "number"), ("field", "kind")) in rows


def test_refresh_isolates_datasets_and_preserves_all_columns_of_wide_schema(
    spark, tmp_path
):
    lake = Lake.under(str(tmp_path), "apart")
    column_names = [f"c{n}" for n in range(299)] + ["größe_(m²)" * 9]
    wide_sheets = [
        [column_names[start : start + 20], list(range(start, start + 20))]
        for start in range(0, 300, 20)
    ]
    folders = ["Teams", "teams", "Teams Files", "人事", "資産", "Log Audit"]
    raw_df = make_raw_zone(
        *(
            make_workbook_upload(idx, f"Wide/{idx}.xlsx", rows)
            for idx, rows in enumerate(wide_sheets)
        ),
        *(
            make_workbook_upload(20 + idx, f"{name}/a.xlsx", TEAM_ROWS[:2])
            for idx, name in enumerate(folders)
        ),
    )

    refresh_lake(raw_df, lake, june_timestamp(24), SALT)

    catalog_df = Catalog(spark, f"{lake.logs}/catalog/curated").columns()
    assert_rows(
        catalog_df.filter("table_name = 'wide'").select("column_name"),
        zip(column_names),
    )
    wide_table = spark.table("apart.wide").toArrow()
    assert [wide_table[name].drop_null()[0].as_py() for name in column_names] == list(
        map(str, range(300))
    )
    table_names = {row.table_name for row in catalog_df.collect()} - {"wide"}
    sources = [
        row.source
        for name in table_names
        for row in spark.table(f"apart.{name}").collect()
    ]
    assert (
        sorted(sources) == sorted(f"{name}/a.xlsx" for name in folders)
        and len(table_names) == 6
    )
    assert spark.sql("SELECT * FROM apart.schema_change_detection").count() == 21


def test_refresh_tombstones_renamed_sheets_and_logs_type_changes(spark, tmp_path):
    lake = Lake.under(str(tmp_path), "renamed")
    raw_df = make_raw_zone(
        make_workbook_upload(1, "T/a.xlsx", [["Id", "Desk"], [1, 4]]),
        make_file_row(
            2, "raw/T/a.xlsx", make_workbook({"Old": TEAM_ROWS}), june_timestamp(24)
        ),
        make_file_row(
            3,
            "raw/T/a.xlsx",
            make_workbook({"List": [["Id", "Desk"], [1, "north"]]}),
            june_timestamp(24, 5),
        ),
    )

    for run_at in (june_timestamp(23), june_timestamp(24, 1), june_timestamp(24, 7)):
        refresh_lake(raw_df, lake, run_at, SALT)

    paths = [
        row.path for row in read_zone(spark, lake.processed, "processed/").collect()
    ]
    assert len(paths) == 4 and "Old" not in str(paths)
    [change] = collect_rows(schema_changes(spark.table("renamed.log_audit")))
    assert {"desk", "RETYPED", "long", "string"} <= set(change)


def test_full_then_incremental_export_leaves_one_file_per_sheet(spark, tmp_path):
    processed_dir = str(tmp_path / "processed")
    first_upload = make_file_row(
        1, "raw/T/My Book.xlsx", make_workbook({"L 1": TEAM_ROWS, "Old": TEAM_ROWS})
    )
    second_upload = make_file_row(
        2,
        "raw/T/My Book.xlsx",
        make_workbook({"L 1": TEAM_ROWS, "New": TEAM_ROWS}),
        june_timestamp(2),
    )

    export_workbooks(make_raw_zone(first_upload), processed_dir)
    bookmarks.ingest_pending(
        make_raw_zone(first_upload, second_upload),
        processed_dir,
        str(tmp_path / "bookmarks"),
    )

    assert_rows(
        read_zone(spark, processed_dir, "processed/").select("path"),
        [("processed/T/My_Book/L_1.csv",), ("processed/T/My_Book/New.csv",)],
    )


def test_lake_refresh_query_has_no_default_salt(spark, sample_dir, monkeypatch):
    monkeypatch.delenv("SNAPLAKE_SALT")

    with pytest.raises(ValueError, match="salt"):
        queries.lake_refresh(spark, sample_dir)
