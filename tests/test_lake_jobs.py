"""Tests for incremental refreshes, typed datasets and upload diffs. All data is synthetic."""

import pytest
from pyspark.sql.functions import lit

from snaplake.plans.catalog.datasets import publish_datasets
from snaplake.plans.ingest import refresh, schedule
from snaplake.plans.ingest.refresh import Lake
from snaplake.plans.ingest.revisions import upload_changes
from snaplake.plans.ingest.screening import validate_workbooks
from snaplake.sinks.batches import BatchLog
from snaplake.sinks.files import write_text_files
from snaplake.sinks.retired import get_tombstone_table
from tests.builders import (
    DEMO_SALT,
    make_df,
    june_timestamp,
    make_file_row,
    make_workbook,
)
from tests.compare import assert_rows, dump_folder_text, read_files

JUNE_23_PARTITION = "year=2026/month=06/day=23"


def test_uploads_are_compared_with_previous_readable_version():
    base_rows = [["x", "y"], [1, None]]
    old_sheets = {
        "A": [["id", "old"], [1, "a"], [1, "b"], [2, "c"]],
        "Gone": base_rows,
        "B": base_rows,
        "C": base_rows,
    }
    new_sheets = {
        "A": [["new", "id"], ["z", 3], ["z", 1]],
        "New": base_rows,
        "B": base_rows,
    }
    new_sheets["C"] = [["p", "q"], [1, None]]
    contents = [make_workbook(old_sheets), b"junk", make_workbook(new_sheets)]
    raw_df = make_df(
        "raw_files",
        [make_file_row(n, "raw/a.xlsx", data) for n, data in enumerate(contents)],
    )

    assert_rows(
        upload_changes(raw_df).drop("path"),
        [
            (2, 0, "A", "CHANGED", ["new"], ["old"], 1, 2),
            (2, 0, "B", "UNCHANGED", [], [], 0, 0),
            (2, 0, "C", "CHANGED", ["p", "q"], ["x", "y"], 1, 1),
            (2, 0, "Gone", "REMOVED", [], ["x", "y"], 0, 1),
            (2, 0, "New", "ADDED", ["x", "y"], [], 1, 0),
        ],
    )


def test_dataset_schema_uses_majority_type_across_files(spark, tmp_path):
    partition = "year=2026/month=06/day=01"
    contents = {
        f"{partition}/a": b"Qty,Source\n1,hr\n 2,NA\n",
        f"{partition}/b": b"OK,qty\nTRUE,0.5\n",
        "c": b"QTY\nmany\n4\n",
        "broken": b'qty\n"',
    }
    files = [
        make_file_row(0, f"processed/Stock/{name}.csv", data)
        for name, data in contents.items()
    ]
    files_df = make_df("processed_files", files)

    stats_df = publish_datasets(
        files_df, f"{tmp_path}/curated", f"{tmp_path}/logs", "typed"
    )

    assert_rows(
        stats_df.drop("dataset"),
        [
            (partition, "qty", "double", 3, 3, 3, 0, 3.5),
            (partition, "source", "string", 3, 1, 1, 0, None),
            (partition, "ok", "boolean", 3, 1, 1, 0, 1.0),
            ("undated", "qty", "double", 2, 2, 1, 1, 4.0),
            ("undated", "source", "string", 2, 0, 0, 0, None),
            ("undated", "ok", "boolean", 2, 0, 0, 0, None),
        ],
    )
    assert (
        spark.sql("SELECT sum(qty) FROM typed.stock WHERE day = '01'").first()[0] == 3.5
    )
    assert spark.sql("SELECT max(qty) FROM typed.stock_text").first()[0] == "many"
    mismatches_df = spark.read.parquet(f"{tmp_path}/logs/validation-reports/mismatches")
    assert_rows(
        mismatches_df.select("record_idx", "column_name", "text"), [(0, "qty", "many")]
    )
    assert spark.read.parquet(f"{tmp_path}/logs/failed-files").count() == 1


def test_incremental_refresh_loads_only_changed_files_and_writes_full_snapshot(
    spark, tmp_path
):
    lake = Lake.under(str(tmp_path), "bookmarked")
    workbook = make_workbook(
        {"List": [["S.No", "Names"], [1, "Ann Oak"], [None, "Bo Elm"]]}
    )
    uploads = [make_file_row(n, f"raw/Teams/{n}.xlsx", workbook) for n in range(3)]
    uploads.append(make_file_row(3, "raw/Teams/1.xlsx", workbook, june_timestamp(24)))
    uploads.append(make_file_row(4, "raw/Teams/2.xlsx", b"junk", june_timestamp(24)))
    raw_df = make_df("raw_files", uploads)
    schedule.refresh_changed(raw_df, lake, june_timestamp(23), DEMO_SALT)

    log_df = schedule.refresh_changed(raw_df, lake, june_timestamp(24), DEMO_SALT)

    assert_rows(
        log_df.select("version_id", "loaded_at", "valid_rows", "rejected_rows"),
        [
            (0, june_timestamp(23), 1, 1),
            (3, june_timestamp(24), 1, 1),
            (2, june_timestamp(23), 1, 1),
        ],
    )
    assert spark.read.parquet(f"{lake.logs}/loads").count() == 8
    assert_rows(
        spark.table("bookmarked.teams").groupBy("day").count(), [("23", 3), ("24", 3)]
    )
    assert_rows(spark.table("bookmarked.log_unreadable").select("version_id"), [(4,)])
    assert "Ann Oak" not in dump_folder_text(tmp_path)


def make_desk_upload(version_id, name, desk, hour=0, sheet="List"):
    content = make_workbook({sheet: [["S.No", "Desk"], [1, desk], [None, desk]]})
    return make_file_row(
        version_id, f"raw/Teams/{name}.xlsx", content, june_timestamp(23, hour)
    )


def test_same_day_rerun_writes_only_changed_sheets(spark, tmp_path):
    lake = Lake.under(str(tmp_path), "same_day")
    initial_uploads = [
        make_desk_upload(1, "a", "north"),
        make_desk_upload(2, "b", "south"),
        make_desk_upload(3, "c", "up", sheet="Old"),
    ]
    raw_df = make_df(
        "raw_files",
        [
            *initial_uploads,
            make_desk_upload(4, "b", "east", 5),
            make_desk_upload(5, "c", "west", 5),
        ],
    )
    schedule.refresh_changed(raw_df, lake, june_timestamp(23, 1), DEMO_SALT)
    unchanged_dir = tmp_path / f"processed/Teams/a.xlsx/List/{JUNE_23_PARTITION}"
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in unchanged_dir.iterdir()
    }

    schedule.refresh_changed(raw_df, lake, june_timestamp(23, 7), DEMO_SALT)

    assert len(original_mtimes) == 2
    assert {
        file: file.stat().st_mtime_ns for file in unchanged_dir.iterdir()
    } == original_mtimes
    files = read_files(lake.processed)
    assert (
        files[f"Teams/b.xlsx/List/{JUNE_23_PARTITION}/List.csv"]
        == b"s_no,desk\r\n1,east\r\n"
    )
    assert_rows(
        get_tombstone_table(spark, lake.processed).read(),
        [
            (f"Teams/c.xlsx/Old/{JUNE_23_PARTITION}/{name}",)
            for name in ("Old.csv", "schema.json")
        ],
    )
    expected_desks = [("north",), ("east",), ("west",)]
    assert_rows(spark.table("same_day.teams").select("desk"), expected_desks)
    assert_rows(
        spark.sql("SELECT cells[1] FROM same_day.log_validation_reports"),
        expected_desks,
    )
    assert_rows(
        spark.sql(
            "SELECT processed_at, total_rows, sheet_columns.type FROM same_day.log_audit"
        ),
        [("2026-06-23T07:00:00", 2, ["long", "string"])] * 3,
    )


def test_interrupted_run_output_is_overwritten_by_last_committed_version(
    tmp_path, monkeypatch
):
    lake = Lake.under(str(tmp_path), "stopped")
    corrupt_upload = make_file_row(
        3, "raw/Teams/a.xlsx", b"junk", june_timestamp(23, 9)
    )
    raw_df = make_df(
        "raw_files",
        [
            make_desk_upload(1, "a", "north"),
            make_desk_upload(2, "a", "south", 5),
            corrupt_upload,
        ],
    )
    csv_path = tmp_path / f"processed/Teams/a.xlsx/List/{JUNE_23_PARTITION}/List.csv"
    schedule.refresh_changed(raw_df, lake, june_timestamp(23, 1), DEMO_SALT)

    def write_then_interrupt(*args):
        write_text_files(*args).collect()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_text_files", write_then_interrupt)
        schedule.refresh_changed(raw_df, lake, june_timestamp(23, 7), DEMO_SALT)
    assert b"south" in csv_path.read_bytes()

    schedule.refresh_changed(raw_df, lake, june_timestamp(23, 13), DEMO_SALT)

    assert csv_path.read_bytes() == b"s_no,desk\r\n1,north\r\n"


def test_loads_without_summaries_remain_active(spark, tmp_path):
    lake = Lake.under(str(tmp_path), "plain_loads")
    batch_partition = f"batch={june_timestamp(23, 1).timestamp():.0f}"
    initial_df = make_df("raw_files", [make_desk_upload(1, "a", "north")])
    validated_df = validate_workbooks(initial_df, DEMO_SALT, "path", "version_id")
    validated_df.write.parquet(f"{lake.logs}/loads/{batch_partition}")
    bookmarks_df = initial_df.select(
        "path", "version_id", lit(june_timestamp(23, 1)).alias("loaded_at")
    )
    bookmarks_df.write.parquet(f"{lake.logs}/bookmarks/{batch_partition}")
    raw_df = initial_df.union(
        make_df("raw_files", [make_desk_upload(2, "b", "south", 5)])
    )

    log_df = schedule.refresh_changed(raw_df, lake, june_timestamp(23, 7), DEMO_SALT)

    assert_rows(
        log_df.select("version_id", "loaded_at"),
        [(1, june_timestamp(23, 1)), (2, june_timestamp(23, 7))],
    )
    assert_rows(
        spark.table("plain_loads.teams").select("desk"), [("north",), ("south",)]
    )


def test_same_day_rerun_reads_unchanged_rows_once(spark, tmp_path, rows_read):
    lake = Lake.under(str(tmp_path), "read_once")
    num_rows = 2000
    rows = [
        ["S.No", "Desk"],
        [None, "no key"],
        *([n, "north"] for n in range(num_rows)),
    ]
    large_upload = make_file_row(1, "raw/Teams/a.xlsx", make_workbook({"List": rows}))
    raw_df = make_df("raw_files", [large_upload, make_desk_upload(2, "b", "south", 5)])
    schedule.refresh_changed(raw_df, lake, june_timestamp(23, 1), DEMO_SALT)

    num_rows_read = rows_read(
        lambda: schedule.refresh_changed(raw_df, lake, june_timestamp(23, 7), DEMO_SALT)
    )

    assert num_rows <= num_rows_read < 1.5 * num_rows
    assert spark.table("read_once.teams").count() == num_rows + 1
    assert spark.table("read_once.log_validation_reports").count() == 2


def test_outputs_are_cleared_when_no_rows_remain(spark, tmp_path):
    lake = Lake.under(str(tmp_path), "emptied")
    header = ["S.No", "Desk"]
    valid_row = [1, None]
    null_key_row = [None, "south"]
    contents = [
        [header, valid_row, valid_row],
        [header, null_key_row, null_key_row],
        [header],
    ]
    uploads = [
        make_file_row(
            hour,
            "raw/Teams/a.xlsx",
            make_workbook({"List": rows}),
            june_timestamp(23, hour),
        )
        for hour, rows in enumerate(contents)
    ]
    tables = ("teams", "log_validation_reports", "log_audit")

    for hour, expected_counts in enumerate([[1, 0, 1], [0, 2, 1], [0, 0, 0]]):
        schedule.refresh_changed(
            make_df("raw_files", uploads), lake, june_timestamp(23, hour), DEMO_SALT
        )

        assert [
            spark.table(f"emptied.{name}").count() for name in tables
        ] == expected_counts


def test_loads_not_partitioned_by_validity_remain_active(spark, tmp_path, monkeypatch):
    lake = Lake.under(str(tmp_path), "mixed_loads")
    original_append = BatchLog.append
    names = ["north", "south", "east"]
    raw_df = make_df(
        "raw_files",
        [make_desk_upload(hour, name, name, hour) for hour, name in enumerate(names)],
    )

    def append_partitioned_by_dataset(batch_log, df, batch_id, *partition_cols):
        return original_append(batch_log, df, batch_id, *partition_cols[-1:])

    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "append", append_partitioned_by_dataset)
        for hour in (0, 1):
            schedule.refresh_changed(raw_df, lake, june_timestamp(23, hour), DEMO_SALT)

    schedule.refresh_changed(raw_df, lake, june_timestamp(23, 2), DEMO_SALT)

    expected_desks = [(name,) for name in names]
    assert_rows(spark.table("mixed_loads.teams").select("desk"), expected_desks)
    assert_rows(
        spark.sql("SELECT cells[1] FROM mixed_loads.log_validation_reports"),
        expected_desks,
    )
