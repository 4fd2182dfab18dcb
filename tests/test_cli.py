"""Test the CLI against zones backed by local directories."""

import pytest

from snaplake.cli import SALT_ENV_VAR, main
from snaplake.functions.paths import PROCESSED_PREFIX, RAW_PREFIX
from snaplake.plans.catalog.store import Catalog
from snaplake.sources.sidecars import read_sidecars
from snaplake.sources.zones import read_zone, with_content
from tests.builders import make_workbook
from tests.compare import assert_rows, read_files

UPLOADS = {
    "Teams/_100% é+.xlsx": make_workbook(
        {"Team List": [["S.No", "Names"], [1, "Ann Oak"]]}
    ),
    "Teams/empty.XLSX": b"",
    ".notes.txt": b"not a workbook",
}


@pytest.fixture
def raw(tmp_path):
    for path, content in UPLOADS.items():
        file = tmp_path / "uploads" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    return tmp_path / "uploads"


def run(command, **options):
    main(
        [
            *command.split(),
            *(f"--{key.replace('_', '-')}={options[key]}" for key in options),
        ]
    )


@pytest.mark.parametrize("folders_per_task", [0, 500])
def test_read_zone_includes_hidden_and_empty_files(
    spark, raw, monkeypatch, folders_per_task
):
    monkeypatch.setattr("snaplake.sources.zones.FOLDERS_PER_TASK", folders_per_task)

    files_df = with_content(read_zone(spark, str(raw), RAW_PREFIX)).select(
        "path", "size_bytes", "content"
    )

    assert_rows(
        files_df, [(f"raw/{path}", len(data), data) for path, data in UPLOADS.items()]
    )


def test_workbooks_are_converted_to_csv_and_parquet_then_crawled(spark, raw, tmp_path):
    processed, curated, catalog = (
        tmp_path / name for name in ("csv", "parquet", "catalog")
    )

    run("workbooks-to-csv", raw=raw, processed=processed)
    run("convert", processed=processed, curated=curated)
    run("crawl-curated", curated=curated, catalog=catalog)

    assert list(read_files(curated / "Teams")) == ["_100%_é+/Team_List.parquet"]
    assert_rows(
        Catalog(spark, str(catalog)).columns().drop("column_idx"),
        [("Teams", "s_no", "long"), ("Teams", "names", "string")],
    )


def test_processed_files_are_published_as_typed_tables(spark, raw, tmp_path):
    zones = {name: tmp_path / name for name in ("processed", "curated", "logs")}

    run("workbooks-to-csv", raw=raw, processed=zones["processed"])
    run("publish", database="by_command", **zones)

    assert_rows(spark.sql("SELECT s_no, names FROM by_command.teams"), [(1, "Ann Oak")])


def test_incremental_refresh_keeps_unchanged_workbooks(spark, raw, tmp_path):
    zones = {name: tmp_path / name for name in ("processed", "curated", "logs")}

    for day in ("01", "02"):
        command = f"--save {tmp_path / day} refresh --changed-only"
        run(
            command, raw=raw, run_at=f"2100-01-{day}T12:30", database="changes", **zones
        )

    assert_rows(
        spark.sql("SELECT day, s_no FROM changes.teams"), [("01", "1"), ("02", "1")]
    )
    second_run = spark.read.parquet(str(tmp_path / "02")).first()
    assert second_run.loaded_at < second_run.run_at


def test_refresh_requires_salt_and_produces_report_inputs(
    spark, raw, tmp_path, monkeypatch
):
    zones = {name: tmp_path / name for name in ("processed", "curated", "logs")}
    monkeypatch.delenv(SALT_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        run("refresh", raw=raw, **zones)

    # Dummy salt, used only in this test.
    monkeypatch.setenv(SALT_ENV_VAR, "test-only-salt")
    run("refresh", raw=raw, run_at="2100-01-02T12:30", database="from_folders", **zones)

    sidecars_df = read_sidecars(
        read_zone(spark, str(zones["processed"]), PROCESSED_PREFIX)
    )
    assert_rows(
        sidecars_df.select("status", "partition", "valid_rows"),
        [("loaded", "year=2100/month=01/day=02", 1)],
    )

    report_dirs = {
        "curated": zones["curated"],
        "logs": zones["logs"],
        "results": tmp_path / "results",
    }
    run(
        "report",
        before="2100-01-01",
        after="2100-01-02",
        names="membership_diff",
        **report_dirs,
    )

    report_df = spark.read.csv(str(tmp_path / "results/membership_diff"), header=True)
    assert_rows(report_df.select("s_no", "status"), [("1", "ONBOARDED")])


def test_query_accepts_parameters_as_cli_options(spark, awkward_dir, tmp_path, capsys):
    output_dir = tmp_path / "saved"

    run(
        f"--save {output_dir} query snapshot_presence",
        data_dir=awkward_dir,
        current="2030-01-01",
    )

    assert "No current data" in capsys.readouterr().out
    assert spark.read.parquet(str(output_dir)).first().result == "No current data"
