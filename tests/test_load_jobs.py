"""Tests for load job outputs and rerun behavior."""

import pytest

from snaplake import workspace
from snaplake.operators.quality import AUDIT_COUNTER_COLUMNS, mask_columns
from snaplake.plans.loads import jobs, queries
from snaplake.plans.reports import queries as reports
from tests.builders import make_df, june_timestamp, date_partition
from tests.compare import assert_rows, dump_folder_text, read_files, collect_rows

# The salt and all personal names are synthetic test data.
SALT = "test-only-salt"


def feed(*rows):
    sheet_fields = {"source": "a.xlsx", "sheet": "List"}
    return make_df(
        "roster_feed",
        [
            {
                "row_id": row_id,
                **sheet_fields,
                "processed_at": processed_at,
                "s_no": s_no,
                "names": names,
            }
            for row_id, (processed_at, s_no, names) in enumerate(rows)
        ],
    )


def test_daily_load_audits_every_row_and_masks_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        workspace, "checkpoint_root", lambda _: str(tmp_path / "scratch")
    )
    early_run = june_timestamp(24, 0, 30)
    late_run = june_timestamp(24, 12, 30)
    rows = [
        (early_run, "9", "Cy Ash"),
        (late_run, "1", "Ann Oak"),
        (late_run, "01", "Ann Oak "),
    ]

    jobs.load_daily(feed(*rows, (late_run, "TBD", "Bo Elm")), str(tmp_path), SALT)

    audit_df = spark.read.json(str(tmp_path / "audit"))
    assert_rows(
        audit_df.select(*AUDIT_COUNTER_COLUMNS, "superseded_rows"), [(3, 1, 1, 1, 1)]
    )
    assert len(audit_df.first().sheet_columns) == 5
    rejects_path = str(tmp_path / "validation-reports")
    assert_rows(
        spark.read.parquet(rejects_path).select("s_no", "reasons"),
        [("TBD", ["s_no_integer"])],
    )
    for sensitive_value in (SALT, "Ann Oak", "Bo Elm", "Cy Ash"):
        assert sensitive_value not in dump_folder_text(tmp_path)

    jobs.load_daily(feed(*rows, (late_run, "2", "Bo Elm")), str(tmp_path), SALT)

    assert spark.read.parquet(rejects_path).isEmpty()
    assert (
        reports.headcount_trend(spark, str(tmp_path / "curated")).first().total_members
        == 2
    )


def test_write_rejects_overwrites_only_partitions_in_feed(tmp_path):
    first_df = feed(
        (june_timestamp(22), "x", "a"),
        (june_timestamp(23), "y", "b"),
        (june_timestamp(24), "z", "c"),
    )
    jobs.write_rejects(first_df, str(tmp_path), SALT)

    second_df = feed((june_timestamp(23), "1", "b"), (june_timestamp(24), "w", "c"))
    stored_df = jobs.write_rejects(second_df, str(tmp_path), SALT)

    assert_rows(stored_df.select("day", "s_no"), [("22", "x"), ("24", "w")])


def test_snapshot_write_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_rows(
        queries.snapshot_write(spark, awkward_dir, str(tmp_path))
    )
    historical_files = read_files(tmp_path / "year=2025")

    assert_rows(
        queries.snapshot_write(spark, awkward_dir, str(tmp_path)), first_run_rows
    )
    assert read_files(tmp_path / "year=2025") == historical_files
    assert all(name.endswith(".snappy.parquet") for name in historical_files)


def test_upsert_members_is_idempotent(tmp_path):
    names = {1: "Ann", 2: "Bo", 3: "Cy"}
    roster_df = make_df(
        "roster",
        [
            {"s_no": s_no, "names": names[s_no], **date_partition("2026-06-22")}
            for s_no in names
        ],
    )
    feed_df = feed(
        (june_timestamp(24), "1", "Ann"),
        (june_timestamp(24), "2", "Bob"),
        (june_timestamp(24), "4", "Di"),
    )

    def run_upsert():
        merged_df = jobs.upsert_members(feed_df, roster_df, str(tmp_path))
        return sorted(collect_rows(merged_df.select("names", "action")))

    assert run_upsert() == [
        ("Ann", "unchanged"),
        ("Bob", "updated"),
        ("Cy", "unchanged"),
        ("Di", "inserted"),
    ]
    assert run_upsert() == [(name, "unchanged") for name in ("Ann", "Bob", "Cy", "Di")]


@pytest.mark.parametrize("salt", [None, "", " "])
def test_mask_columns_requires_salt(salt):
    with pytest.raises(ValueError, match="salt"):
        mask_columns(make_df("roster", []), ["names"], salt)
