"""Tests that streaming results are unaffected by arrival order, batching and crash recovery."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from snaplake import workspace
from snaplake.plans.index import discover_queries, get_equivalent_sql
from snaplake.sources.tables import stream_table
from snaplake.streaming.feed import SnapshotLoad
from snaplake.streaming.files import CsvConversion, WorkbookIngest
from snaplake.streaming.monitors import DomainDrift, VolumeAlerts
from tests import naive
from tests.builders import (
    make_arrow_table,
    june_timestamp,
    date_partition,
    make_file_row,
)
from tests.compare import assert_rows, read_files, collect_rows, run_duckdb_sql


@pytest.fixture
def expected(awkward_dir):
    def get_expected_rows(query_name):
        if sql := get_equivalent_sql(discover_queries()[query_name]):
            return collect_rows(run_duckdb_sql(sql, awkward_dir))
        return list(getattr(naive, query_name)(awkward_dir))

    return get_expected_rows


@pytest.fixture
def run_disturbed(spark, awkward_dir, tmp_path):
    """Stream randomly ordered rows in three batches, crashing and restarting once the second is stored."""

    def run_with_restart(job_class, table_name, *job_args):
        arrow_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(4).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()
        for batch_index in range(3):
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_index::3]),
                input_dir / f"{batch_index}.parquet",
            )

        class CrashingJob(job_class):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError("stopped for the test")

        job_root = str(tmp_path / "job")
        stream_df = stream_table(spark, str(tmp_path), table_name, 1)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            CrashingJob(spark, job_root, *job_args).catch_up(stream_df)
        job = job_class(spark, job_root, *job_args)
        job.catch_up(stream_df)
        return job

    return run_with_restart


def test_snapshot_load(run_disturbed, expected):
    job = run_disturbed(SnapshotLoad, "roster_feed")

    expected_deliveries = expected("stream_snapshot_load")
    assert_rows(job.result(), expected_deliveries)
    stored_counts_df = job.snapshots.read().groupBy(job.result().columns[:6]).count()
    assert_rows(stored_counts_df, [delivery[:7] for delivery in expected_deliveries])


def test_volume_alerts(run_disturbed, expected):
    job = run_disturbed(VolumeAlerts, "audit_runs")

    assert_rows(job.result(), expected("stream_volume_alerts"))


def test_domain_drift(run_disturbed, expected):
    job = run_disturbed(DomainDrift, "roster")

    assert_rows(job.result(), expected("stream_domain_drift"))


def test_csv_conversion(run_disturbed, expected):
    job = run_disturbed(CsvConversion, "processed_files")

    assert_rows(job.result(), expected("stream_csv_convert"))
    expected_log_rows = expected("convert_csv_zone")
    assert_rows(job.log.read().drop("column_types", "error"), expected_log_rows)
    written_keys = {
        name for name in read_files(job.root) if name.startswith("curated-parquet/")
    }
    assert written_keys == {key for _, _, key, _, _ in expected_log_rows if key}


def test_workbook_ingest(run_disturbed, expected, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        workspace, "checkpoint_root", lambda _: str(tmp_path / "scratch")
    )

    job = run_disturbed(WorkbookIngest, "raw_files")

    assert_rows(job.result(), expected("stream_workbook_ingest"))
    uploads = naive.table(awkward_dir, "raw_files")
    workbooks = [
        upload
        for upload in uploads
        if re.fullmatch(r"(?s)raw/.*\.(?i:xlsx)", upload["path"])
    ]
    unreadable_ids = [
        (workbook["version_id"],)
        for workbook in workbooks
        if naive.grids(workbook["content"]) is None
    ]
    assert_rows(job.unreadable.read().select("version_id"), unreadable_ids)
    assert unreadable_ids and not read_files(tmp_path / "scratch")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a source table as a new file, then run a job on the available data."""

    def append_and_process(job, table_name, rows):
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            input_dir / f"{len(read_files(input_dir))}.parquet",
        )
        return job.catch_up(stream_table(spark, str(tmp_path), table_name))

    return append_and_process


def test_csv_conversion_tolerates_name_collisions_and_unwritable_files(
    spark, tmp_path, deliver
):
    job = CsvConversion(spark, str(tmp_path / "job"))

    for stems in (["b.csv", "x" * 250], ["b.parquet"]):
        files = [
            make_file_row(0, f"processed/T/{stem}.csv", b"a\n1\n") for stem in stems
        ]
        totals_df = deliver(job, "processed_files", files)

    assert_rows(totals_df, [("T", "undated", 2, 1, 2)])
    assert len(read_files(tmp_path / "job/curated-parquet")) == 2


def test_single_sheet_update_rewrites_only_its_bucket(spark, tmp_path, deliver):
    job = SnapshotLoad(spark, str(tmp_path / "job"))

    def load_and_list_files(sources, hour):
        run_fields = {
            "sheet": "s",
            "processed_at": june_timestamp(1, hour),
            "received_at": june_timestamp(1, hour),
        }
        rows = [
            run_fields | {"row_id": 10 * hour + i, "source": source}
            for i, source in enumerate(sources)
        ]
        deliver(job, "roster_feed", rows)
        return set(read_files(job.snapshots.root, "*.parquet"))

    files_before = load_and_list_files("abcdefgh", 1)
    files_after = load_and_list_files("a", 2)

    assert (
        len(files_before) > 2
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    assert job.snapshots.read().count() == 8


def test_late_data_retracts_volume_alert(spark, tmp_path, deliver):
    job = VolumeAlerts(spark, str(tmp_path / "job"))

    def load_and_get_alerts(count_by_day):
        run_fields = {
            "source": "a",
            "sheet": "s",
            "processed_at": "2026-06-09T00:30:00",
        }
        rows = [
            run_fields | date_partition(f"2026-06-{day}") | {"valid_rows": n}
            for day, n in count_by_day.items()
        ]
        return collect_rows(deliver(job, "audit_runs", rows).select("day", "status"))

    assert load_and_get_alerts({"01": 100, "03": 70}) == [("03", "DROPPED")]
    assert load_and_get_alerts({"02": 85}) == []


def test_drift_summary_updates_for_in_order_and_late_data(spark, tmp_path, deliver):
    job = DomainDrift(spark, str(tmp_path / "job"))

    def load_and_get_summary(domain_by_day):
        rows = [
            {
                "s_no": 1,
                "domain": domain_by_day[day],
                **date_partition(f"2026-06-{day}"),
            }
            for day in domain_by_day
        ]
        member = deliver(job, "roster", rows).first()
        return (
            member.domain,
            member.changes,
            member.changed_on.day,
            member.previous_domain,
        )

    assert load_and_get_summary({"01": "b", "02": "c"}) == ("c", 1, 2, "b")
    assert load_and_get_summary({"04": "c"}) == ("c", 1, 2, "b")
    assert load_and_get_summary({"05": "d"}) == ("d", 2, 5, "c")
    assert load_and_get_summary({"04": "a"}) == ("d", 3, 5, "a")


def corrupt_files(paths):
    """Overwrite files with invalid content so the stream fails if it reads any of them."""
    assert paths
    for path in paths:
        path.write_text("made up")


def test_in_order_runs_and_latest_day_reruns_do_not_read_count_log(
    spark, tmp_path, deliver
):
    job = VolumeAlerts(spark, str(tmp_path / "job"))

    def load_and_get_alerts(hour, count_by_day):
        run_fields = {
            "source": "a",
            "sheet": "s",
            "processed_at": f"2026-06-09T{hour}:30:00",
        }
        rows = [
            run_fields | date_partition(f"2026-06-{day}") | {"valid_rows": n}
            for day, n in count_by_day.items()
        ]
        alerts = dict(
            collect_rows(deliver(job, "audit_runs", rows).select("day", "status"))
        )
        corrupt_files(list(tmp_path.glob("job/counts/**/*.parquet")))
        return alerts

    assert load_and_get_alerts("00", {"01": 100, "02": 10, "03": 90}) == {
        "02": "DROPPED",
        "03": "INCREASED",
    }
    assert load_and_get_alerts("06", {"03": 11}) == {"02": "DROPPED"}
    assert load_and_get_alerts("12", {"04": 1}) == {"02": "DROPPED", "04": "DROPPED"}


def test_late_data_reads_only_affected_member_bucket(spark, tmp_path, deliver):
    job = DomainDrift(spark, str(tmp_path / "job"))

    def load_and_get_changes(member_ids, day, domain):
        rows = [
            {"s_no": s_no, "domain": domain, **date_partition(f"2026-06-{day}")}
            for s_no in member_ids
        ]
        return (
            deliver(job, "roster", rows)
            .filter("changes > 0")
            .select("s_no", "previous_domain")
        )

    load_and_get_changes([1], "02", "b")
    (member_bucket,) = tmp_path.glob("job/labels/bucket=*")
    load_and_get_changes(range(20), "03", "b")
    corrupt_files(
        [
            path
            for path in member_bucket.parent.rglob("*.parquet")
            if member_bucket not in path.parents
        ]
    )

    assert_rows(load_and_get_changes([1], "01", "a"), [(1, "a")])
