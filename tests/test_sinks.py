"""Tests for sink output after repeated or failed writes."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from snaplake import workspace
from snaplake.sinks.batches import KeyedTable
from snaplake.sinks.daily import DailyTable
from snaplake.sinks.files import write_text_files
from snaplake.sinks.versioned import VersionedTable
from snaplake.sources.tables import DAY_FIELDS
from tests.builders import make_df
from tests.compare import assert_rows, read_files

WRITE_FAILURES = (PySparkException, Py4JJavaError)


def days(*rows):
    return make_df(f"n int, {DAY_FIELDS}", [(n, "2026", "06", day) for n, day in rows])


def inject_failure(df):
    return df.withColumn("n", expr("if(n = 3, raise_error('stop'), n)"))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_only_written_or_covered_partitions_are_overwritten(
    spark, tmp_path, file_format
):
    table = DailyTable(spark, str(tmp_path), file_format)
    table.replace_days(days((1, "01"), (2, "02"), (3, "03")))
    first_day_files = read_files(tmp_path / "year=2026/month=06/day=01")

    stored_df = table.updated_with(
        days((4, "02")), covered=[date(2026, 6, 2), date(2026, 6, 3)]
    )

    assert_rows(stored_df, [(1, "2026", "06", "01"), (4, "2026", "06", "02")])
    assert read_files(tmp_path / "year=2026/month=06/day=01") == first_day_files


def test_failed_write_leaves_partition_unchanged(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path))
    table.replace_days(days((1, "01")))

    with pytest.raises(WRITE_FAILURES):
        table.replace_days(inject_failure(days((2, "01"), (3, "01")).repartition(2)))

    assert_rows(table.read(), [(1, "2026", "06", "01")])


def test_read_merges_partition_schemas_and_ignores_sidecar_files(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path))
    table.replace_days(days((1, "01")))
    table.replace_days(days((2, "02")).withColumnRenamed("n", "m"))
    (tmp_path / "year=2026/month=06/day=01/schema.json").write_text("{}")

    assert_rows(
        table.read().select("n", "m", "day"), [(1, None, "01"), (None, 2, "02")]
    )


def test_versioned_table_replace_is_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "n int")
    assert table.read().isEmpty()
    table.replace(make_df("n int", [(1,), (3,)]))

    with pytest.raises(WRITE_FAILURES):
        table.replace(inject_failure(table.read()))
    assert_rows(table.read(), [(1,), (3,)])

    table.replace(table.read().select((col("n") + 1).alias("n")))
    assert_rows(table.read(), [(2,), (4,)])


def test_running_totals_are_correct_after_replay_and_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], compact_every=2
    )
    batches = [[("a", 1), ("b", 1), ("b", 1)], [("a", 10)], [("c", 5), ("a", 100)]]

    for batch_id in (0, 1, 1, 2, 2):
        table.add(make_df("key string, n bigint", batches[batch_id]), batch_id)

    assert table.copies.batch_ids() == [1]
    assert_rows(table.read(), [("a", 111), ("b", 2), ("c", 5)])
    assert_rows(table.read(before=1), [("a", 1), ("b", 2)])


def test_write_text_files_prevents_path_traversal(tmp_path):
    chunks = [
        ("../up.txt", 0, "a"),
        ("/root//100% é.gz", 1, "c"),
        ("/root//100% é.gz", 0, "b"),
        ("nothing.txt", 0, None),
    ]

    write_results_df = write_text_files(
        make_df("key string, part int, text string", chunks),
        str(tmp_path / "a zone 100%"),
    )

    assert write_results_df.count() == 3
    assert read_files(tmp_path) == {
        "a zone 100%/%2E%2E/up.txt": b"a",
        "a zone 100%/root/100% é.gz": b"bc",
    }


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_folder(spark, "scratch")

    monkeypatch.setattr(type(spark.conf), "get", lambda *_: "hdfs:///shared/")
    assert workspace.new_scratch_folder(spark, "scratch").startswith(
        "hdfs:///shared/scratch-"
    )
