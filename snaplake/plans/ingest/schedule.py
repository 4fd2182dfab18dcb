"""Incremental scheduled refresh that uses bookmarks to read only new and changed workbooks.

Each run stores the masked rows of the versions it loads, partitioned by validity and dataset, plus
a summary of each sheet. The day's full snapshot and audit are then built from this output and that
of earlier runs. As a result, a sheet's counters and types are computed once, its CSV is written
once a day, and each output scans only the partitions that contain its rows.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, unix_seconds, xxhash64

from snaplake.functions.days import date_to_partition_columns
from snaplake.functions.paths import RAW_PREFIX
from snaplake.operators.quality import AUDIT_COUNTER_COLUMNS
from snaplake.operators.skew import splittable_join
from snaplake.plans.ingest.refresh import (
    Lake,
    dataset_table_name,
    to_utc,
    publish_day,
    summarize_sheets,
    get_uploads_as_of,
)
from snaplake.plans.ingest.screening import validate_workbooks
from snaplake.sinks.batches import BatchLog
from snaplake.sources.workbooks import unreadable
from snaplake.sources.zones import select_versions
from snaplake.workspace import materialize, scratch_scope

_VERSION_KEY = ["path", "version_id"]
_BOOKMARK_SCHEMA = "path string, version_id bigint, loaded_at timestamp"
_COUNTER_FIELDS = ", ".join(f"{name} bigint" for name in AUDIT_COUNTER_COLUMNS)
_RUN_LOG_SCHEMA = (
    "run_at timestamp, source string, sheet string, version_id bigint, loaded_at timestamp, "
    f"partition string, {_COUNTER_FIELDS}"
)
_SUMMARY_SCHEMA = (
    "path string, version_id bigint, source string, sheet string, table_name string, "
    f"column_names array<string>, {_COUNTER_FIELDS}, kinds map<int, int>, digest bigint"
)


def get_run_log(spark: SparkSession, lake: Lake) -> BatchLog:
    """Return the log of active sheets and their counters per run. Run IDs are Unix timestamps."""
    return BatchLog(spark, f"{lake.logs}/runs", _RUN_LOG_SCHEMA)


def refresh_changed(
    raw_zone: DataFrame, lake: Lake, run_at: datetime, salt: str
) -> DataFrame:
    """Load new workbook versions, publish the day's snapshot, and return the run's log.

    If a workbook's latest version is unreadable, the previously loaded version stays active.
    Bookmarks are written last and a run reads only those of earlier runs, so it is safe to retry.
    """
    spark = raw_zone.sparkSession
    run_at = to_utc(run_at)
    run_id = int(run_at.timestamp())
    bookmarks = BatchLog(spark, f"{lake.logs}/bookmarks", _BOOKMARK_SCHEMA)
    loaded_versions = bookmarks.read_batches(
        bookmarks.batch_ids(before=run_id)[:1]
    ).drop("batch")
    with scratch_scope(spark):
        latest_versions = get_uploads_as_of(raw_zone, run_at)
        pending_versions = materialize(
            latest_versions.join(loaded_versions, _VERSION_KEY, "left_anti"), "due"
        )
        validated_rows = validate_workbooks(
            select_versions(raw_zone, pending_versions),
            salt,
            *_VERSION_KEY,
            dataset_table_name(),
        )
        load_log = BatchLog(
            spark, f"{lake.logs}/loads", validated_rows.schema.toNullable().toDDL()
        )
        summary_log = BatchLog(spark, f"{lake.logs}/sheets", _SUMMARY_SCHEMA)
        new_rows = load_log.append(validated_rows, run_id, "is_valid", "table_name")
        paths_with_rows = summary_log.append(
            _summarize_sheet_versions(new_rows), run_id
        ).select("path")
        versions_without_rows = select_versions(
            raw_zone, pending_versions.join(paths_with_rows, "path", "left_anti")
        )
        failures = materialize(unreadable(versions_without_rows), "unreadable")

        new_versions = pending_versions.join(failures, "path", "left_anti").withColumn(
            "loaded_at", lit(run_at)
        )
        active_versions = loaded_versions.join(new_versions, "path", "left_anti").union(
            new_versions.select(loaded_versions.columns)
        )
        active_versions = materialize(active_versions, "in-force")
        rows, sheet_summaries = _read_active_versions(
            load_log, summary_log, active_versions
        )
        rows = rows.select("*", *date_to_partition_columns(lit(run_at.date())))

        audit = publish_day(
            rows, sheet_summaries, failures, lake, run_at, stored_by="batch"
        )
        raw_path = concat(lit(RAW_PREFIX), "source")
        audit_with_lineage = audit.withColumns(
            {"run_at": lit(run_at), "path": raw_path}
        )
        run_log_entries = get_run_log(spark, lake).append(
            audit_with_lineage.join(active_versions, "path"), run_id
        )
        bookmarks.append(active_versions, run_id)
    return run_log_entries


def _summarize_sheet_versions(rows: DataFrame, *columns: str) -> DataFrame:
    """Summarize sheets, hashing `version_id` into `digest` as a new version may change counters."""
    sheet_summaries = summarize_sheets(rows, "version_id", *columns)
    return sheet_summaries.withColumn("digest", xxhash64("version_id", "digest"))


def _read_active_versions(
    load_log: BatchLog, summary_log: BatchLog, active_versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and sheet summaries of the active versions, with their load `batch`.

    Rows are anti-joined to the superseded versions, which are usually few enough to avoid a
    shuffle.
    """
    active_loads = active_versions.select(
        *_VERSION_KEY, unix_seconds("loaded_at").alias("batch")
    )
    join_keys = active_loads.columns
    run_ids = {row.batch for row in active_loads.select("batch").distinct().collect()}
    summarized_run_ids = sorted(run_ids.intersection(summary_log.batch_ids()))
    stored_summaries = summary_log.read_batches(summarized_run_ids)
    superseded = materialize(
        stored_summaries.select(join_keys).join(active_loads, join_keys, "left_anti"),
        "replaced",
    )
    rows = splittable_join(
        _read_loads(load_log, summarized_run_ids), superseded, join_keys, "left_anti"
    )
    sheet_summaries = stored_summaries.join(superseded, join_keys, "left_anti")
    # Loads written in the legacy lake layout have neither summaries nor dataset partitions.
    if legacy_run_ids := run_ids.difference(summarized_run_ids):
        legacy_rows = splittable_join(
            load_log.read_batches(legacy_run_ids), active_loads, join_keys, "left_semi"
        )
        legacy_rows = legacy_rows.withColumn("table_name", dataset_table_name())
        legacy_rows = materialize(legacy_rows, "rows", ["table_name"])
        rows = rows.unionByName(legacy_rows)
        sheet_summaries = sheet_summaries.unionByName(
            _summarize_sheet_versions(legacy_rows, "batch")
        )
    return rows, sheet_summaries


def _read_loads(load_log: BatchLog, run_ids: list[int]) -> DataFrame:
    """Read the given loads. Older loads lack `is_valid` partitions and need a separate scan."""
    # Scan the initial bulk load separately: combined with the many small files of later loads,
    # it would get only a few tasks.
    bulk_ids = run_ids[:1]
    incremental_ids = run_ids[1:]
    partitioned_ids = [
        run_id
        for run_id in incremental_ids
        if load_log.has_folder(run_id, "is_valid=true", "is_valid=false")
    ]
    unpartitioned_ids = sorted(set(incremental_ids).difference(partitioned_ids))
    return reduce(
        DataFrame.union,
        map(
            load_log.read_batches,
            [bulk_ids, *filter(None, [partitioned_ids, unpartitioned_ids])],
        ),
    )
