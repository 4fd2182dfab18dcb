"""Incremental ingestion, using bookmarks that log the attempts of previous runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    lit,
    pmod,
    when,
)

from snaplake.filesystem import exists
from snaplake.functions.paths import is_workbook
from snaplake.operators.skew import splittable_join
from snaplake.plans.ingest.export import (
    get_export_manifest,
    commit_export_manifest,
    write_sheets,
)
from snaplake.sinks.versioned import overwrite_versioned_table
from snaplake.sources.tables import SCHEMAS
from snaplake.sources.workbooks import decode_workbooks
from snaplake.sources.zones import get_latest_version_ids, select_versions
from snaplake.workspace import create_empty_df, materialize

INSTALMENT_BYTES = 1024**4


def read_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logged ingestion attempts, or return an empty DataFrame if the folder is missing."""
    schema = SCHEMAS["ingest_bookmarks"]
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder)


def _join_uploads_with_attempts(raw_zone: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Return each uploaded or bookmarked path with its latest version and that version's attempts.

    For paths no longer in the raw zone, all attempts are included.
    """
    uploads = get_latest_version_ids(raw_zone.filter(is_workbook()))
    attempts = bookmarks.filter(is_workbook()).withColumnsRenamed(
        {"modified_at": "seen_modified_at", "size_bytes": "seen_size_bytes"}
    )
    is_relevant = col("version_id").isNull() | (
        col("seen_modified_at") == col("modified_at")
    )
    is_written = is_relevant & (col("status") == "written")
    attempted_at = when(is_relevant, col("processed_at"))
    attempt_stats = splittable_join(attempts, uploads, ["path"], "left").groupBy("path")
    attempt_stats = attempt_stats.agg(
        bool_or(is_written & (col("seen_size_bytes") == col("size_bytes"))).alias(
            "done"
        ),
        bool_or(is_written).alias("written"),
        bool_or(is_relevant & (col("status") == "failed")).alias("failed"),
        count_distinct(attempted_at).alias("attempts"),
        F.max(attempted_at).alias("last_attempt_at"),
    )
    return uploads.join(attempt_stats, "path", "full")


def find_pending_uploads(
    raw_zone: DataFrame, bookmarks: DataFrame, full_reload: bool = False
) -> DataFrame:
    """Return the latest versions that need to be ingested, with the `reason` each is pending."""
    reason = (
        when(col("done"), "reload" if full_reload else None)
        .when(col("attempts").isNull(), "new")
        .when(col("attempts") > 0, "retry")
        .otherwise("changed")
    )
    uploads = _join_uploads_with_attempts(raw_zone, bookmarks).select(
        "path", "version_id", "modified_at", "size_bytes", reason.alias("reason")
    )
    return uploads.dropna(subset=["version_id", "reason"])


def ingest_pending(
    raw_zone: DataFrame,
    processed_zone: str,
    bookmark_folder: str,
    earlier_bookmarks: DataFrame | None = None,
    full_reload: bool = False,
) -> DataFrame:
    """Write the sheets of all pending workbooks as CSV, and return the outcome per workbook.

    A large backlog is processed in batches. Each batch is bookmarked only after all its files are
    written, so an interrupted run loses at most one batch. Sheets use the same keys and manifest
    as a full export, but never overwrite another workbook's output.
    """
    bookmarks = read_bookmarks(raw_zone.sparkSession, bookmark_folder)
    if earlier_bookmarks is not None:
        bookmarks = bookmarks.unionByName(earlier_bookmarks)
    pending = materialize(
        find_pending_uploads(raw_zone, bookmarks, full_reload), "pending"
    )
    num_batches = (
        1 + (pending.agg(F.sum("size_bytes")).first()[0] or 0) // INSTALMENT_BYTES
    )
    assigned_batch = pmod(F.hash("path"), lit(num_batches))

    outcomes = []
    for batch_id in range(num_batches):
        batch_outcomes = _write_sheets(
            raw_zone, pending.filter(assigned_batch == batch_id), processed_zone
        )
        attempts = batch_outcomes.withColumn("processed_at", current_timestamp())
        attempts.select(*bookmarks.columns).write.parquet(
            bookmark_folder, mode="append"
        )
        outcomes.append(batch_outcomes.drop("modified_at", "size_bytes"))
    return reduce(DataFrame.union, outcomes)


def _write_sheets(
    raw_zone: DataFrame, uploads: DataFrame, processed_zone: str
) -> DataFrame:
    """Write the uploads' sheets, update the export manifest and return each upload's outcome."""
    manifest = get_export_manifest(raw_zone.sparkSession, processed_zone)
    retained_entries = manifest.read().join(uploads, "path", "left_anti")
    blocks = decode_workbooks(select_versions(raw_zone, uploads))
    write_results = materialize(
        write_sheets(blocks, processed_zone, retained_entries), "receipts"
    )
    commit_export_manifest(write_results.unionByName(retained_entries), processed_zone)
    sheets = uploads.join(
        write_results.select("path", "error", "csv_rows"), "path", "left"
    )
    outcomes = sheets.groupBy(*uploads.columns).agg(
        when(count("error") > 0, "failed").otherwise("written").alias("status"),
        count("csv_rows").cast("int").alias("sheets_written"),
        coalesce(F.sum(col("csv_rows") - 1), lit(0)).alias("data_rows"),
    )
    return materialize(outcomes, "outcomes")


def write_manifest(raw_zone: DataFrame, bookmarks: DataFrame, folder: str) -> DataFrame:
    """Write each workbook's status to `workbooks` and the file counts per status to `totals`."""
    status = (
        when(col("version_id").isNull(), "gone")
        .when(col("written"), "written")
        .when(col("failed"), "failed")
        .otherwise("pending")
    )
    manifest = _join_uploads_with_attempts(raw_zone, bookmarks).fillna(0, "attempts")
    manifest = manifest.select(
        "path", "version_id", status.alias("status"), "attempts", "last_attempt_at"
    )
    stored_manifest = overwrite_versioned_table(manifest, f"{folder}/workbooks")
    overwrite_versioned_table(
        stored_manifest.groupBy("status").agg(count("*").alias("files")),
        f"{folder}/totals",
    )
    return stored_manifest
