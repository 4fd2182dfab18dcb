"""Schemas and readers for the lake's standard tables.

Each table is stored at `<data_dir>/<name>.parquet`, as a single file or a directory, optionally
partitioned by day. Schemas are explicit because inference would read 'month=06' as the integer 6.
"""

from pyspark.sql import DataFrame, SparkSession

DAY_FIELDS = "year string, month string, day string"
MEMBER_FIELDS = "names string, skill_set string, domain string, doj string"

_FILE_FIELDS = "path string, modified_at timestamp, size_bytes bigint"
_COLUMN_LIST_TYPE = "array<struct<name: string, type: string>>"

SCHEMAS = {
    # The team roster and the service list. Each daily partition is a full snapshot.
    "roster": f"s_no bigint, {MEMBER_FIELDS}, source string, sheet string, {DAY_FIELDS}",
    "services": f"category string, service_name string, {DAY_FIELDS}",
    # Raw roster rows as read by load runs, before validation.
    "roster_feed": (
        "row_id bigint, source string, sheet string, processed_at timestamp, "
        f"received_at timestamp, s_no string, {MEMBER_FIELDS}"
    ),
    # Audit log with one row per load run and sheet.
    "audit_runs": (
        "source string, sheet string, processed_at string, partition string, total_rows bigint, "
        "valid_rows bigint, rejected_rows bigint, duplicates_removed bigint, "
        f"sheet_columns {_COLUMN_LIST_TYPE}, {DAY_FIELDS}"
    ),
    # The three zones, one row per file. The raw zone keeps every version of a path.
    "raw_files": f"version_id bigint, {_FILE_FIELDS}, content binary",
    "processed_files": f"{_FILE_FIELDS}, content binary",
    "curated_files": f"{_FILE_FIELDS}, file_columns {_COLUMN_LIST_TYPE}",
    # Sheets decoded into rows of string cell values.
    "sheet_rows": "source string, sheet string, row_idx bigint, cells array<string>",
    # Catalog metadata registered by crawls, and bookmarks of ingestion attempts.
    "catalog_columns": "table_name string, column_name string, column_idx int, data_type string",
    "catalog_partitions": f"table_name string, {DAY_FIELDS}, registered_at timestamp",
    "ingest_bookmarks": f"{_FILE_FIELDS}, status string, processed_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a standard table as a stream, picking up Parquet files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob, and only a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
