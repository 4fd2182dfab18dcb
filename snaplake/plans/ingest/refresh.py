"""Scheduled refresh: load raw workbooks into the processed and curated zones, catalogs and audit.

A *dataset* is a top-level folder of the raw zone. Each becomes one curated table with cell values
stored as strings, so text in a numeric column can never cause a type conflict with earlier
partitions. The audit records each sheet's inferred types, which `schema_changes` uses to report
column type changes.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    format_string,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from snaplake.functions.csv_format import format_record
from snaplake.functions.days import (
    DATE_PARTITION_COLUMNS,
    date_to_partition_columns,
    is_on_date,
    partition_folder,
    format_partition_path,
)
from snaplake.functions.headers import column_names
from snaplake.functions.paths import (
    PROCESSED_PREFIX,
    escape_file_name,
    is_workbook,
    extract_partition_path,
    extract_top_folder,
)
from snaplake.functions.value_types import common_type_column, infer_value_kind
from snaplake.operators.layout import collect_table_columns, pivot_to_columns
from snaplake.operators.quality import AUDIT_COUNTER_COLUMNS, compute_audit_counters
from snaplake.operators.schemas import COLUMN_KEYS, PARTITION_KEYS
from snaplake.operators.sheets import SHEET_KEYS, format_csv_chunks
from snaplake.operators.skew import splittable_join
from snaplake.plans.catalog.crawlers import record_csv_tables
from snaplake.plans.catalog.store import Catalog
from snaplake.plans.ingest.screening import validate_workbooks
from snaplake.plans.loads.jobs import AUDIT_PATH, VALIDATION_REPORTS_PATH
from snaplake.plans.reports.monitoring import AUDIT_VIEW, AUDIT_VIEW_COLUMNS
from snaplake.sinks.daily import DailyTable
from snaplake.sinks.files import write_text_files
from snaplake.sinks.registry import (
    DATABASE,
    create_database,
    register_table,
    register_view,
    to_table_name,
)
from snaplake.sinks.retired import update_tombstones
from snaplake.sinks.versioned import VersionedTable
from snaplake.sources.sidecars import SIDECAR_FILENAME
from snaplake.sources.tables import SCHEMAS
from snaplake.sources.workbooks import unreadable
from snaplake.sources.zones import get_latest_version_ids, select_versions
from snaplake.workspace import materialize, run_concurrently

# Dataset for workbooks at the root of the raw zone.
DEFAULT_DATASET = "Unfiled"

_WRITTEN_SHEETS_SCHEMA = "source string, sheet string, digest bigint"


@dataclass(frozen=True)
class Lake:
    """Output locations of a refresh. `logs` holds the validation reports, audit and catalogs."""

    processed: str
    curated: str
    logs: str
    database: str = DATABASE

    @classmethod
    def under(cls, root: str, database: str = DATABASE) -> "Lake":
        """Create a `Lake` with the default directory layout under `root`."""
        return cls(f"{root}/processed", f"{root}/curated", f"{root}/logs", database)


def refresh_lake(
    raw_zone: DataFrame, lake: Lake, run_at: datetime, salt: str
) -> DataFrame:
    """Load the workbooks as of `run_at` into that UTC day's snapshot and return its audit.

    A failing step raises, so later steps do not run. Every step overwrites its previous output for
    the day, so an interrupted run is safe to retry. The audit is written last and marks the run as
    complete.
    """
    run_at = to_utc(run_at)
    latest_versions = get_uploads_as_of(raw_zone, run_at)
    rows = validate_workbooks(
        select_versions(raw_zone, latest_versions),
        salt,
        "path",
        *table_and_partition_columns(run_at),
    )
    rows = materialize(rows, "screened", partition_by=["table_name"])
    versions_without_rows = latest_versions.join(
        rows.select("path").distinct(), "path", "left_anti"
    )
    failures = unreadable(select_versions(raw_zone, versions_without_rows))
    sheet_summaries = summarize_sheets(rows).withColumn(
        "digest", lit(None).cast("long")
    )
    return publish_day(rows, sheet_summaries, failures, lake, run_at)


def to_utc(run_at: datetime) -> datetime:
    """Convert a timezone-aware run time to UTC, the time zone that defines snapshot dates."""
    if run_at.tzinfo is None:
        raise ValueError("The run time needs a time zone")
    return run_at.astimezone(UTC)


def get_uploads_as_of(raw_zone: DataFrame, run_at: datetime) -> DataFrame:
    """Return the latest version ID of each workbook as of `run_at`."""
    return get_latest_version_ids(
        raw_zone.filter(is_workbook() & (col("modified_at") <= run_at))
    )


def publish_day(
    rows: DataFrame,
    sheet_summaries: DataFrame,
    failures: DataFrame,
    lake: Lake,
    run_at: datetime,
    stored_by: str | None = None,
) -> DataFrame:
    """Publish validated rows to the zones and catalogs as the snapshot for the run date.

    `rows` must include `table_and_partition_columns`, and `sheet_summaries` is their
    `summarize_sheets` output. Processed files already written for the day with the same `digest`
    are skipped; a sheet with a null digest is always written. If `rows` is partitioned on disk by
    the `stored_by` column, which `sheet_summaries` must also have, writing the processed files
    scans only the partitions that contain pending sheets.
    """
    spark, day = rows.sparkSession, run_at.date()
    audit = materialize(_build_audit(sheet_summaries, run_at), "audit")

    valid_rows = rows.filter("is_valid")
    _write_processed(valid_rows, audit, lake, day, stored_by)

    catalog = Catalog(spark, f"{lake.logs}/catalog/curated")
    headers = materialize(_get_distinct_headers(audit), "headers")
    columns = collect_table_columns(headers, "table_name").withColumn(
        "observed_type", lit("string")
    )
    tables = _merge_table_layouts(headers, columns, catalog.columns()).collect()
    schemas = _write_curated(valid_rows, tables, lake, day)

    create_database(spark, lake.database, lake.curated)
    has_rejects = any(table.rejected_rows for table in tables)
    _write_daily_log(
        lake,
        VALIDATION_REPORTS_PATH,
        _select_rejected_rows(rows),
        day,
        may_be_empty=not has_rejects,
    )
    _write_daily_log(
        lake,
        "unreadable",
        failures.select("*", *date_to_partition_columns(lit(day))),
        day,
    )

    csv_files = headers.select(
        "path", column_names(col("column_names")).alias("column_names")
    )
    record_csv_tables(
        csv_files, Catalog(spark, f"{lake.logs}/catalog/processed"), lake.database
    )

    def register_curated_table(name: str) -> None:
        register_table(
            spark, lake.database, name, f"{lake.curated}/{name}", schemas[name], day
        )

    catalog.record(columns, headers.select(*PARTITION_KEYS).distinct())
    run_concurrently(spark, (partial(register_curated_table, name) for name in schemas))

    audit_runs = _to_audit_runs(audit)
    _write_daily_log(
        lake,
        AUDIT_PATH,
        audit_runs,
        day,
        may_be_empty=not any(table.total_rows for table in tables),
    )
    register_view(
        spark, lake.database, AUDIT_VIEW, f"log_{AUDIT_PATH}", AUDIT_VIEW_COLUMNS
    )
    return audit_runs


def _write_daily_log(
    lake: Lake, folder: str, entries: DataFrame, day: date, may_be_empty: bool = True
) -> None:
    """Overwrite the day's partition of a log table and register the table as 'log_<folder>'.

    With `may_be_empty`, `entries` is scanned again to check whether the partition must be cleared.
    """
    table = DailyTable(entries.sparkSession, f"{lake.logs}/{folder}")
    table.replace_days(entries, [day] if may_be_empty else [])
    table_name = "log_" + folder.replace("-", "_")
    register_table(
        table.spark, lake.database, table_name, table.root, entries.schema, day
    )


def _select_rejected_rows(rows: DataFrame) -> DataFrame:
    reasons = col("failed_rules").alias("reasons")
    rejected_rows = rows.filter(~col("is_valid"))
    return rejected_rows.select(
        *SHEET_KEYS,
        "row_idx",
        "column_names",
        "cells",
        reasons,
        *DATE_PARTITION_COLUMNS,
    )


def dataset_table_name() -> Column:
    """Return a `table_name` column derived from the dataset folder in `path`."""
    return to_table_name(coalesce(extract_top_folder(), lit(DEFAULT_DATASET))).alias(
        "table_name"
    )


def table_and_partition_columns(run_at: datetime) -> list[Column]:
    """Return the `dataset_table_name` column and the partition columns for the run date."""
    return [dataset_table_name(), *date_to_partition_columns(lit(run_at.date()))]


def summarize_sheets(rows: DataFrame, *columns: str) -> DataFrame:
    """Compute each sheet's audit counters, plus a `digest` and per-column `kinds` of valid rows."""
    cells = rows.filter("is_valid")
    cells = cells.select(
        *SHEET_KEYS, "row_idx", posexplode("cells").alias("at", "cell")
    )
    column_stats = cells.groupBy(*SHEET_KEYS, "at").agg(
        bit_or(infer_value_kind(col("cell"))).alias("kind"),
        bit_xor(xxhash64("row_idx", "at", "cell")).alias("digest"),
    )
    kinds_by_position = map_from_entries(collect_list(struct("at", "kind"))).alias(
        "kinds"
    )
    sheet_stats = column_stats.groupBy(*SHEET_KEYS).agg(
        kinds_by_position, bit_xor("digest").alias("digest")
    )
    counters = compute_audit_counters(
        rows, [*SHEET_KEYS, *columns, "table_name", "path", "column_names"]
    )
    return counters.join(sheet_stats, SHEET_KEYS, "left")


def _build_audit(sheet_summaries: DataFrame, run_at: datetime) -> DataFrame:
    with_run_date = sheet_summaries.select(
        "*", *date_to_partition_columns(lit(run_at.date()))
    )
    processed_at = lit(f"{run_at:%Y-%m-%dT%H:%M:%S}")
    return with_run_date.withColumns(
        {"partition": format_partition_path(), "processed_at": processed_at}
    )


def _to_audit_runs(audit: DataFrame) -> DataFrame:
    """Project the audit to the schema that the quality reports expect."""

    def describe_column(name: Column, index: Column) -> Column:
        kinds = coalesce(try_element_at("kinds", index), lit(0))
        return struct(name.alias("name"), common_type_column(kinds).alias("type"))

    columns = transform("column_names", describe_column)
    return audit.select(
        *SHEET_KEYS,
        "processed_at",
        "partition",
        *AUDIT_COUNTER_COLUMNS,
        columns.alias("sheet_columns"),
        *DATE_PARTITION_COLUMNS,
    )


def _file_key_columns() -> list[Column]:
    """Return `key` columns for a sheet's CSV file and sidecar, both in '<source>/<sheet>/<day>'."""
    dataset_prefix = when(col("source").contains("/"), "").otherwise(
        f"{DEFAULT_DATASET}/"
    )
    folder = format_string(
        "%s%s/%s/%s/",
        dataset_prefix,
        "source",
        escape_file_name("sheet"),
        format_partition_path(),
    )
    file_names = concat(escape_file_name("sheet"), lit(".csv")), lit(SIDECAR_FILENAME)
    return [concat(folder, file_name).alias("key") for file_name in file_names]


def _write_processed(
    valid_rows: DataFrame,
    audit: DataFrame,
    lake: Lake,
    day: date,
    stored_by: str | None,
) -> None:
    """Write the day's missing or changed files and tombstone stale files from earlier runs.

    A sheet is removed from the day's checkpoint before its files are modified, and added back once
    they are written. This keeps the checkpoint consistent no matter where a run fails or which run
    comes next.
    """
    spark, (csv_key, sidecar_key) = audit.sparkSession, _file_key_columns()
    checkpoint = VersionedTable(
        spark, f"{lake.logs}/written/{partition_folder(day)}", _WRITTEN_SHEETS_SCHEMA
    )
    written_sheets, pending_sheets = checkpoint.read(), audit
    if checkpoint.location():
        written_sheets = checkpoint.replace(
            written_sheets.join(audit, written_sheets.columns, "left_semi")
        )
        pending_sheets = materialize(
            audit.join(written_sheets, SHEET_KEYS, "left_anti"), "unwritten"
        )
        if stored_by:
            partition_values = [
                row[stored_by]
                for row in pending_sheets.select(stored_by).distinct().collect()
            ]
            valid_rows = valid_rows.filter(col(stored_by).isin(partition_values))
        valid_rows = splittable_join(
            valid_rows, pending_sheets.select(*SHEET_KEYS), SHEET_KEYS, "left_semi"
        )

    first_part = lit(-1).alias("part")
    header = col("column_names")
    header_chunks = pending_sheets.select(
        csv_key,
        first_part,
        format_record(header).alias("text"),
        *written_sheets.columns,
    )
    data_chunks = format_csv_chunks(
        valid_rows, *SHEET_KEYS, *DATE_PARTITION_COLUMNS
    ).select(csv_key, "part", "text")
    sidecars = _to_audit_runs(pending_sheets).select(
        sidecar_key, first_part, to_json(struct("*"))
    )
    chunks = header_chunks.unionByName(
        data_chunks.union(sidecars), allowMissingColumns=True
    )

    receipts = write_text_files(chunks, lake.processed).dropna(subset="source")
    checkpoint.replace(receipts.select(written_sheets.columns).union(written_sheets))
    if (audit_table := DailyTable(spark, f"{lake.logs}/{AUDIT_PATH}")).exists(day):
        previous_audit = audit_table.read(SCHEMAS["audit_runs"]).filter(is_on_date(day))
        file_keys = explode(array(csv_key, sidecar_key)).alias("key")
        update_tombstones(
            lake.processed, previous_audit.select(file_keys), audit.select(file_keys)
        )


def _get_distinct_headers(audit: DataFrame) -> DataFrame:
    """Return each dataset's distinct `column_names`, with counters and a sample CSV `path`."""
    files = audit.withColumn(
        "path", concat(lit(PROCESSED_PREFIX), _file_key_columns()[0])
    )
    location_columns = extract_top_folder().alias(
        "dataset"
    ), extract_partition_path().alias("partition")
    grouped_files = files.groupBy(*PARTITION_KEYS, *location_columns, "column_names")
    return grouped_files.agg(F.min("path").alias("path"), *_sum_counters())


def _sum_counters() -> list[Column]:
    return [F.sum(name).alias(name) for name in AUDIT_COUNTER_COLUMNS]


def _merge_table_layouts(
    headers: DataFrame, observed_columns: DataFrame, registered_columns: DataFrame
) -> DataFrame:
    """Return each table's counters for this run and its column `layout` merged across all runs."""
    columns = observed_columns.select(*COLUMN_KEYS).union(
        registered_columns.select(*COLUMN_KEYS)
    )
    entries = headers.select("table_name", *AUDIT_COUNTER_COLUMNS).unionByName(
        columns, allowMissingColumns=True
    )
    layout = sort_array(collect_set("column_name")).alias("layout")
    return entries.groupBy("table_name").agg(layout, *_sum_counters())


def _write_curated(
    valid_rows: DataFrame, tables: list[Row], lake: Lake, day: date
) -> dict[str, StructType]:
    """Overwrite the day's partition in each dataset's table, even if it has no workbooks left."""

    def write_table(table: Row) -> tuple[str, StructType]:
        name = table.table_name
        days_to_clear = [] if table.valid_rows else [day]
        rows = pivot_to_columns(
            valid_rows.filter(col("table_name") == name), "cells", table.layout
        )
        DailyTable(rows.sparkSession, f"{lake.curated}/{name}").replace_days(
            rows, days_to_clear
        )
        return name, rows.schema

    return dict(
        run_concurrently(
            valid_rows.sparkSession, (partial(write_table, table) for table in tables)
        )
    )
