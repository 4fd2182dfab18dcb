"""Export sheets to the processed zone, one CSV file per sheet."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    desc_nulls_first,
    greatest,
    lit,
    rank,
    size,
    transform,
    when,
)

from snaplake.functions.arrays import pad_array
from snaplake.functions.csv_format import format_record
from snaplake.functions.paths import (
    MANIFEST_DIR,
    PROCESSED_PREFIX,
    is_workbook,
    unique_sheet_key,
    parquet_key,
    sheet_export_key,
    strip_zone_prefix,
)
from snaplake.operators.sheets import (
    SHEET_KEYS,
    format_csv_chunks,
    drop_titles_and_empty_sheets,
)
from snaplake.operators.skew import splittable_join
from snaplake.sinks.files import repartition_by_file_key, write_text_files
from snaplake.sinks.retired import update_tombstones
from snaplake.sinks.versioned import VersionedTable, overwrite_versioned_table
from snaplake.sources.workbooks import decode_workbooks, with_headers
from snaplake.sources.zones import get_latest_versions
from snaplake.workspace import materialize

RECEIPT_SCHEMA = (
    "dest_key string, path string, sheet string, csv_rows bigint, csv_columns int, error string, "
    "size_bytes bigint, sha256 string"
)


def format_block_as_csv() -> Column:
    """Format a block's rows, from the header onward, as a CSV `text` column (null if no data)."""
    header_offset = greatest(col("header_idx") - col("first_row_idx"), lit(0)).cast(
        "int"
    )
    rows = F.slice("rows", header_offset + 1, size("rows"))
    records = transform(
        rows, lambda cells: format_record(pad_array(cells, col("width")))
    )
    return when(col("data_rows") > 0, array_join(records, "")).alias("text")


def export_workbooks(
    raw_zone: DataFrame, processed_zone: str, fail_fast: bool = False
) -> DataFrame:
    """Export the non-empty sheets of each workbook's latest version and return the manifest.

    An unreadable workbook gets a manifest row with its `error`; with `fail_fast`, it fails the job
    before anything is written. When sheets collide on `dest_key`, only the last one by path and
    sheet index is written.
    """
    blocks = decode_workbooks(
        get_latest_versions(raw_zone.filter(is_workbook())), fail_fast
    )
    return commit_export_manifest(write_sheets(blocks, processed_zone), processed_zone)


def get_export_manifest(spark: SparkSession, processed_zone: str) -> VersionedTable:
    """Return the zone's manifest table, with receipts for active sheets and failed workbooks."""
    return VersionedTable(spark, f"{processed_zone}/{MANIFEST_DIR}", RECEIPT_SCHEMA)


def commit_export_manifest(receipts: DataFrame, processed_zone: str) -> DataFrame:
    """Tombstone files listed only in the previous manifest, then replace it with `receipts`."""
    manifest = get_export_manifest(receipts.sparkSession, processed_zone)
    if manifest.location():
        receipts = materialize(receipts, "receipts")
        update_tombstones(
            processed_zone,
            _select_file_keys(manifest.read()),
            _select_file_keys(receipts),
        )
    return manifest.replace(receipts)


def write_sheets(
    blocks: DataFrame, processed_zone: str, existing_receipts: DataFrame | None = None
) -> DataFrame:
    """Write each sheet as CSV and return a `RECEIPT_SCHEMA` row per sheet.

    The write is lazy: files are written when the result is evaluated. When sheets collide on
    `sheet_export_key`, the last one by path and sheet index keeps the key and the others are
    dropped. If `existing_receipts` is given, nothing is dropped or overwritten: a sheet whose key
    is already in use falls back to its `unique_sheet_key`.
    """
    blocks = with_headers(blocks).filter(
        (col("data_rows") > 0) | col("error").isNotNull()
    )
    dest_key = sheet_export_key("source", "sheet")
    chunks = blocks.select(
        coalesce(strip_zone_prefix(PROCESSED_PREFIX, dest_key), "path").alias("key"),
        col("first_row_idx").alias("part"),
        format_block_as_csv(),
        dest_key.alias("dest_key"),
        "path",
        *SHEET_KEYS,
        "sheet_idx",
        (col("height") - col("header_idx")).alias("csv_rows"),
        col("width").alias("csv_columns"),
        "error",
    )
    if existing_receipts is not None:
        chunks = chunks.unionByName(
            _select_file_keys(existing_receipts), allowMissingColumns=True
        )
    key_window = Window.partitionBy("key").orderBy(
        desc_nulls_first("path"), desc("sheet_idx")
    )
    chunks = repartition_by_file_key(chunks).withColumn(
        "wins", rank().over(key_window) == 1
    )
    if existing_receipts is None:
        chunks = chunks.filter("wins")
    else:
        fallback_keys = {
            "key": unique_sheet_key(),
            "dest_key": concat(lit(PROCESSED_PREFIX), unique_sheet_key()),
        }
        resolved_keys = {
            name: when(col("wins"), col(name)).otherwise(fallback_keys[name])
            for name in fallback_keys
        }
        chunks = chunks.dropna(subset="path").withColumns(resolved_keys)
    chunks = chunks.drop("wins", "source", "sheet_idx")
    return write_text_files(chunks, processed_zone, gathered=True).drop("key")


def _select_file_keys(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        strip_zone_prefix(PROCESSED_PREFIX, "dest_key").alias("key")
    ).dropna()


def export_sheets(sheet_rows: DataFrame, processed_zone: str) -> DataFrame:
    """Write each decoded sheet to its `unique_sheet_key`; return `records`, `size_bytes`, `sha256`.

    A large sheet is formatted in parallel. Its writer task only appends and hashes the chunks.
    """
    chunks = repartition_by_file_key(
        format_csv_chunks(drop_titles_and_empty_sheets(sheet_rows), *SHEET_KEYS).select(
            "*", unique_sheet_key()
        )
    )
    chunks = chunks.withColumn(
        "records", F.sum("records").over(Window.partitionBy("key"))
    )
    receipts = write_text_files(chunks, processed_zone, gathered=True)
    return overwrite_versioned_table(receipts, f"{processed_zone}/{MANIFEST_DIR}").drop(
        "key"
    )


def route_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return each sheet's CSV and Parquet keys. `sheets_on_key` > 1 indicates an overwrite."""
    routes = (
        sheet_rows.select(*SHEET_KEYS)
        .distinct()
        .withColumn("csv_key", sheet_export_key(*SHEET_KEYS))
    )
    key_counts = routes.groupBy("csv_key").agg(count("*").alias("sheets_on_key"))
    return splittable_join(routes, key_counts, ["csv_key"]).select(
        *SHEET_KEYS,
        "csv_key",
        parquet_key("csv_key").alias("parquet_key"),
        "sheets_on_key",
    )
