"""Streaming jobs that process files as they land in a zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from snaplake.functions.paths import (
    CONVERTED_PREFIX,
    PROCESSED_PREFIX,
    is_workbook,
    parquet_key,
    extract_partition_path,
    spare_parquet_key,
    extract_top_folder,
)
from snaplake.operators.skew import splittable_join
from snaplake.plans.ingest.conversion import (
    CONVERSION_LOG_FIELDS,
    convert_files,
    may_have_key_collision,
)
from snaplake.sinks.batches import BatchLog, KeyedTable
from snaplake.sources.workbooks import (
    data_rows,
    filter_sheets_with_data,
    decode_workbooks,
)
from snaplake.sources.zones import get_latest_version_ids, repartition_versions
from snaplake.streaming.job import StreamJob
from snaplake.workspace import materialize

_VERSION_KEY = ["path", "version_id"]


class CsvConversion(StreamJob):
    """Converts CSV files to Parquet, logs each outcome, and maintains totals per dataset and day."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = BatchLog(spark, f"{root}/conversions", CONVERSION_LOG_FIELDS)
        totals_schema = (
            "dataset string, partition string, converted_files bigint, failed_files bigint, "
            "row_count bigint"
        )
        self.totals = KeyedTable(
            spark, f"{root}/totals", totals_schema, ["dataset", "partition"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # A colliding path may arrive in any later batch, so paths at risk use the fallback key.
        output_key = when(
            may_have_key_collision(), spare_parquet_key("path")
        ).otherwise(parquet_key("path"))
        outcomes = self.log.append(
            convert_files(batch, f"{self.root}/{CONVERTED_PREFIX}", output_key),
            batch_id,
        )
        is_converted = col("status") == "converted"
        counts = outcomes.select(
            extract_top_folder().alias("dataset"),
            coalesce(extract_partition_path(), lit("undated")).alias("partition"),
            is_converted.cast("long").alias("converted_files"),
            (~is_converted).cast("long").alias("failed_files"),
            coalesce("row_count", lit(0)).alias("row_count"),
        )
        self.totals.add(counts.dropna(subset="dataset"), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class WorkbookIngest(StreamJob):
    """Ingests the rows of each workbook's latest readable version into the processed zone.

    A version's rows are written first, then committed by upserting one row into a small table of
    active versions. All sheets of a workbook therefore update atomically, and no other workbook's
    rows are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        version_fields = "path string, version_id bigint"
        rows_schema = (
            f"{version_fields}, source string, sheet string, header array<string>, row_idx bigint, "
            "cells array<string>"
        )
        self.stored_rows = BatchLog(
            spark, f"{root}/{PROCESSED_PREFIX}rows", rows_schema
        )
        versions_schema = f"{version_fields}, modified_at timestamp, stored_in bigint"
        self.in_force = KeyedTable(
            spark, f"{root}/{PROCESSED_PREFIX}versions", versions_schema, ["path"]
        )
        self.unreadable = BatchLog(
            spark, f"{root}/unreadable", f"{version_fields}, error string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_workbook())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Decode superseded and late uploads too, so the error log does not depend on batching.
        blocks = materialize(decode_workbooks(repartition_versions(batch)), "blocks")
        is_readable = col("error").isNull()
        self.unreadable.append(blocks.filter(~is_readable), batch_id)

        version_order = struct("modified_at", "version_id")
        active_versions = self.in_force.read(before=batch_id).select(
            "path", version_order.alias("current")
        )
        latest_versions = get_latest_version_ids(blocks.filter(is_readable)).join(
            active_versions, "path", "left"
        )
        updates = latest_versions.filter(
            col("current").isNull() | (version_order > col("current"))
        )
        updates = materialize(
            updates.withColumn("stored_in", lit(batch_id).cast("long")), "newer"
        )
        sheets = splittable_join(
            filter_sheets_with_data(blocks), updates, _VERSION_KEY, "left_semi"
        )
        self.stored_rows.append(
            data_rows(sheets, *_VERSION_KEY, "source", "sheet", "header"), batch_id
        )
        self.in_force.upsert(updates, batch_id)

    def rows(self) -> DataFrame:
        """Return the data rows of all active versions, reading only the batches that hold them."""
        active_versions = self.in_force.read()
        batch_ids = [
            row.stored_in
            for row in active_versions.select("stored_in").distinct().collect()
        ]
        rows = self.stored_rows.read_batches(batch_ids).drop("batch")
        return splittable_join(rows, active_versions, _VERSION_KEY, "left_semi")

    def result(self) -> DataFrame:
        by_sheet = self.rows().groupBy("source", "sheet", "version_id")
        return by_sheet.agg(count("*").alias("data_rows"))
