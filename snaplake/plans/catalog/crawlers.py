"""Crawlers that sync a catalog with the files in a zone."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, lit

from snaplake.functions.days import DATE_PARTITION_COLUMNS, parse_partition_path
from snaplake.functions.paths import (
    CURATED_PREFIX,
    is_csv,
    extract_partition_path,
    extract_top_folder,
)
from snaplake.operators.schemas import COLUMN_KEYS, PARTITION_KEYS, infer_table_columns
from snaplake.plans.catalog.store import Catalog
from snaplake.plans.catalog.views import register_csv_views
from snaplake.sinks.daily import DailyTable, repartition_by_day
from snaplake.sinks.registry import DATABASE, create_database, register_table
from snaplake.sources.csv_files import read_csv_headers
from snaplake.workspace import materialize, run_concurrently


def filter_data_files(curated_zone: DataFrame) -> DataFrame:
    """Return the data files of curated tables with their `table_name`, excluding JSON sidecars."""
    path = col("path")
    files = curated_zone.filter(
        path.startswith(CURATED_PREFIX) & ~path.endswith(".json")
    )
    return files.withColumn("table_name", extract_top_folder()).dropna(
        subset="table_name"
    )


def summarize_day_partitions(files: DataFrame) -> DataFrame:
    """Materialize `files` and `total_bytes` per table and day from `filter_data_files` output."""
    partition = extract_partition_path(directly_in_table=True).alias("partition")
    partition_stats = files.groupBy("table_name", partition).agg(
        count("*").alias("files"), F.sum("size_bytes").alias("total_bytes")
    )
    materialized = materialize(partition_stats, "folders")
    return materialized.select("*", *parse_partition_path("partition")).drop(
        "partition"
    )


def sync_partitions(curated_zone: DataFrame, catalog: Catalog) -> DataFrame:
    """Register new partitions and list every partition as 'kept' or 'added', with file totals."""
    merged = catalog.add_partitions(
        summarize_day_partitions(filter_data_files(curated_zone))
    )
    return merged.select(*PARTITION_KEYS, "action", "files", "total_bytes").fillna(0)


def crawl_curated(curated_zone: DataFrame, catalog: Catalog) -> DataFrame:
    """Register new tables, columns and partitions, log deletions, and return column statuses."""
    files = filter_data_files(curated_zone)

    def crawl_columns() -> DataFrame:
        return catalog.add_columns(materialize(infer_table_columns(files), "columns"))

    def crawl_partitions() -> None:
        partitions = summarize_day_partitions(files)
        catalog.add_partitions(partitions)
        catalog.log_deletions(partitions)

    return run_concurrently(catalog.spark, [crawl_columns, crawl_partitions])[0]


def crawl_processed(
    processed_zone: DataFrame, catalog: Catalog, database: str = DATABASE
) -> DataFrame:
    """Register each dataset directory as a table and return file and partition counts per column.

    Only headers are read. The data is made queryable through `register_csv_views`.
    """
    csv_files = processed_zone.filter(is_csv() & extract_top_folder().isNotNull())
    columns = record_csv_tables(read_csv_headers(csv_files), catalog, database)
    register_csv_views(csv_files, catalog.columns(), database)
    return columns.groupBy(col("table_name").alias("dataset"), "column_name").agg(
        F.sum("files").alias("files"),
        count("partition").alias("partitions"),
        F.min("partition").alias("first_partition"),
        F.max("partition").alias("last_partition"),
    )


def record_csv_tables(headers: DataFrame, catalog: Catalog, database: str) -> DataFrame:
    """Register one all-string table per dataset from each CSV file's `path` and `column_names`.

    Returns the number of `files` for each `table_name`, `column_name` and `partition`.
    """
    file_columns = headers.select(
        extract_top_folder().alias("table_name"),
        extract_partition_path().alias("partition"),
        "column_names",
    ).withColumn("column_name", explode(array_distinct("column_names")))
    file_counts = file_columns.groupBy(*COLUMN_KEYS, "partition").agg(
        count("*").alias("files")
    )
    file_counts = materialize(file_counts, "csv-columns")

    columns = file_counts.select(
        *COLUMN_KEYS, lit("string").alias("observed_type")
    ).distinct()
    partitions = file_counts.select(
        "table_name", *parse_partition_path("partition")
    ).distinct()
    catalog.record(columns, partitions)
    catalog.publish(database, "processed")
    return file_counts


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    curated_zone: str,
    database: str = DATABASE,
) -> DataFrame:
    """Write and register day-partitioned tables, then count rows per partition via the catalog."""
    create_database(spark, database, curated_zone)

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        table = DailyTable(spark, f"{curated_zone}/{name}")
        table.replace_days(repartition_by_day(df))
        registered = register_table(spark, database, name, table.root, df.schema)
        return registered.select(lit(name).alias("table_name"), *DATE_PARTITION_COLUMNS)

    published = run_concurrently(
        spark, (partial(publish_table, *table) for table in tables.items())
    )
    by_partition = reduce(DataFrame.union, published).groupBy(
        "table_name", *DATE_PARTITION_COLUMNS
    )
    return by_partition.agg(count("*").alias("row_count"))
