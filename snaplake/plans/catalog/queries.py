"""Entry points that run the catalog jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators.schemas import check_schema_compatibility
from snaplake.plans.catalog import crawlers
from snaplake.plans.catalog.datasets import publish_datasets
from snaplake.plans.catalog.store import Catalog
from snaplake.sinks.registry import resolve_database
from snaplake.sources.tables import read_table
from snaplake.workspace import new_scratch_folder


def _load_curated_catalog(
    spark: SparkSession, data_dir: str, output: str | None
) -> Catalog:
    return Catalog(
        spark,
        output or new_scratch_folder(spark, "catalog"),
        read_table(spark, data_dir, "catalog_columns"),
        read_table(spark, data_dir, "catalog_partitions"),
    )


def _read_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawlers.filter_data_files(read_table(spark, data_dir, "curated_files"))


def crawl_processed_zone(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Catalog the processed zone as one table per dataset, merging the schemas of its files."""
    catalog = Catalog(spark, output or new_scratch_folder(spark, "catalog"))
    processed_zone = read_table(spark, data_dir, "processed_files")
    return crawlers.crawl_processed(
        processed_zone, catalog, database or resolve_database(output)
    )


def crawl_curated_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Catalog the curated zone's new tables, columns and partitions, and log stale entries."""
    curated_zone = read_table(spark, data_dir, "curated_files")
    return crawlers.crawl_curated(
        curated_zone, _load_curated_catalog(spark, data_dir, output)
    )


def partition_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the curated zone's new daily partitions to the catalog."""
    curated_zone = read_table(spark, data_dir, "curated_files")
    return crawlers.sync_partitions(
        curated_zone, _load_curated_catalog(spark, data_dir, output)
    )


def deletion_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log catalog tables and partitions whose data no longer exists, without removing them."""
    discovered_partitions = crawlers.summarize_day_partitions(
        _read_data_files(spark, data_dir)
    )
    return _load_curated_catalog(spark, data_dir, output).log_deletions(
        discovered_partitions
    )


def schema_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the file schemas in each curated folder can be merged into one table."""
    return check_schema_compatibility(_read_data_files(spark, data_dir))


def table_register(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the roster and services tables partitioned by day, and register them in the metastore."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("roster", "services")
    }
    curated_zone = output or new_scratch_folder(spark, "curated")
    return crawlers.publish_tables(
        spark, tables, curated_zone, database or resolve_database(output)
    )


def publish_dataset_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish a text table and a typed table for each processed dataset, and reconcile the two."""
    lake_root = output or new_scratch_folder(spark, "datasets")
    database = database or resolve_database(output)
    processed_zone = read_table(spark, data_dir, "processed_files")
    return publish_datasets(
        processed_zone, f"{lake_root}/curated", f"{lake_root}/logs", database
    )
