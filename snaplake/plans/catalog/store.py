"""Persistent catalog of the data lake's table metadata."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp

from snaplake.operators.schemas import (
    COLUMN_KEYS,
    PARTITION_KEYS,
    merge_columns,
    merge_partitions,
    find_stale_catalog_entries,
)
from snaplake.sinks.registry import create_database, register_unpartitioned_table
from snaplake.sinks.versioned import VersionedTable
from snaplake.sources.tables import DAY_FIELDS, SCHEMAS
from snaplake.workspace import run_concurrently


class Catalog:
    """Column and partition metadata for any number of tables, stored in versioned tables.

    Entries are added but never removed. `columns` and `partitions` seed a new catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: DataFrame | None = None,
        partitions: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self._first_columns = columns
        self._first_partitions = partitions
        self._columns = VersionedTable(
            spark, f"{root}/columns", SCHEMAS["catalog_columns"]
        )
        self._partitions = VersionedTable(
            spark, f"{root}/partitions", SCHEMAS["catalog_partitions"]
        )
        self._deletions = VersionedTable(
            spark, f"{root}/deletions", f"kind string, table_name string, {DAY_FIELDS}"
        )

    def columns(self) -> DataFrame:
        """Return the registered columns of all tables."""
        return self._columns.read(self._first_columns)

    def partitions(self) -> DataFrame:
        """Return the registered daily partitions of all tables. Each inherits its table's schema."""
        return self._partitions.read(self._first_partitions)

    def deletions(self) -> DataFrame:
        """Return the stale entries found by the last call to `log_deletions`."""
        return self._deletions.read()

    def add_columns(self, discovered_columns: DataFrame) -> DataFrame:
        """Register new columns and return every column with its `status`."""
        merged = merge_columns(self.columns(), discovered_columns)
        self._columns.replace(merged.select(*COLUMN_KEYS, "column_idx", "data_type"))
        return merged

    def add_partitions(self, discovered_partitions: DataFrame) -> DataFrame:
        """Register new partitions and return every partition with its `action`."""
        merged = merge_partitions(self.partitions(), discovered_partitions)
        registered_at = coalesce("registered_at", current_timestamp()).alias(
            "registered_at"
        )
        self._partitions.replace(merged.select(*PARTITION_KEYS, registered_at))
        return merged.drop("registered_at")

    def record(
        self, discovered_columns: DataFrame, discovered_partitions: DataFrame
    ) -> None:
        """Register new columns and new partitions concurrently."""
        tasks = [
            partial(self.add_columns, discovered_columns),
            partial(self.add_partitions, discovered_partitions),
        ]
        run_concurrently(self.spark, tasks)

    def log_deletions(self, discovered_partitions: DataFrame) -> DataFrame:
        """Log tables and partitions whose data no longer exists, without removing their entries."""
        return self._deletions.replace(
            find_stale_catalog_entries(
                self.columns(), self.partitions(), discovered_partitions
            )
        )

    def publish(self, database: str, prefix: str) -> None:
        """Register the catalog as the tables `<prefix>_columns` and `<prefix>_partitions`."""
        create_database(self.spark, database, f"{self.root}/database")
        for name, table in (
            ("columns", self._columns),
            ("partitions", self._partitions),
        ):
            schema = table.read().schema
            register_unpartitioned_table(
                self.spark, database, f"{prefix}_{name}", table.location(), schema
            )
