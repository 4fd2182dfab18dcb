"""Register date-partitioned directories as tables in the Spark session catalog."""

import json
from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from snaplake.filesystem import exists, qualify_path
from snaplake.functions.days import DATE_PARTITION_COLUMNS, partition_folder

DATABASE = "snaplake"


def resolve_database(output: str | None) -> str:
    """Return `DATABASE`, or a unique name for scratch runs, which must not repoint real tables."""
    return DATABASE if output else f"{DATABASE}_{uuid4().hex[:12]}"


def to_table_name(dataset: Column) -> Column:
    """Build a SQL identifier that cannot collide with another dataset or a built-in lake table.

    A single capitalised word is lowercased: 'Teams' becomes 'teams'. Any other name becomes an
    alphanumeric slug followed by the hex-encoded name or, if that would be too long, its SHA-256.
    """
    slug = left(regexp_replace(lower(dataset), "[^a-z0-9]+", "_"), lit(40))
    suffix = when(octet_length(dataset) < 32, F.hex(dataset)).otherwise(
        sha2(dataset, 256)
    )
    encoded = concat(lit("t_"), slug, lit("_"), suffix)
    return lower(
        when(dataset.rlike(r"\A[A-Z][a-z0-9]{0,99}\z"), dataset).otherwise(encoded)
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    location: str,
    schema: StructType,
    new_day: date | None = None,
) -> DataFrame:
    """Register a Parquet directory and its daily partitions, or update its catalog entry.

    Schema evolution is additive: columns are never dropped. The directory becomes the external
    table `<name>_files`. Spark ignores file filters on partitioned tables and would fail on JSON
    metadata next to the data, so `<name>` is a view that excludes those files at planning time.
    With `new_day`, an existing table adds only that partition and skips full partition discovery.
    """
    table = _quote_identifier(database, f"{name}_files")
    view = _quote_identifier(database, name)
    is_new = _create_or_update_table(
        spark,
        table,
        location,
        schema,
        f"PARTITIONED BY ({', '.join(DATE_PARTITION_COLUMNS)})",
    )
    if is_new or new_day is None or not spark.catalog.tableExists(view):
        spark.catalog.recoverPartitions(table)
    elif exists(spark, f"{location}/{partition_folder(new_day)}"):
        partition_spec = (
            f"year='{new_day:%Y}', month='{new_day:%m}', day='{new_day:%d}'"
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({partition_spec})")
        spark.catalog.refreshTable(table)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {view} WITH SCHEMA EVOLUTION AS "
        f"SELECT * FROM {table} WHERE NOT endswith(_metadata.file_name, '.json')"
    )
    return spark.table(view)


def register_view(
    spark: SparkSession, database: str, name: str, table: str, columns: Sequence[str]
) -> None:
    """Create or replace a permanent view that selects `columns` from a table in its database."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database, name)} AS "
        f"SELECT {', '.join(map(_quote_identifier, columns))} FROM {_quote_identifier(database, table)}"
    )


def register_unpartitioned_table(
    spark: SparkSession, database: str, name: str, location: str, schema: StructType
) -> None:
    """Register an unpartitioned Parquet directory, or point an existing table to a new location."""
    _create_or_update_table(spark, _quote_identifier(database, name), location, schema)


def _create_or_update_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType,
    partition_clause: str = "",
) -> bool:
    """Create or update an external table. Return True if it was created or recreated."""
    location = qualify_path(spark, location)
    if spark.catalog.tableExists(table):
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
        if metadata["type"] != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        if metadata["location"] == location:
            _add_new_columns(spark, table, schema)
            return False
        # Dropping an external table removes only its catalog entry, not its data files.
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) "
        f"USING parquet {partition_clause} LOCATION {_quote_literal(location)}"
    )
    return True


def _add_new_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    existing_types = {field.name: field.dataType for field in spark.table(table).schema}
    fields = schema.toNullable().fields
    if type_conflicts := [
        f.name for f in fields if existing_types.get(f.name, f.dataType) != f.dataType
    ]:
        raise ValueError(f"{table} has other types for {', '.join(type_conflicts)}")
    if new_fields := [field for field in fields if field.name not in existing_types]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})")
