"""Compare the schemas and partitions of a zone's files with those registered in a catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sort_array,
    when,
)

from snaplake.functions.days import DATE_PARTITION_COLUMNS
from snaplake.operators.unnest import unnest

COLUMN_KEYS = ["table_name", "column_name"]
PARTITION_KEYS = ["table_name", *DATE_PARTITION_COLUMNS]


def _count_distinct_schemas(files: DataFrame) -> DataFrame:
    """Return each table's distinct schemas (`entries`) and the number of `files` with each."""
    schema_counts = (
        files.dropna(subset="file_columns")
        .groupBy("table_name", "file_columns")
        .count()
    )
    valid_fields = F.filter(
        "file_columns", lambda c: c["name"].isNotNull() & c["type"].isNotNull()
    )
    entries = sort_array(array_distinct(valid_fields)).alias("entries")
    return schema_counts.groupBy("table_name", entries).agg(
        F.sum("count").alias("files")
    )


def infer_table_columns(files: DataFrame) -> DataFrame:
    """Infer a common `observed_type` for each column in a table's `file_columns`.

    A mix of 'long' and 'double' widens to 'double'. Any other mix sets `conflicts` and falls back
    to 'string'.
    """
    entries = unnest(_count_distinct_schemas(files), "entries", "at", "entry").select(
        "table_name", "entry.*"
    )
    common_type = when(F.min("type") == F.max("type"), F.min("type")).when(
        bool_and(col("type").isin("long", "double")), "double"
    )
    return entries.groupBy("table_name", col("name").alias("column_name")).agg(
        coalesce(common_type, lit("string")).alias("observed_type"),
        common_type.isNull().alias("conflicts"),
    )


def check_schema_compatibility(files: DataFrame) -> DataFrame:
    """Report whether each table's file schemas can be merged, and list any conflicting columns."""
    tables = _count_distinct_schemas(files).groupBy("table_name")
    tables = tables.agg(F.sum("files").alias("files"), count("*").alias("schemas"))
    conflicting = sort_array(collect_list(when(col("conflicts"), col("column_name"))))
    columns = infer_table_columns(files).groupBy("table_name")
    columns = columns.agg(
        count("*").alias("merged_columns"), conflicting.alias("conflicting")
    )
    conflicts = coalesce("conflicting", array())
    return (
        tables.join(columns, "table_name", "left")
        .fillna(0, "merged_columns")
        .withColumns({"compatible": size(conflicts) == 0, "conflicts": conflicts})
        .drop("conflicting")
    )


def merge_columns(registered: DataFrame, observed: DataFrame) -> DataFrame:
    """Merge registered and observed columns, adding a `status` that describes any schema drift.

    Registered columns keep their position and type, since readers rely on both. New columns are
    appended in name order.
    """
    registered_type = col("data_type")
    observed_type = col("observed_type")
    is_new = registered_type.isNull()
    table_window = Window.partitionBy("table_name").orderBy("column_name")
    full_window = table_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_idx = coalesce(F.max("column_idx").over(full_window), lit(-1))
    appended_idx = (last_idx + count_if(is_new).over(table_window)).cast("int")
    status = (
        when(is_new, "added")
        .when(observed_type.isNull(), "missing")
        .when(observed_type != registered_type, "type_differs")
        .otherwise("unchanged")
    )
    return registered.join(observed, COLUMN_KEYS, "full").select(
        *COLUMN_KEYS,
        coalesce("column_idx", appended_idx).alias("column_idx"),
        coalesce(registered_type, observed_type).alias("data_type"),
        observed_type,
        status.alias("status"),
    )


def merge_partitions(registered: DataFrame, observed: DataFrame) -> DataFrame:
    """Full outer join the registered and observed partitions, adding an `action`.

    `observed` has one row per table and day with data. A null day marks unpartitioned data.
    """
    action = when(col("registered_at").isNull(), "added").otherwise("kept")
    partitioned = observed.filter(col("day").isNotNull())
    return registered.join(partitioned, PARTITION_KEYS, "full").withColumn(
        "action", action
    )


def find_stale_catalog_entries(
    columns: DataFrame, partitions: DataFrame, observed: DataFrame
) -> DataFrame:
    """Return the registered tables and partitions that have no data, labeled by `kind`."""
    tables = (
        columns.select("table_name").union(partitions.select("table_name")).distinct()
    )
    stale_tables = tables.join(
        observed.select("table_name").distinct(), "table_name", "left_anti"
    )
    stale_partitions = partitions.join(observed, PARTITION_KEYS, "left_anti")
    return stale_partitions.select(
        lit("partition").alias("kind"), *PARTITION_KEYS
    ).unionByName(
        stale_tables.withColumn("kind", lit("table")), allowMissingColumns=True
    )
