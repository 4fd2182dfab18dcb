"""Pivot rows with varying schemas into a single table with one column per distinct name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    transform,
    when,
)

from snaplake.functions.arrays import bind_once
from snaplake.functions.days import DATE_PARTITION_COLUMNS

LINEAGE_COLUMNS = ("source", "sheet", *DATE_PARTITION_COLUMNS)


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def stored_name(name: Column) -> Column:
    """Return a sheet column's stored name, prefixed if it is empty or in `LINEAGE_COLUMNS`."""
    return when(name.isin("", *LINEAGE_COLUMNS), concat(lit("sheet."), name)).otherwise(
        name
    )


def collect_table_columns(headers: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's distinct stored `column_name` values, derived from `column_names`."""
    names = explode(transform("column_names", stored_name))
    return headers.select(*group_cols, names.alias("column_name")).distinct()


def pivot_to_columns(
    df: DataFrame, values_col: str, columns: Sequence[str]
) -> DataFrame:
    """Pivot the `column_names` and `values_col` arrays into `columns`, keeping `LINEAGE_COLUMNS`.

    All names are looked up in a single `transform`. A separate lookup per column would make
    codegen exceed the JVM's method size limit.
    """
    value_map = map_from_arrays(transform("column_names", stored_name), values_col)
    target_names = lit(list(columns)).cast("array<string>")
    values = bind_once(
        value_map, lambda lookup: transform(target_names, lambda name: lookup[name])
    )
    pivoted_cols = (get("_values", idx).alias(name) for idx, name in enumerate(columns))
    return df.withColumn("_values", values).select(*LINEAGE_COLUMNS, *pivoted_cols)


def count_column_values(table: DataFrame) -> DataFrame:
    """Return the non-null `value_count` per `column_name` of a `pivot_to_columns` result."""
    names = [name for name in table.columns if name not in LINEAGE_COLUMNS]
    value_map = map_from_arrays(lit(names), array(*map(named, names))).cast(
        "map<string, string>"
    )
    cells = table.select(explode(value_map).alias("column_name", "value"))
    return cells.groupBy("column_name").agg(count("value").alias("value_count"))
