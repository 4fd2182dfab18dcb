"""Publish each processed-zone dataset as two tables: `<name>_text` (raw strings) and `<name>` (typed).

Column types are inferred by majority vote across files, so one malformed value cannot widen a
numeric column to string. Type mismatches become null in the typed table and are listed in the
validation reports.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    length,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    when,
)

from snaplake.functions.days import format_partition_path
from snaplake.functions.paths import (
    is_csv,
    extract_partition_columns,
    extract_top_folder,
)
from snaplake.functions.value_types import (
    BOOLEAN,
    FRACTION,
    HUGE_INTEGER,
    INTEGER,
    common_type_column,
    infer_value_kind,
)
from snaplake.operators.layout import (
    LINEAGE_COLUMNS,
    named,
    stored_name,
    pivot_to_columns,
)
from snaplake.operators.skew import splittable_join
from snaplake.plans.ingest.conversion import csv_lineage_columns
from snaplake.plans.loads.jobs import VALIDATION_REPORTS_PATH
from snaplake.sinks.daily import DailyTable, repartition_by_day
from snaplake.sinks.registry import (
    DATABASE,
    create_database,
    register_table,
    to_table_name,
)
from snaplake.sinks.versioned import overwrite_versioned_table
from snaplake.sources.csv_files import find_csv_errors, read_csv_records
from snaplake.workspace import (
    create_empty_df,
    materialize,
    run_concurrently,
    scratch_scope,
)

# Bitmask of the value kinds that each non-string type accepts.
COMPATIBLE_KINDS = {
    "long": INTEGER,
    "double": INTEGER | HUGE_INTEGER | FRACTION,
    "boolean": BOOLEAN,
}

_RECONCILIATION_SCHEMA = (
    "dataset string, partition string, column_name string, data_type string, row_count bigint, "
    "text_values bigint, typed_values bigint, mismatches bigint, typed_sum double"
)


def publish_datasets(
    processed_zone: DataFrame,
    curated_zone: str,
    logs_path: str,
    database: str = DATABASE,
) -> DataFrame:
    """Write and register each dataset's text and typed tables, and reconcile them by day and column.

    Failed files, per-file column types and type mismatches are written under `logs_path`.
    """
    spark = processed_zone.sparkSession
    files = processed_zone.filter(is_csv() & extract_top_folder().isNotNull())
    create_database(spark, database, curated_zone)
    overwrite_versioned_table(find_csv_errors(files), f"{logs_path}/failed-files")
    with scratch_scope(spark):
        records = read_csv_records(files, distinct_names=True, keep_empty=True).drop(
            "header"
        )
        name_columns = {
            "dataset": extract_top_folder(),
            "table_name": to_table_name(extract_top_folder()),
        }
        records = materialize(
            records.withColumns(name_columns), "records", ["table_name"]
        )
        cells = records.select(
            "*", posexplode("column_names").alias("at", "column_name")
        )
        cells = cells.withColumn("text", get("fields", "at"))
        column_types = materialize(
            _infer_types_by_vote(cells, f"{logs_path}/file-types"), "types"
        )
        overwrite_versioned_table(
            _find_type_mismatches(cells, column_types),
            f"{logs_path}/{VALIDATION_REPORTS_PATH}/mismatches",
        )

        column_spec = struct(
            "column_name", stored_name(col("column_name")), "data_type"
        )
        layouts = column_types.groupBy(*name_columns).agg(
            sort_array(collect_list(column_spec))
        )
        publish = partial(
            _publish_table, records.dropna(subset="fields"), curated_zone, database
        )
        reports = run_concurrently(
            spark, (partial(publish, *row) for row in layouts.collect())
        )
    return reduce(
        DataFrame.unionByName, reports, create_empty_df(spark, _RECONCILIATION_SCHEMA)
    )


def _infer_types_by_vote(cells: DataFrame, output_path: str) -> DataFrame:
    """Write per-file column types, then infer `data_type` by majority vote of the files with values."""
    column_keys = ["dataset", "table_name", "column_name"]
    kinds = cells.groupBy(*column_keys, "path").agg(
        bit_or(infer_value_kind(col("text"))).alias("kinds")
    )
    file_type = when(col("kinds") != 0, common_type_column(col("kinds"))).alias(
        "file_type"
    )
    votes = overwrite_versioned_table(
        kinds.select(*column_keys, "path", file_type, *extract_partition_columns()),
        output_path,
    )

    def has_majority(*type_names: str) -> Column:
        return 2 * count_if(col("file_type").isin(*type_names)) > count("file_type")

    numeric_type = when(bool_or(col("file_type") == "double"), "double").otherwise(
        "long"
    )
    majority_type = when(has_majority("long", "double"), numeric_type).when(
        has_majority("boolean"), "boolean"
    )
    return votes.groupBy(*column_keys).agg(
        majority_type.otherwise("string").alias("data_type")
    )


def _find_type_mismatches(cells: DataFrame, column_types: DataFrame) -> DataFrame:
    kinds_by_type = map_from_arrays(
        lit(list(COMPATIBLE_KINDS)), lit(list(COMPATIBLE_KINDS.values()))
    )
    values = cells.select(
        "dataset", "path", "record_idx", "column_name", "text"
    ).dropna()
    non_string_types = column_types.filter(col("data_type") != "string")
    joined = splittable_join(values, non_string_types, ["dataset", "column_name"])
    return joined.filter(
        infer_value_kind(col("text")).bitwiseAND(kinds_by_type[col("data_type")]) == 0
    )


def _cast_column(name: str, data_type: str) -> Column:
    if data_type not in COMPATIBLE_KINDS:
        return named(name)
    is_compatible = (
        infer_value_kind(named(name)).bitwiseAND(COMPATIBLE_KINDS[data_type]) != 0
    )
    return when(is_compatible, named(name).try_cast(data_type)).alias(name)


def _publish_table(
    records: DataFrame,
    zone: str,
    database: str,
    dataset: str,
    table: str,
    layout: list[tuple],
) -> DataFrame:
    def write_and_register(name: str, df: DataFrame) -> DataFrame:
        DailyTable(df.sparkSession, f"{zone}/{name}").replace_days(df)
        return register_table(
            df.sparkSession, database, name, f"{zone}/{name}", df.schema
        )

    def unpivot_values(df: DataFrame, values: list[Column]) -> DataFrame:
        partition = coalesce(format_partition_path(), lit("undated")).alias("partition")
        return df.select(partition, posexplode(array(*values)).alias("at", "value"))

    column_names, stored_names, data_types = map(list, zip(*layout))
    table_records = records.filter(col("table_name") == table).select(
        "*", *csv_lineage_columns()
    )
    text_df = write_and_register(
        f"{table}_text",
        pivot_to_columns(repartition_by_day(table_records), "fields", stored_names),
    )
    typed_df = write_and_register(
        table,
        text_df.select(*LINEAGE_COLUMNS, *map(_cast_column, stored_names, data_types)),
    )

    group_keys = ["partition", "at"]
    non_null_count = count("value")
    text_stats = unpivot_values(
        text_df, [length(named(name)) for name in stored_names]
    ).groupBy(*group_keys)
    text_stats = text_stats.agg(
        count("*").alias("row_count"), non_null_count.alias("text_values")
    )
    numeric_columns = (
        named(name) if dtype in COMPATIBLE_KINDS else length(named(name))
        for _, name, dtype in layout
    )
    typed_stats = unpivot_values(
        typed_df, [column.cast("double") for column in numeric_columns]
    ).groupBy(*group_keys)
    typed_stats = typed_stats.agg(
        non_null_count.alias("typed_values"), F.sum("value").alias("typed_sum")
    )
    data_type = get(lit(data_types), "at")
    report_columns = {
        "dataset": lit(dataset),
        "column_name": get(lit(column_names), "at"),
        "data_type": data_type,
        "mismatches": col("text_values") - col("typed_values"),
        "typed_sum": when(data_type != "string", col("typed_sum")),
    }
    return (
        text_stats.join(typed_stats, group_keys).withColumns(report_columns).drop("at")
    )
