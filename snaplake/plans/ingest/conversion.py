"""Convert the processed zone's CSV and JSON files to Parquet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    left,
    length,
    lit,
    posexplode,
    sign,
    size,
    substring_index,
    when,
    zip_with,
)

from snaplake.functions.paths import (
    CONVERTED_PREFIX,
    MANIFEST_DIR,
    PROCESSED_PREFIX,
    is_csv,
    parquet_key,
    extract_partition_columns,
    spare_parquet_key,
    extract_top_folder,
    strip_zone_prefix,
)
from snaplake.functions.value_types import common_type_column, infer_value_kind
from snaplake.operators.layout import collect_table_columns, pivot_to_columns
from snaplake.sinks.daily import DailyTable, repartition_by_day
from snaplake.sinks.files import write_parquet_files
from snaplake.sinks.versioned import overwrite_versioned_table
from snaplake.sources.csv_files import (
    read_csv_blocks,
    read_csv_headers,
    read_csv_records,
)
from snaplake.sources.sidecars import read_sidecars
from snaplake.workspace import materialize

CONVERSION_LOG_FIELDS = (
    "path string, status string, dest_key string, row_count bigint, column_names array<string>, "
    "column_types array<string>, error string"
)


def convert_zone(processed_zone: DataFrame, curated_zone: str) -> DataFrame:
    """Convert each CSV file to a typed Parquet file and return the manifest.

    A malformed file is logged in the manifest with its `error`, and none of its rows are written.
    When valid files collide on `parquet_key`, the greatest path keeps the key and the others fall
    back to their `spare_parquet_key`.
    """
    files = processed_zone.filter(is_csv())
    if files.filter(may_have_key_collision()).isEmpty():
        conversion_log = convert_files(files, curated_zone, parquet_key("path"))
    else:
        superseded = materialize(_find_superseded_files(files), "displaced")
        primary_log, fallback_log = (
            convert_files(
                files.join(superseded, "path", join_type), curated_zone, key_fn("path")
            )
            for join_type, key_fn in (
                ("left_anti", parquet_key),
                ("left_semi", spare_parquet_key),
            )
        )
        conversion_log = primary_log.union(fallback_log)
    return overwrite_versioned_table(conversion_log, f"{curated_zone}/{MANIFEST_DIR}")


def may_have_key_collision() -> Column:
    """Return a predicate that matches at least one of any two paths sharing a `parquet_key`."""
    return col("path").contains(".parquet")


def _find_superseded_files(files: DataFrame) -> DataFrame:
    """Return the `path` of each valid file that shares its key with a greater valid path."""
    key_window = Window.partitionBy(parquet_key("path"))
    collisions = files.select(
        "path", count("*").over(key_window).alias("claims")
    ).filter("claims > 1")
    records = read_csv_records(
        files.join(collisions, "path", "left_semi"), True, keep_empty=True
    )
    valid_files = records.dropna(subset="header").select("path").distinct()
    valid_files = valid_files.withColumn("holder", F.max("path").over(key_window))
    return valid_files.filter(col("path") != col("holder")).select("path")


def convert_files(files: DataFrame, curated_zone: str, dest_key: Column) -> DataFrame:
    """Convert each CSV file to Parquet and return a row of `CONVERSION_LOG_FIELDS` per file.

    The conversion is lazy: files are written when the result is evaluated. A small file is handled
    entirely by the task that reads it. A large file is parsed and type-inferred in parallel, and
    its blocks are shuffled to a single task only to be streamed to the output file.
    """
    small_blocks, large_blocks = read_csv_blocks(
        files.filter(is_csv()), distinct_names=True
    )
    blocks = _with_column_kinds(small_blocks)
    if large_blocks is not None:
        blocks = blocks.unionByName(
            _prepend_column_kinds(_with_column_kinds(large_blocks))
        )
    keyed_blocks = blocks.withColumn(
        "key", strip_zone_prefix(CONVERTED_PREFIX, dest_key)
    ).drop("first_record")

    is_valid = col("error").isNull()
    return write_parquet_files(keyed_blocks, curated_zone).select(
        "path",
        when(is_valid, "converted").otherwise("failed").alias("status"),
        when(is_valid, dest_key).alias("dest_key"),
        "row_count",
        "column_names",
        "column_types",
        "error",
    )


def _prepend_column_kinds(blocks: DataFrame) -> DataFrame:
    """Sort each file's `kinds` before its records, so the writer knows the schema up front."""
    is_kinds_row = col("ahead")
    split_blocks = blocks.withColumn("ahead", explode(lit([True, False]))).withColumns(
        {
            "kinds": when(is_kinds_row, col("kinds")),
            "records": when(is_kinds_row, array()).otherwise(col("records")),
        }
    )
    repartitioned = split_blocks.repartition("path")
    return repartitioned.sortWithinPartitions(
        "path", is_kinds_row.desc(), "first_record"
    ).drop("ahead")


def _with_column_kinds(blocks: DataFrame) -> DataFrame:
    kinds = aggregate(
        "records",
        array_repeat(lit(0), size("header")),
        lambda acc, fields: zip_with(
            acc,
            fields,
            lambda bitmask, value: bitmask.bitwiseOR(infer_value_kind(value)),
        ),
    )
    filled_blocks = blocks.withColumn("records", coalesce("records", array()))
    return filled_blocks.withColumn("kinds", kinds).drop("header")


def infer_types(processed_zone: DataFrame) -> DataFrame:
    """Return the name and type of each column of each valid CSV file, inferred from all values."""
    records = read_csv_records(processed_zone.filter(is_csv()), keep_empty=True)
    cells = records.select(
        "*", posexplode("column_names").alias("column_idx", "column_name")
    )
    cells = cells.withColumn("kind", infer_value_kind(get("fields", "column_idx")))
    value_count = count_if(col("kind") != 0)
    return cells.groupBy("path", "column_idx", "column_name").agg(
        common_type_column(bit_or("kind")).alias("inferred_type"),
        (count("record_idx") - value_count).alias("null_count"),
        value_count.alias("value_count"),
    )


def type_conflicts(processed_zone: DataFrame) -> DataFrame:
    """Find columns whose types differ across a dataset's files.

    Such conflicts prevent the converted files from being read as one table. Columns without values
    carry no type information and are ignored.
    """
    columns = infer_types(processed_zone.filter(extract_top_folder().isNotNull()))
    non_empty_columns = columns.filter(col("value_count") > 0)
    type_names = ("long", "double", "boolean", "string")
    file_counts = non_empty_columns.groupBy(
        extract_top_folder().alias("dataset"), "column_name"
    ).agg(
        *(
            count_if(col("inferred_type") == name).alias(f"{name}_files")
            for name in type_names
        )
    )
    return file_counts.filter(sum(sign(f"{name}_files") for name in type_names) > 1)


def merge_dataset(
    processed_zone: DataFrame,
    dataset: str,
    table: DailyTable,
    required: Sequence[str] = (),
) -> DataFrame:
    """Merge a dataset's valid CSV files into one table of string columns, aligned by name.

    A column is null for files that lack it. The `required` columns are always present.
    """
    files = processed_zone.filter(is_csv(f"{PROCESSED_PREFIX}{dataset}/"))
    records = read_csv_records(files, distinct_names=True)
    return write_merged_table(records, read_csv_headers(files), table, required)


def write_merged_table(
    records: DataFrame,
    headers: DataFrame,
    table: DailyTable,
    required: Sequence[str] = (),
) -> DataFrame:
    """Write `read_csv_records` output with lineage, using the `column_names` from `headers`."""
    header_columns = sorted(
        row.column_name for row in collect_table_columns(headers).collect()
    )
    columns = list(dict.fromkeys([*required, *header_columns]))
    with_lineage = records.select(*csv_lineage_columns(), "column_names", "fields")
    return table.updated_with(
        repartition_by_day(pivot_to_columns(with_lineage, "fields", columns))
    )


def csv_lineage_columns() -> list[Column]:
    """Return the `source`, `sheet` and date partition columns parsed from a CSV file's `path`."""
    file_name = substring_index("path", "/", -1)
    sheet = left(file_name, length(file_name) - len(".csv")).alias("sheet")
    return [
        strip_zone_prefix(PROCESSED_PREFIX).alias("source"),
        sheet,
        *extract_partition_columns(),
    ]


def load_sidecars(processed_zone: DataFrame, output_dir: str) -> DataFrame:
    """Write valid sidecars to the `audit` table, list the rest in `malformed`, and return both."""
    sidecars = materialize(read_sidecars(processed_zone), "sidecars")
    is_loaded = col("status") == "loaded"
    overwrite_versioned_table(
        sidecars.filter(is_loaded)
        .drop("status")
        .select("*", *extract_partition_columns()),
        f"{output_dir}/audit",
    )
    overwrite_versioned_table(
        sidecars.filter(~is_loaded).select("path"), f"{output_dir}/malformed"
    )
    return sidecars
