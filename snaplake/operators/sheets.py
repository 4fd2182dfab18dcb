"""Operators on sheets represented as unordered rows of `source`, `sheet`, `row_idx` and `cells`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    floor,
    get,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from snaplake.functions.csv_format import format_record
from snaplake.functions.headers import column_names, build_header_labels, is_title_row
from snaplake.operators.skew import splittable_join
from snaplake.operators.unnest import unnest

SHEET_KEYS = ["source", "sheet"]

ROWS_PER_CHUNK = 4096


def _detect_headers(df: DataFrame) -> DataFrame:
    """Return each sheet's `header` and `header_idx`, with `has_title` and `has_data` flags.

    The header is the first row, or the second if the first is a title. Only the first three rows
    are needed, and Spark drops the rest before the shuffle, so sheet size does not matter.
    """
    rank = row_number().over(Window.partitionBy(*SHEET_KEYS).orderBy("row_idx"))
    top_rows = df.withColumn("rank", rank).filter(col("rank") <= 3).groupBy(*SHEET_KEYS)
    top_rows = top_rows.agg(
        sort_array(collect_list(struct("row_idx", "cells"))).alias("top")
    )
    header_pos = col("has_title").cast("int")
    return top_rows.withColumn(
        "has_title", is_title_row(col("top")[0]["cells"])
    ).select(
        *SHEET_KEYS,
        get("top", header_pos)["row_idx"].alias("header_idx"),
        get("top", header_pos)["cells"].alias("header"),
        "has_title",
        (size("top") > header_pos + 1).alias("has_data"),
    )


def extract_sheet_headers(df: DataFrame) -> DataFrame:
    """Return the `header_idx` and `header` of each sheet that has data rows."""
    return _detect_headers(df).filter("has_data").drop("has_title", "has_data")


def classify_sheets(df: DataFrame) -> DataFrame:
    """Return each sheet's `has_title` flag and `outcome`.

    The outcome is 'SKIPPED' if the sheet has no data, 'DOUBTFUL' if the header also looks like a
    title (as with a second title row or a single-column sheet), and 'KEPT' otherwise.
    """
    outcome = when(~col("has_data"), "SKIPPED").when(
        is_title_row(col("header")), "DOUBTFUL"
    )
    return _detect_headers(df).select(
        *SHEET_KEYS, "has_title", outcome.otherwise("KEPT").alias("outcome")
    )


def drop_titles_and_empty_sheets(df: DataFrame) -> DataFrame:
    """Drop title rows and any sheets that have no data rows."""
    with_header_idx = splittable_join(
        df, extract_sheet_headers(df).drop("header"), SHEET_KEYS
    )
    return with_header_idx.filter(col("row_idx") >= col("header_idx")).select(
        *df.columns
    )


def promote_headers(df: DataFrame) -> DataFrame:
    """Return one row per data cell, with `column_idx`, its header's `column_name`, and `value`."""
    headers = extract_sheet_headers(df).withColumn(
        "header", build_header_labels(col("header"))
    )
    data_rows = splittable_join(df, headers, SHEET_KEYS).filter(
        col("row_idx") > col("header_idx")
    )
    cells = unnest(data_rows, "header", "column_idx", "column_name")
    value = get("cells", "column_idx").alias("value")
    return cells.select(*SHEET_KEYS, "row_idx", "column_idx", "column_name", value)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Return each header cell's normalized `column_name` and whether it `collides` in its sheet."""
    headers = extract_sheet_headers(df).withColumn("names", column_names(col("header")))
    columns = unnest(headers, "names", "column_idx", "column_name")
    name_count = size("names") - size(array_remove("names", col("column_name")))
    return columns.select(
        *SHEET_KEYS,
        "column_idx",
        get("header", "column_idx").alias("header"),
        "column_name",
        (name_count > 1).alias("collides"),
    )


def format_csv_chunks(df: DataFrame, *group_cols: str) -> DataFrame:
    """Format each group's rows as CSV `text`, in bounded-size chunks numbered by `part`."""
    line = struct("row_idx", format_record(col("cells")).alias("text"))
    chunks = df.groupBy(
        *group_cols, floor(col("row_idx") / ROWS_PER_CHUNK).alias("part")
    )
    return chunks.agg(
        array_join(sort_array(collect_list(line))["text"], "").alias("text"),
        count("*").alias("records"),
    )
