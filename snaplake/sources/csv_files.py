"""Read CSV files with per-file headers in a single pass, however many schemas they have.

Each file is validated and split into *blocks* of records, and only the blocks are parsed into
fields. Large files are first split into chunks that are distributed across the cluster. An error
in any chunk fails the whole file.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    inline,
    is_valid_utf8,
    length,
    lit,
    posexplode_outer,
    size,
    struct,
    substr,
    transform,
    when,
)

from snaplake.functions import csv_format
from snaplake.functions.arrays import pad_array
from snaplake.functions.headers import column_names
from snaplake.functions.text import marker_to_null
from snaplake.sources.csv_pieces import header_only, pieces
from snaplake.sources.zones import read_file_parts, with_content
from snaplake.workspace import materialize

BLOCK_RECORDS = 2000
LARGE_FILE_BYTES = 4 * 1024 * 1024
PIECE_BYTES = 256 * 1024


def read_csv_headers(files_df: DataFrame) -> DataFrame:
    """Return `path` and `column_names` for each file with a valid header, ignoring its body."""
    content_df = (
        with_content(files_df)
        if "content" in files_df.columns
        else read_file_parts(files_df, header_only)
    )
    headers_df = _evaluate_steps_once(
        content_df, _header_parsing_steps(), [col("column_names")]
    )
    return headers_df.filter(col("column_names").isNotNull())


def read_csv_blocks(
    files_df: DataFrame, distinct_names: bool, deferred: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Return the blocks of small files and the blocks of large files (None if there are none).

    Small-file blocks stay in order, in the partition that read them. A block has `path`, `error`,
    `header`, `column_names`, `first_record` and `records`. Records are padded to the header width,
    with null for missing fields and null markers. A file without records yields one row with null
    `records`. So does an invalid file, which has an `error` and a null header. With
    `distinct_names`, duplicate column names are also an error.

    Large files are split, validated and materialized to a scratch table eagerly. With `deferred`,
    they are instead split and validated each time the result is evaluated.
    """
    steps = _header_parsing_steps() | {"error": _error_column(distinct_names)}
    output_cols = [col(name) for name in ("error", "header", "column_names", "body")]
    is_large = col("size_bytes") > LARGE_FILE_BYTES
    small_df = _evaluate_steps_once(
        with_content(files_df.filter(~is_large)), steps, output_cols
    )
    small_df = _split_into_blocks(
        small_df.withColumn("first_record", lit(0).cast("long"))
    )
    if files_df.filter(is_large).isEmpty():
        return small_df, None
    chunks_df = read_file_parts(files_df.filter(is_large), partial(pieces, PIECE_BYTES))
    record_count = size(csv_format.split_records(col("body"))).alias("count")
    validated_df = _evaluate_steps_once(
        chunks_df.repartition("path", "part"),
        steps,
        [*output_cols, col("part"), record_count],
    )
    validated_df = validated_df if deferred else materialize(validated_df, "csv-pieces")
    return small_df, _split_into_blocks(
        _propagate_file_errors_and_offsets(validated_df)
    )


def _propagate_file_errors_and_offsets(validated_df: DataFrame) -> DataFrame:
    """Propagate any `error` to all chunks of its file, and add each chunk's record offset."""
    file_window = Window.partitionBy("path")
    offset = F.sum("count").over(file_window.orderBy("part")) - col("count")
    error = F.min("error").over(file_window)
    metadata_df = validated_df.select(
        "path", "part", error.alias("error"), offset.alias("first_record")
    )
    has_records = col("error").isNull() & (col("count") > 0)
    joined_df = validated_df.drop("error").join(metadata_df, ["path", "part"])
    return joined_df.filter(has_records | (col("part") == 0))


def _split_into_blocks(validated_df: DataFrame) -> DataFrame:
    is_valid = col("error").isNull()
    blocks = csv_format.split_blocks(when(is_valid, col("body")), BLOCK_RECORDS)
    block_offset = coalesce("block_idx", lit(0)) * BLOCK_RECORDS
    return validated_df.select(
        "*", posexplode_outer(blocks).alias("block_idx", "text")
    ).select(
        "path",
        "error",
        *(when(is_valid, col(name)).alias(name) for name in ("header", "column_names")),
        (col("first_record") + block_offset).alias("first_record"),
        transform(csv_format.split_records(col("text")), _fields).alias("records"),
    )


def read_csv_records(
    files_df: DataFrame,
    distinct_names: bool = False,
    keep_empty: bool = False,
    deferred: bool = False,
) -> DataFrame:
    """Read valid files as rows of `path`, `record_idx`, `header`, `column_names` and `fields`.

    With `keep_empty`, each file without records yields one row with null `fields`.
    """
    small_df, large_df = read_csv_blocks(files_df, distinct_names, deferred)
    blocks_df = small_df if large_df is None else small_df.union(large_df)
    records_df = blocks_df.select(
        "*", posexplode_outer("records").alias("at", "fields")
    )
    record_idx = col("first_record") + col("at")
    filtered_df = records_df if keep_empty else records_df.filter(col("at").isNotNull())
    return filtered_df.select(
        "path", record_idx.alias("record_idx"), "header", "column_names", "fields"
    )


def find_csv_errors(files_df: DataFrame) -> DataFrame:
    """Return `path` and `error` for each file that cannot be loaded as a table."""
    small_df, large_df = read_csv_blocks(files_df, distinct_names=True)
    return (
        (small_df if large_df is None else small_df.union(large_df))
        .select("path", "error")
        .dropna()
    )


def _fields(record: Column) -> Column:
    return pad_array(
        transform(csv_format.split_fields(record), marker_to_null), size("header")
    )


def _header_parsing_steps() -> dict[str, Column]:
    text, line = col("text"), col("line")
    # Regex matching replaces invalid bytes, so a header with any is no longer a prefix of the file.
    is_valid_header = (line != "") & text.startswith(line)
    return {
        "text": col("content").cast("string"),
        "line": csv_format.extract_header_line(text),
        "header": when(is_valid_header, csv_format.parse_header_fields(line)),
        "column_names": column_names(col("header")),
        "body": substr(text, length(line) + 1),
    }


def _error_column(distinct_names: bool) -> Column:
    text = col("text")
    body = col("body")
    num_columns = size("header")
    unclosed_quote_msg = "A quote is not closed"
    error = (
        when(~is_valid_utf8(text), "The file is not valid UTF-8")
        .when(
            col("header").isNull(),
            when(csv_format.is_blank(text), "The file has no header").otherwise(
                unclosed_quote_msg
            ),
        )
        .when(
            ~csv_format.is_well_formed(body, num_columns),
            when(~csv_format.is_well_formed(body), unclosed_quote_msg).otherwise(
                "A record has more fields than the header"
            ),
        )
    )
    if distinct_names:
        has_duplicate_names = size(array_distinct("column_names")) < num_columns
        error = error.when(has_duplicate_names, "Two headers give the same column name")
    return error


def _evaluate_steps_once(
    df: DataFrame, steps: dict[str, Column], output_cols: list[Column]
) -> DataFrame:
    """Add each step's column in order, then select `path` and `output_cols`, evaluated only once.

    Spark inlines a column's expression into every filter on it, unless it comes from a generator.
    """
    for name, column in steps.items():
        df = df.withColumn(name, column)
    return df.select("path", inline(array(struct(*output_cols))))
