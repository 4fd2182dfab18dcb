"""Read Excel workbooks into DataFrames.

A zip archive is not splittable, so each workbook is decoded by a single task (the format limits a
sheet to about a million rows). The task only splits the sheets into *blocks* of rows, each of which
also carries its sheet's dimensions and top rows. Header detection, cleaning and all later steps are
then Spark expressions that need no shuffle and no grouping by sheet.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    greatest,
    lit,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from snaplake.functions.arrays import pad_array
from snaplake.functions.headers import is_title_row
from snaplake.functions.paths import RAW_PREFIX, strip_zone_prefix
from snaplake.operators.skew import splittable_join
from snaplake.operators.unnest import unnest
from snaplake.sources.xlsx import UNREADABLE_WORKBOOK_ERRORS, Cells, read_sheets
from snaplake.sources.zones import get_latest_version_ids, select_versions, with_content
from snaplake.workspace import materialize

ROWS_PER_BLOCK = 1000
BYTES_PER_BATCH = 1024 * 1024

_CELLS_TYPE = pa.list_(pa.string())
_BLOCK_SCHEMA = pa.schema(
    [
        ("error", pa.string()),
        ("sheet", pa.string()),
        ("sheet_idx", pa.int32()),
        ("height", pa.int64()),
        ("width", pa.int32()),
        ("top_rows", pa.list_(_CELLS_TYPE)),
        ("labels_idx", pa.int64()),
        ("marked_columns", pa.list_(pa.int32())),
        ("first_row_idx", pa.int64()),
        ("rows", pa.list_(_CELLS_TYPE)),
    ]
)


def decode_workbooks(
    files: DataFrame, fail_fast: bool = False, mark: Collection[str] = ()
) -> DataFrame:
    """Decode each file into blocks, keeping its metadata and adding its raw-zone `source` path.

    An empty workbook produces one row with a null `sheet`. An unreadable one does the same and sets
    `error`, or fails the job if `fail_fast` is set. `marked_columns` holds the indices of the
    columns whose normalized label, in row `labels_idx`, matches one of the names in `mark`.

    Files from an archive table are decoded without repartitioning; `select_versions` balances them.
    """
    files = files if "content" in files.columns else with_content(files)
    schema = StructType(
        [*files.drop("content").schema, *from_arrow_schema(_BLOCK_SCHEMA)]
    )
    blocks = files.mapInArrow(partial(_decode_batches, mark), schema).withColumn(
        "source", strip_zone_prefix(RAW_PREFIX)
    )
    if fail_fast:
        raise_unreadable = raise_error(
            format_string("Unreadable workbook %s: %s", "path", "error")
        )
        blocks = blocks.where(
            when(col("error").isNull(), True).otherwise(raise_unreadable)
        )
    return blocks


def unreadable(files: DataFrame) -> DataFrame:
    """Return the `path`, `version_id` and `error` of each file that cannot be decoded."""
    return (
        decode_workbooks(files)
        .select("path", "version_id", "error")
        .dropna(subset="error")
    )


def decode_latest_readable(
    files: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the blocks of the latest readable version per path and group, plus any error rows.

    Older versions are decoded only when all newer ones are unreadable. Each pass tries eight times
    as many versions as the previous one, which keeps both long histories and long runs of corrupt
    uploads cheap.
    """
    group_keys = ["path", *group_cols]
    version_keys = ["path", "version_id"]
    is_readable = col("error").isNull()
    results, remaining, num_versions = [], files, 1
    while True:
        candidates = select_versions(
            files, get_latest_version_ids(remaining, group_cols, num_versions)
        )
        blocks = materialize(decode_workbooks(candidates), "blocks")
        failures = blocks.where(~is_readable)
        if num_versions > 1:
            latest_readable = get_latest_version_ids(
                blocks.where(is_readable), group_cols
            ).select(*version_keys)
            blocks = splittable_join(
                blocks, latest_readable, version_keys, "left_semi"
            ).unionByName(failures)
        results.append(blocks)
        retry_groups = (
            failures.groupBy(*group_keys).count().where(col("count") == num_versions)
        )
        if retry_groups.isEmpty():
            return reduce(DataFrame.unionByName, results)
        remaining = remaining.join(failures, version_keys, "left_anti")
        remaining = splittable_join(remaining, retry_groups, group_keys, "left_semi")
        num_versions = num_versions * 8


def with_headers(blocks: DataFrame) -> DataFrame:
    """Add the sheet's `header`, its `header_idx` and the number of `data_rows` below it.

    The header is the first row, or the second if the first is a title.
    """
    header_idx = is_title_row(get("top_rows", 0)).cast("int")
    return blocks.withColumn("header_idx", header_idx).withColumns(
        {
            "header": pad_array(get("top_rows", "header_idx"), col("width")),
            "data_rows": greatest(col("height") - col("header_idx") - 1, lit(0)),
        }
    )


def filter_sheets_with_data(blocks: DataFrame) -> DataFrame:
    """Apply `with_headers` and keep the blocks of sheets that have rows below the header."""
    return with_headers(blocks).where(col("data_rows") > 0)


def explode_grid_rows(blocks: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode blocks into one row per sheet row, with the given columns, `row_idx` and `cells`."""
    projected = blocks.select(*columns, "first_row_idx", "width", "rows")
    rows = unnest(projected, "rows", "row_idx", "cells")
    return rows.withColumns(
        {
            "row_idx": col("first_row_idx") + col("row_idx"),
            "cells": pad_array(col("cells"), col("width")),
        }
    ).drop("first_row_idx", "width", "rows")


def data_rows(sheets: DataFrame, *columns: Column | str) -> DataFrame:
    """Like `explode_grid_rows`, but return only the rows below the header."""
    rows = explode_grid_rows(sheets, *columns, "header_idx")
    return rows.where(col("row_idx") > col("header_idx")).drop("header_idx")


def _decode_batches(
    mark: Collection[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = batch.drop_columns("content")
        file_indices = []
        blocks = []
        buffered_bytes = 0
        for file_idx, content in enumerate(batch["content"]):
            for block in _read_workbook_blocks(content.as_py(), mark):
                file_indices.append(file_idx)
                blocks.append(block)
                buffered_bytes += block["rows"].get_total_buffer_size()
                if buffered_bytes >= BYTES_PER_BATCH:
                    yield _to_record_batch(files.take(file_indices), blocks)
                    file_indices, blocks, buffered_bytes = [], [], 0
        if blocks:
            yield _to_record_batch(files.take(file_indices), blocks)


def _to_record_batch(files: pa.RecordBatch, blocks: list[dict]) -> pa.RecordBatch:
    row_arrays = [block.pop("rows") for block in blocks]
    offsets = list(accumulate(map(len, row_arrays), initial=0))
    rows = pa.ListArray.from_arrays(offsets, pa.concat_arrays(row_arrays))
    block_metadata = pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA).drop_columns(
        "rows"
    )
    columns = [*files.columns, *block_metadata.columns, rows]
    return pa.RecordBatch.from_arrays(columns, files.schema.names + _BLOCK_SCHEMA.names)


def _read_workbook_blocks(content: bytes, mark: Collection[str]) -> list[dict]:
    """Read all blocks, buffering them as Arrow arrays because any error fails the whole workbook."""
    empty_block = {"rows": pa.array([], _CELLS_TYPE)}
    try:
        blocks = [
            block | {"sheet": name, "sheet_idx": sheet_idx}
            for sheet_idx, (name, rows) in enumerate(read_sheets(content))
            for block in _split_sheet_into_blocks(rows, mark)
        ]
    except UNREADABLE_WORKBOOK_ERRORS as error:
        return [empty_block | {"error": f"{type(error).__name__}: {error}"}]
    return blocks or [empty_block]


def _split_sheet_into_blocks(
    rows: Iterator[Cells], mark: Collection[str]
) -> list[dict]:
    blocks = []
    top_rows = []
    label_finder = _LabelRowFinder(mark)
    height = 0
    width = 0
    while chunk := list(islice(rows, ROWS_PER_BLOCK)):
        blocks.append({"first_row_idx": height, "rows": pa.array(chunk, _CELLS_TYPE)})
        # The header is one of the first two rows.
        top_rows = (top_rows + chunk)[:2]
        label_finder.look_at(chunk, height)
        height = height + len(chunk)
        width = max(width, *map(len, chunk))
    sheet_metadata = {
        "height": height,
        "width": width,
        "top_rows": top_rows,
    } | label_finder.found
    return [block | sheet_metadata for block in blocks]


class _LabelRowFinder:
    """Finds a sheet's column labels, which extra title rows may push below the detected header.

    The label row is the first row with two or more values, and the search stops there. A
    single-column sheet has no such row, so an earlier row with one value is also accepted if that
    value is one of the target labels.
    """

    def __init__(self, target_labels: Collection[str]):
        self.sought = target_labels
        self.found = {}
        self.over = not target_labels

    def look_at(self, rows: list[Cells], first_row_idx: int) -> None:
        for row_idx, cells in enumerate(rows, first_row_idx):
            if self.over:
                return
            names = [
                re.sub("[ .]", "_", (cell or "").lower().strip()) for cell in cells
            ]
            matched_indices = [
                col_idx for col_idx, name in enumerate(names) if name in self.sought
            ]
            self.over = sum(map(bool, names)) > 1
            if matched_indices and (self.over or not self.found):
                self.found = {"labels_idx": row_idx, "marked_columns": matched_indices}
