"""Writers for files whose names are derived from the data.

Spark's writers generate their own file names and require one schema for all files, so tasks write
these files through Arrow. Writes are atomic and a file's bytes depend only on its rows, which
makes retried and speculative tasks idempotent.

The writers are lazy: they return one receipt (a row of write metadata) per file, and write the
files when those receipts are evaluated. Callers should materialize the receipts and use that copy.
"""

import errno
import hashlib
import os
import posixpath
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial, reduce
from itertools import chain, groupby
from operator import or_
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from snaplake.filesystem import open_arrow_filesystem, resolve_executor_uri
from snaplake.functions.value_types import resolve_common_type
from snaplake.operators.skew import get_shuffle_partitions

RECEIPTS_PER_BATCH = 1000
ROW_GROUP_BYTES = 64 * 1024 * 1024

# Errors caused by the file path itself, which a retry would not fix.
_INVALID_PATH_ERRNOS = {
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.EILSEQ,
}
_ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}

# A factory opens a key's file. A writer takes it and the key's rows, and returns receipt fields.
_StreamFactory = Callable[[], AbstractContextManager[pa.NativeFile]]
_Writer = Callable[[_StreamFactory, pa.StructScalar, Iterator[pa.StructScalar]], dict]


def repartition_by_file_key(chunks_df: DataFrame) -> DataFrame:
    """Repartition by `key`. Partitions are not coalesced, as each file costs a storage request."""
    return chunks_df.repartition(get_shuffle_partitions(chunks_df), "key")


def write_text_files(
    chunks_df: DataFrame, output_dir: str, gathered: bool = False
) -> DataFrame:
    """Concatenate each `key`'s `text` chunks, ordered by `part`, into `<output_dir>/<key>`.

    Chunks are streamed, so file size is not limited by memory. Each receipt contains the remaining
    columns of the key's first chunk, plus `size_bytes` and `sha256`. If that chunk's text is null,
    a receipt is returned but no file is written. Set `gathered` to skip the shuffle when each
    key's chunks are already in the same partition.
    """
    partitioned_df = chunks_df if gathered else repartition_by_file_key(chunks_df)
    sorted_df = partitioned_df.sortWithinPartitions("key", "part").drop("part")
    extra_fields = [("size_bytes", pa.int64()), ("sha256", pa.string())]
    receipt_schema = pa.schema(
        [*to_arrow_schema(sorted_df.drop("text").schema), *extra_fields]
    )
    return _write_file_per_group(
        sorted_df, "key", output_dir, _write_text, receipt_schema
    )


def write_parquet_files(blocks_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each `path`'s blocks to `<output_dir>/<key>` as Snappy Parquet with its own schema.

    A path's blocks must be contiguous within one partition. Each has `column_names`, string
    `records`, and per-column type bitmasks in `kinds`, from which the schema is inferred. Blocks
    are buffered in memory up to the first with null `kinds`, and streamed after that.

    Each receipt contains the remaining columns of the path's first block, plus `row_count` and
    `column_types`. If that block's `column_names` is null, a receipt is returned but no file is
    written. A key that is not a valid file path is reported in `error`.
    """
    extra_fields = [("row_count", pa.int64()), ("column_types", pa.list_(pa.string()))]
    receipt_schema = pa.schema(
        [*to_arrow_schema(blocks_df.drop("records", "kinds").schema), *extra_fields]
    )
    return _write_file_per_group(
        blocks_df, "path", output_dir, _write_parquet, receipt_schema
    )


def _write_file_per_group(
    df: DataFrame, by: str, output_dir: str, write: _Writer, receipt: pa.Schema
) -> DataFrame:
    task = partial(
        _run_write_task,
        by,
        resolve_executor_uri(df.sparkSession, output_dir),
        write,
        receipt,
    )
    return df.mapInArrow(task, from_arrow_schema(receipt))


def _run_write_task(
    by: str,
    uri: str,
    write: _Writer,
    receipt: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem = open_arrow_filesystem(uri)
    receipts = []
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, group in groupby(rows, lambda row: row[by].as_py()):
        first = next(group)
        metadata = {
            name: first[name].as_py() for name in receipt.names if name in first
        }
        create = partial(create_file, filesystem, metadata["key"])
        receipts.append(metadata | write(create, first, group))
        if len(receipts) == RECEIPTS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(receipts, receipt)
            receipts = []
    yield pa.RecordBatch.from_pylist(receipts, receipt)


@contextmanager
def create_file(filesystem: FileSystem, key: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then move it into place. Escapes `key` against path traversal."""
    dot_escapes = {".": "%2E", "..": "%2E%2E"}
    path = "/".join(
        dot_escapes.get(segment, segment) for segment in key.split("/") if segment
    )
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f".{uuid4().hex}.draft")
    filesystem.base_fs.create_dir(posixpath.join(filesystem.base_path, parent_dir))
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)
        raise


def _write_text(
    create: _StreamFactory, first: pa.StructScalar, rest: Iterator[pa.StructScalar]
) -> dict:
    if not first["text"].is_valid:
        return {}
    digest = hashlib.sha256()
    with create() as stream:
        for chunk in chain([first], rest):
            data = chunk["text"].as_buffer()
            stream.write(data)
            digest.update(data)
        return {"size_bytes": stream.tell(), "sha256": digest.hexdigest()}


def _write_parquet(
    create: _StreamFactory, first: pa.StructScalar, rest: Iterator[pa.StructScalar]
) -> dict:
    names = first["column_names"].as_py()
    if names is None:
        return {}
    buffered = [first]
    while buffered[-1]["kinds"].is_valid and (block := next(rest, None)) is not None:
        buffered.append(block)
    type_masks = zip(
        *(block["kinds"].as_py() for block in buffered if block["kinds"].is_valid)
    )
    types = [
        resolve_common_type(reduce(or_, column_masks)) for column_masks in type_masks
    ]
    schema = pa.schema(
        zip(names, (_ARROW_TYPES.get(name, pa.string()) for name in types))
    )
    row_count = 0
    try:
        with create() as stream, pq.ParquetWriter(
            stream, schema, compression="snappy"
        ) as writer:
            for records in _iter_row_groups(chain(buffered, rest)):
                string_columns = (
                    pc.list_element(records, i) for i in range(len(names))
                )
                writer.write_table(
                    pa.table(
                        list(map(_cast_strings, string_columns, types)), schema=schema
                    )
                )
                row_count += len(records)
    except OSError as error:
        if error.errno not in _INVALID_PATH_ERRNOS:
            raise
        return {
            "column_names": None,
            "error": f"Cannot write the file: {os.strerror(error.errno)}",
        }
    return {"row_count": row_count, "column_types": types}


def _iter_row_groups(blocks: Iterator[pa.StructScalar]) -> Iterator[pa.ChunkedArray]:
    row_group, size_bytes = [], 0
    for block in blocks:
        if size_bytes >= ROW_GROUP_BYTES:
            yield pa.chunked_array(row_group)
            row_group, size_bytes = [], 0
        row_group.append(block["records"].values)
        size_bytes += row_group[-1].nbytes
    yield pa.chunked_array(row_group)


def _cast_strings(texts: pa.ChunkedArray, type_name: str) -> pa.ChunkedArray:
    if type_name == "string":
        return texts
    return pc.ascii_trim(texts, " +").cast(_ARROW_TYPES[type_name])
