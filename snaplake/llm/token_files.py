"""Read and write a corpus as binary files of token ids, sorted by document id.

A directory contains `part-<number>.s8b` files and a `manifest` Parquet table, which lists them and
is committed last. Each file has the following layout, with all numbers little-endian:

    words          64 bits each; see `simple8b`
    block offsets  64 bits for each block's first word, plus one for the end of the last block
    documents      per document: id (64 bits), end offset of its tokens (64) and id validity flag (8)
    trailer        word, block and document counts (64 bits each), followed by `MAGIC`

Files are written atomically, so task retries are safe.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snaplake.filesystem import (
    exists,
    open_arrow_filesystem,
    resolve_executor_uri,
    write_with_success_marker,
)
from snaplake.llm.arrays import find_run_starts, to_binary_array
from snaplake.llm.frames import (
    Columns,
    doc_sort_key,
    map_batches,
    shuffles_released,
    iter_sub_batches,
    text_hash_key,
)
from snaplake.llm.simple8b import IDS_PER_BLOCK, decode, encode
from snaplake.llm.tokenizing import DocumentTokenizer, unpack_ids
from snaplake.operators.skew import get_shuffle_partitions, skew_safe_sort
from snaplake.sinks.files import create_file

MAGIC = b"S8BTOK01"
IDS_PER_READ = 1_000_000

_TRAILER_FORMAT = "<3q8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("has_id", "?")])
_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, size_bytes long"


def write_token_files(
    docs: DataFrame, tokenizer: DocumentTokenizer, folder: str
) -> DataFrame:
    """Tokenize every row, write the token ids to a new directory, and return the manifest.

    Null and empty texts produce only the end-of-document token. Rows with a null `doc_id` sort
    last, ties on `doc_id` are broken by text hash, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"Token files need a new folder, but {folder} exists")
    sorted_df = skew_safe_sort(
        docs.select(col("doc_id").cast("long"), "text"), doc_sort_key(), text_hash_key()
    )
    manifest_df = map_batches(
        sorted_df,
        partial(_write_partition, tokenizer, resolve_executor_uri(spark, folder)),
        _MANIFEST_SCHEMA,
    )
    with shuffles_released(spark):
        write_with_success_marker(manifest_df, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `file` with its `n_docs`, `n_tokens`, `size_bytes` and `start` token offset."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    running_total = F.sum("n_tokens").over(Window.orderBy("file"))
    return manifest_df.withColumn("start", running_total - col("n_tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, global `start` token offset, `n_tokens` and `ids`."""
    manifest_df = read_manifest(spark, folder)
    repartitioned_df = manifest_df.repartition(get_shuffle_partitions(manifest_df))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    docs = map_batches(
        repartitioned_df, partial(_read, resolve_executor_uri(spark, folder)), schema
    )
    return docs.withColumn("ids", unpack_ids("ids", "<u4"))


class TokenFileReader:
    """Random-access reader for a token file that decodes only the blocks in the requested range."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        trailer = source.read_at(trailer_size, max(0, source.size() - trailer_size))
        if not trailer.endswith(MAGIC):
            raise ValueError("This is not a complete token file")
        n_words, n_blocks, n_docs, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        self._offsets = self._array(n_words, n_blocks + 1, np.dtype("<i8"))
        self.documents = self._array(n_words + n_blocks + 1, n_docs, _DOCUMENT_DTYPE)
        self.bounds = np.append(0, self.documents["end"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from `start` (inclusive) to `end` (exclusive)."""
        start_block = start // IDS_PER_BLOCK
        end_block = -(-end // IDS_PER_BLOCK)
        offsets = self._offsets[start_block : end_block + 1]
        n_skipped = start_block * IDS_PER_BLOCK
        words = self._array(offsets[0], offsets[-1] - offsets[0], np.dtype("<u8"))
        n_ids = min(end_block * IDS_PER_BLOCK, self.bounds[-1]) - n_skipped
        return decode(words, offsets - offsets[0], n_ids)[
            start - n_skipped : end - n_skipped
        ]

    def _array(self, word_offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, 8 * word_offset), dtype
        )


def _write_partition(
    tokenizer: DocumentTokenizer, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Stream a partition to its token file, buffering only a partial block between sub-batches."""
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():08d}.s8b"
    block_offsets = [0]
    doc_entries = []
    pending_ids = np.empty(0, tokenizer.id_type)
    n_tokens = 0
    with create_file(open_arrow_filesystem(uri), filename) as stream:

        def write_blocks(ids: np.ndarray) -> None:
            words, word_offsets = encode(ids)
            block_offsets.extend((block_offsets[-1] + word_offsets[1:]).tolist())
            stream.write(words.tobytes())

        for rows in (
            batch[row_slice]
            for batch in chain([first_batch], batches)
            for row_slice in iter_sub_batches(batch["text"])
        ):
            ids, doc_offsets = tokenizer.encode(rows["text"])
            fields = (
                rows["doc_id"].fill_null(0),
                n_tokens + doc_offsets[1:],
                rows["doc_id"].is_valid(),
            )
            doc_entries.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE))
            n_tokens += len(ids)
            ids = np.concatenate([pending_ids, ids])
            full_blocks, pending_ids = np.split(
                ids, [len(ids) - len(ids) % IDS_PER_BLOCK]
            )
            write_blocks(full_blocks)
        write_blocks(pending_ids)
        doc_index = np.concatenate(doc_entries)
        stream.write(np.array(block_offsets, "<i8").tobytes() + doc_index.tobytes())
        stream.write(
            struct.pack(
                _TRAILER_FORMAT,
                block_offsets[-1],
                len(block_offsets) - 1,
                len(doc_index),
                MAGIC,
            )
        )
        size_bytes = stream.tell()
    yield [filename], [len(doc_index)], [n_tokens], [size_bytes]


def _read(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_arrow_filesystem(uri).open_input_file(entry["file"]) as source:
            reader = TokenFileReader(source)
            chunk_starts = find_run_starts(reader.bounds[1:] // IDS_PER_READ)
            for start, end in pairwise([*chunk_starts, len(reader.documents)]):
                doc_entries, doc_offsets = (
                    reader.documents[start:end],
                    reader.bounds[start : end + 1],
                )
                doc_ids = pa.array(
                    doc_entries["doc_id"].copy(), mask=~doc_entries["has_id"]
                )
                ids = to_binary_array(
                    reader.ids(doc_offsets[0], doc_offsets[-1]),
                    doc_offsets - doc_offsets[0],
                )
                yield doc_ids, entry["start"] + doc_offsets[:-1], np.diff(
                    doc_offsets
                ), ids
