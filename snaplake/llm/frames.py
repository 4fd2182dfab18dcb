"""Helpers for corpus operators to run Python on Spark and materialize intermediate tables."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaplake.llm.arrays import find_run_starts
from snaplake.operators.skew import get_shuffle_partitions
from snaplake.workspace import materialize

S = TypeVar("S")
T = TypeVar("T")
Columns = Sequence[np.ndarray | pa.Array | list]

# Approximate text size of a sub-batch. Documents are never split, so a long one can exceed it.
SUB_BATCH_BYTES = 2 * 1024 * 1024
MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_settings: list[str] = []


def doc_sort_key() -> Column:
    """Return a sort key that orders documents by `doc_id`, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def text_hash_key() -> Column:
    """Return a hash of `text` that distinguishes documents with the same `doc_id`."""
    return xxhash64("text")


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def compute_num_shards(df: DataFrame, total_size: int | None, shard_size: int) -> int:
    """Return enough shards to saturate the cluster and average at most `shard_size` each."""
    return max(get_shuffle_partitions(df), -(-(total_size or 0) // shard_size))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each write in this context as soon as it commits.

    Spark otherwise retains them until the next garbage collection, so a multi-step job would
    need disk space for all of its shuffles at once.
    """
    with _cleanup_lock:
        _cleanup_settings.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _cleanup_settings.pop())


def store(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Materialize `df` as a table in the shared scratch space and clean up its shuffle files."""
    with shuffles_released(df.sparkSession):
        return materialize(df, name, lasting=lasting)


def _value_lengths(column: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def iter_sub_batches(
    *columns: pa.Array, slab_bytes: int = SUB_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices that split rows into consecutive sub-batches by text or list length."""
    sizes = sum(map(_value_lengths, columns))
    starts = find_run_starts(
        np.cumsum(sizes, dtype=np.int64) // slab_bytes
    ).tolist() or [0]
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to sub-batches sized by its first (text) column."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_sub_batches(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield columns in `schema` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_sub_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slab_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to sub-batches sized by the `text` column. It may return any number of rows."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_sub_batches(batch["text"], slab_bytes=slab_bytes):
                yield func(batch[row_slice])

    return map_batches(df, process_partition, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Return a getter that lazily builds and caches `factory(source)` once per Python worker.

    `source` is broadcast, so it should be small, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_build
