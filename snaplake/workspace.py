"""Shared scratch storage and Spark helpers for materialization, local data and concurrency."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaplake.filesystem import delete_on_exit, delete_temp_dir

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 6

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snaplake-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch directory path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables that `materialize` creates in this context when it exits."""
    token = _scoped_folders.set(folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            delete_temp_dir(spark, folder)


def materialize(
    df: DataFrame, name: str, partition_by: Iterable[str] = (), lasting: bool = False
) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics for downstream joins. The table is deleted when the enclosing `scratch_scope`
    exits, or on application exit if `lasting` is set or no scope is active.
    """
    folder = new_scratch_folder(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(folder)
    if lasting or (scope := _scoped_folders.get()) is None:
        delete_on_exit(df.sparkSession, folder)
    else:
        scope.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect planning metadata, such as table names, raising if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all and raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_actions = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]
