"""Tables written incrementally by a stream, one micro-batch at a time.

Each micro-batch writes to its own partitions. When Spark replays a batch after a failure, it
overwrites them, so no rows are lost or duplicated, and write cost is proportional to batch size.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from snaplake.filesystem import (
    exists,
    has_success_marker,
    list_numbered_partitions,
    write_with_success_marker,
)
from snaplake.functions.days import DATE_PARTITION_COLUMNS, partition_folder
from snaplake.workspace import create_empty_df, materialize


class _BaseLog:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*paths).select(*self.columns, "batch")

    def _read_existing(self, partitions: Iterable[str]) -> DataFrame:
        paths = (f"{self.root}/{partition}" for partition in partitions)
        return self._read([path for path in paths if exists(self.spark, path)])


class DailyLog(_BaseLog):
    """An append-only table partitioned as '<day>/batch=N', so reading a day lists only that day."""

    def append(self, df: DataFrame, batch_id: int, *partition_cols: str) -> None:
        """Write a micro-batch, subpartitioning each day by `partition_cols`."""
        writer = df.select(*self.columns, lit(batch_id).alias("batch")).write
        writer = writer.partitionBy(*DATE_PARTITION_COLUMNS, *partition_cols, "batch")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.root, mode="overwrite"
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given days (all by default), including the `batch` column."""
        return self._read_existing(
            [""] if days is None else map(partition_folder, days)
        )


class BucketLog(_BaseLog):
    """An append-only table partitioned as 'bucket=B/batch=N', so a key's history is in one bucket.

    The number of buckets must not change once the table has been written.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        num_buckets: int,
    ):
        super().__init__(spark, root, schema)
        self.keys = list(keys)
        self.buckets = num_buckets
        self._bucket = pmod(xxhash64(*keys), num_buckets).alias("bucket")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and read it back, including the `batch` column."""
        bucketed_df = df.select(
            *self.columns, self._bucket, lit(batch_id).alias("batch")
        )
        writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy(
            "bucket", "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.root, mode="overwrite"
        )
        return self._read_existing(
            f"bucket={n}/batch={batch_id}" for n in range(self.buckets)
        )

    def history(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows for the keys in `keys_df`, with `batch`. Lists only matching buckets."""
        partitions = [
            f"bucket={row.bucket}"
            for row in keys_df.select(self._bucket).distinct().collect()
        ]
        df = self._read_existing(partitions)
        if not partitions:
            return df
        return df.join(
            materialize(keys_df.select(*self.keys), "keys"), self.keys, "left_semi"
        )


class BatchLog(_BaseLog):
    """An append-only table partitioned as 'batch=N'. Readers see only committed micro-batches."""

    def append(self, df: DataFrame, batch_id: int, *partition_cols: str) -> DataFrame:
        """Write a micro-batch, subpartitioned by `partition_cols`, and read it back."""
        path = self._folder(batch_id)
        write_with_success_marker(
            df.select(*self.columns), path, "overwrite", partition_cols
        )
        return self.read_batches([batch_id]).drop("batch")

    def read(self) -> DataFrame:
        """Read all committed micro-batches."""
        return self.read_batches(self.batch_ids()).drop("batch")

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given micro-batches, including the `batch` column."""
        return self._read([self._folder(batch_id) for batch_id in batch_ids])

    def batch_ids(self, after: int = -1, before: int | None = None) -> list[int]:
        """List committed batch IDs strictly between `after` and `before`, newest first.

        Only the latest batch can be uncommitted.
        """
        all_ids = list_numbered_partitions(self.spark, self.root, "batch")
        ids_in_range = (
            n for n in all_ids if after < n and (before is None or n < before)
        )
        return list(
            dropwhile(
                lambda n: not has_success_marker(self.spark, self._folder(n)),
                ids_in_range,
            )
        )

    def has_folder(self, batch_id: int, *names: str) -> bool:
        """Check whether a micro-batch has any of the given top-level subdirectories."""
        return any(
            exists(self.spark, f"{self._folder(batch_id)}/{name}") for name in names
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key. Each micro-batch writes only its changed rows.

    The table is compacted into a full snapshot every `compact_every` batches, so a reader merges
    one snapshot with at most that many change batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 32,
    ):
        self.changes = BatchLog(spark, f"{root}/changes", schema)
        self.copies = BatchLog(spark, f"{root}/copies", schema)
        self.keys = list(keys)
        self.compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `df`, which must have at most one row per key, and return the written rows."""
        written_df = self.changes.append(df, batch_id)
        if (
            batch_id + 1
        ) % self.compact_every == 0 and batch_id not in self.copies.batch_ids():
            self.copies.append(self.read(before=batch_id + 1), batch_id)
        return written_df

    def add(self, counts_df: DataFrame, batch_id: int) -> None:
        """Add `counts_df` to the running totals, summing every non-key column."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.changes.columns
            if name not in self.keys
        ]
        increments_df = counts_df.groupBy(*self.keys).agg(*sum_exprs)
        previous_df = self.read(before=batch_id).join(
            increments_df, self.keys, "left_semi"
        )
        self.upsert(
            increments_df.unionByName(previous_df).groupBy(*self.keys).agg(*sum_exprs),
            batch_id,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally using only batches earlier than `before`."""
        snapshot_ids = self.copies.batch_ids(before=before)[:1]
        change_ids = self.changes.batch_ids(
            after=max(snapshot_ids, default=-1), before=before
        )
        df = self.changes.read_batches(change_ids)
        if snapshot_ids:
            df = df.union(self.copies.read_batches(snapshot_ids))
        if len(snapshot_ids) + len(change_ids) <= 1:
            return df.drop("batch")
        latest_row = max_by(struct(*self.changes.columns), "batch").alias("newest")
        return df.groupBy(*self.keys).agg(latest_row).select("newest.*")
