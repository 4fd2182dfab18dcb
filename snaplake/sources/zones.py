"""Read data lake zones into DataFrames with one row per file.

A zone is either a folder of files or a Parquet table that archives them. Both expose `path`,
`modified_at` and `size_bytes`, so jobs can filter on metadata before reading any file content.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    lit,
    octet_length,
    row_number,
    struct,
    timestamp_micros,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from snaplake.filesystem import exists, open_arrow_filesystem, resolve_executor_uri
from snaplake.functions.paths import (
    CURATED_PREFIX,
    MANIFEST_DIR,
    PROCESSED_PREFIX,
    RAW_PREFIX,
    RETIRED_DIR,
    extract_top_folder,
)
from snaplake.operators.skew import BROADCAST_BYTES
from snaplake.sinks.retired import get_tombstone_table
from snaplake.sources.tables import SCHEMAS
from snaplake.workspace import create_local_df, materialize

BYTES_PER_TASK = 32 * 1024 * 1024
FOLDERS_PER_TASK = 500

_VERSION_KEY = ["path", "version_id"]
_ARCHIVE_TABLES = {
    RAW_PREFIX: "raw_files",
    PROCESSED_PREFIX: "processed_files",
    CURATED_PREFIX: "curated_files",
}
_LISTING_SCHEMA = pa.schema(
    [
        ("key", pa.string()),
        ("is_file", pa.bool_()),
        ("modified_micros", pa.int64()),
        ("size_bytes", pa.int64()),
    ]
)
_ARROW_TO_SPARK_TYPES = {"int64": "long", "bool": "boolean", "large_string": "string"}


def read_zone(spark: SparkSession, location: str, zone: str) -> DataFrame:
    """Return the files in a zone, with the zone prefix on their paths.

    `zone` is `RAW_PREFIX`, `PROCESSED_PREFIX` or `CURATED_PREFIX`. A location ending in '.parquet'
    is read as an archive table. Any other is listed as a folder, excluding tombstoned files.
    """
    schema = SCHEMAS[_ARCHIVE_TABLES[zone]]
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(location)
    is_metadata_file = coalesce(
        extract_top_folder().isin(MANIFEST_DIR, RETIRED_DIR), lit(False)
    )
    files = list_files(spark, location, zone).where(~is_metadata_file)
    if (tombstones := get_tombstone_table(spark, location)).location():
        tombstoned_paths = tombstones.read().select(
            concat(lit(zone), "key").alias("path")
        )
        files = files.join(tombstoned_paths, "path", "left_anti").select(files.columns)
    if zone == CURATED_PREFIX:
        return _repartition_by_size(files).mapInArrow(_read_footers, schema)
    return files


def list_files(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """List a folder recursively in parallel, redistributing unvisited subfolders after each pass.

    Spark's built-in file sources skip empty files and names starting with '_', both of which occur
    in uploads. A folder holds one version per path, whose `version_id` is a hash of its metadata.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"No such folder: {folder}")
    root = resolve_executor_uri(spark, folder)
    walk = partial(_walk_folders, root, FOLDERS_PER_TASK)
    pending_folders = create_local_df(spark, [("",)], "key string")
    listings = []
    while not pending_folders.isEmpty():
        repartitioned = pending_folders.repartition(
            spark.sparkContext.defaultParallelism, "key"
        )
        entries = materialize(
            repartitioned.mapInArrow(walk, from_arrow_schema(_LISTING_SCHEMA)),
            "listing",
        )
        listings.append(entries.where("is_file"))
        pending_folders = entries.where(~col("is_file")).select("key")
    return reduce(DataFrame.union, listings).select(
        xxhash64("key", "modified_micros", "size_bytes").alias("version_id"),
        concat(lit(prefix), "key").alias("path"),
        timestamp_micros("modified_micros").alias("modified_at"),
        "size_bytes",
        struct(lit(root).alias("root"), "key").alias("location"),
    )


def get_latest_version_ids(
    files: DataFrame, group_cols: Sequence[str] = (), count: int = 1
) -> DataFrame:
    """Return `version_id`, `modified_at` and `size_bytes` of the latest versions per path and group.

    Spark drops older versions before the shuffle, so paths with many versions do not cause skew.
    """
    newest_first = (desc("modified_at"), desc("version_id"))
    rank = row_number().over(
        Window.partitionBy("path", *group_cols).orderBy(*newest_first)
    )
    versions = files.select(
        "path", *group_cols, "version_id", "modified_at", "size_bytes"
    )
    return versions.withColumn("rank", rank).where(col("rank") <= count).drop("rank")


def get_latest_versions(
    files: DataFrame, group_cols: Sequence[str] = (), count: int = 1
) -> DataFrame:
    """Return the full rows for `get_latest_version_ids`. Versions are ranked on metadata only."""
    return select_versions(files, get_latest_version_ids(files, group_cols, count))


def select_versions(files: DataFrame, selected_versions: DataFrame) -> DataFrame:
    """Filter files to the given versions, shuffling archive content once into balanced partitions.

    If the version list is small enough to broadcast, the filter is applied before the shuffle.
    """
    if "content" not in files.columns:
        return files.join(selected_versions, _VERSION_KEY, "left_semi")
    key_bytes = octet_length(to_json(struct(*_VERSION_KEY)))
    content_bytes, total_key_bytes = selected_versions.agg(
        F.sum("size_bytes"), F.sum(key_bytes)
    ).first()
    versions = selected_versions.select(*_VERSION_KEY)
    if (total_key_bytes or 0) <= BROADCAST_BYTES:
        selected_files = files.join(broadcast(versions), _VERSION_KEY, "left_semi")
        return _repartition_by_size(selected_files, content_bytes, _VERSION_KEY)
    # Use an inner join: Spark would push a semi join below the repartition and shuffle twice.
    return repartition_versions(files).join(
        versions.distinct().hint("shuffle_hash"), _VERSION_KEY
    )


def repartition_versions(files: DataFrame) -> DataFrame:
    """Repartition files by version key, scaling the partition count with their total size."""
    return _repartition_by_size(files, _total_bytes(files), _VERSION_KEY)


def with_content(files: DataFrame) -> DataFrame:
    """Return the files with their `content`, in enough partitions to use all cores."""
    if "content" not in files.columns:
        return read_file_parts(files, lambda file: [file.read()]).drop("part")
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        _repartition_by_size(files) if len(files.inputFiles()) < parallelism else files
    )


def read_file_parts(
    files: DataFrame, read: Callable[[pa.NativeFile], Iterable[bytes]]
) -> DataFrame:
    """Apply `read` to each open file and return one row per `content` chunk, numbered by `part`."""
    metadata_schema = files.drop("location", "content").schema
    schema = StructType(
        [*metadata_schema, *StructType.fromDDL("part int, content binary")]
    )
    partitioned = (
        files
        if "content" in files.columns
        else _repartition_by_size(files, _total_bytes(files))
    )
    return partitioned.mapInArrow(partial(_read_parts, read), schema)


def _total_bytes(files: DataFrame) -> int | None:
    return files.agg(F.sum("size_bytes")).first()[0]


def _repartition_by_size(
    files: DataFrame, size: int | None = None, by: Sequence[str] = ("path",)
) -> DataFrame:
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max((size or 0) // BYTES_PER_TASK, parallelism), *by)


def _walk_folders(
    root: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the given folders and up to `budget` subfolders, yielding files and unvisited folders."""
    filesystem = open_arrow_filesystem(root)
    for batch in batches:
        queue = deque(batch["key"].to_pylist())
        while queue:
            entries = []
            for entry in filesystem.get_file_info(FileSelector(queue.popleft())):
                if entry.type == FileType.Directory and budget > 0:
                    queue.append(entry.path)
                    budget -= 1
                elif entry.type in (FileType.File, FileType.Directory):
                    modified_micros = (entry.mtime_ns or 0) // 1000
                    entries.append(
                        (entry.path, entry.is_file, modified_micros, entry.size)
                    )
            if entries:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(entries, pa.struct(_LISTING_SCHEMA))
                )


def _open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.NativeFile]]:
    """Yield each file's metadata as a single-row batch, along with an open file handle."""
    filesystems = {}
    for batch in batches:
        if "content" in batch.column_names:
            rows = batch.drop_columns("content")
            for row_idx, content in enumerate(batch["content"]):
                yield rows.slice(row_idx, 1), pa.BufferReader(content.as_buffer())
            continue
        rows = batch.drop_columns("location")
        for row_idx, location in enumerate(batch["location"].to_pylist()):
            if location["root"] not in filesystems:
                filesystems[location["root"]] = open_arrow_filesystem(location["root"])
            with filesystems[location["root"]].open_input_file(location["key"]) as file:
                yield rows.slice(row_idx, 1), file


def _read_parts(
    read: Callable[[pa.NativeFile], Iterable[bytes]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, file in _open_files(batches):
        for part, content in enumerate(read(file)):
            row_with_part = row.append_column("part", pa.array([part], pa.int32()))
            yield row_with_part.append_column(
                "content", pa.array([content], pa.binary())
            )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_columns_type = pa.list_(
        pa.struct([("name", pa.string()), ("type", pa.string())])
    )
    for row, file in _open_files(batches):
        try:
            fields = ((field.name, str(field.type)) for field in pq.read_schema(file))
            columns = [
                (name, _ARROW_TO_SPARK_TYPES.get(arrow_type, arrow_type))
                for name, arrow_type in fields
            ]
        except pa.ArrowInvalid:
            columns = None
        row_with_schema = row.append_column(
            "file_columns", pa.array([columns], file_columns_type)
        )
        yield row_with_schema.drop_columns("version_id")
