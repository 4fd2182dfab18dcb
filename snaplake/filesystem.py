"""Directory operations for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.exists(path)


def list_numbered_partitions(
    spark: SparkSession, root: str, partition_column: str
) -> list[int]:
    """List the values of `<root>/<partition_column>=<number>` directories in descending order."""
    filesystem, path = _get_fs_and_path(spark, root)
    if not filesystem.exists(path):
        return []
    names = (status.getPath().getName() for status in filesystem.listStatus(path))
    matches = (re.fullmatch(rf"{partition_column}=(\d+)", name) for name in names)
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def write_with_success_marker(
    df: DataFrame, directory: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet with a `_SUCCESS` marker, even if the cluster disables markers by default."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partition_by).parquet(
        directory, mode=mode, compression="snappy"
    )


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether `write_with_success_marker` finished writing to the directory."""
    return exists(spark, f"{directory}/_SUCCESS")


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Mark a temporary directory created by this application for deletion on exit."""
    filesystem, path = _get_fs_and_path(spark, directory)
    filesystem.deleteOnExit(path)


def delete_temp_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a temporary directory created by this application."""
    filesystem, path = _get_fs_and_path(spark, directory)
    filesystem.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def resolve_executor_uri(spark: SparkSession, location: str) -> str:
    """Return the URI that Python workers use to access a location.

    A path without a scheme is resolved against the cluster's default file system, so that
    executors never mistake it for a local path.
    """
    filesystem, path = _get_fs_and_path(spark, location)
    uri = filesystem.makeQualified(path).toUri().toASCIIString()
    return re.sub(r"^s3[an]:", "s3:", uri)


def open_arrow_filesystem(uri: str) -> arrow_fs.FileSystem:
    """Open an Arrow file system rooted at a URI from `resolve_executor_uri`."""
    filesystem, root = arrow_fs.FileSystem.from_uri(uri)
    return arrow_fs.SubTreeFileSystem(root, filesystem)
