"""A versioned Parquet table with atomic overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaplake.filesystem import (
    has_success_marker,
    list_numbered_partitions,
    write_with_success_marker,
)
from snaplake.workspace import create_empty_df


class VersionedTable:
    """A table that is overwritten atomically, so readers never see a partial write.

    Each overwrite goes to a new `version=N` directory, and readers use the latest one with a
    success marker. A new version can therefore be computed from the table itself. Assumes a single
    writer, and leaves the expiry of old versions to storage retention policies.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.root = root
        self.schema = schema

    def location(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        paths = map(self._folder, self._versions())
        return next(
            (path for path in paths if has_success_marker(self.spark, path)), None
        )

    def read(self, initial_df: DataFrame | None = None) -> DataFrame:
        """Read the current version, falling back to `initial_df` or an empty DataFrame."""
        if location := self.location():
            return self.spark.read.schema(self.schema).parquet(location)
        return (
            create_empty_df(self.spark, self.schema)
            if initial_df is None
            else initial_df
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new version and read it back."""
        path = self._folder(max(self._versions(), default=0) + 1)
        write_with_success_marker(df, path)
        return self.spark.read.schema(self.schema).parquet(path)

    def _versions(self) -> list[int]:
        return list_numbered_partitions(self.spark, self.root, "version")

    def _folder(self, version: int) -> str:
        return f"{self.root}/version={version}"


def overwrite_versioned_table(df: DataFrame, root: str) -> DataFrame:
    """Overwrite the `VersionedTable` at `root` with `df` and read it back."""
    return VersionedTable(df.sparkSession, root, df.schema).replace(df)
