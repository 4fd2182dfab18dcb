"""Tables partitioned by year, month and day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaplake.filesystem import exists
from snaplake.functions.days import (
    DATE_PARTITION_COLUMNS,
    is_in_dates,
    partition_folder,
)
from snaplake.operators.snapshots import list_snapshot_dates
from snaplake.sources.tables import DAY_FIELDS

_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by date so a small day becomes one file and a large one is written in parallel."""
    return df.hint("rebalance", *DATE_PARTITION_COLUMNS)


class DailyTable:
    """A Parquet or JSON table written by overwriting daily partitions."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = root
        self.file_format = file_format

    def exists(self, day: date | None = None) -> bool:
        """Check whether the table, or its partition for `day`, exists."""
        return exists(self.spark, self.root if day is None else self._folder(day))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all days, with date columns as zero-padded strings that support partition pruning.

        Files in other formats, such as JSON alongside Parquet, are never opened. Columns missing
        from a partition are null. If `schema` is omitted, the schemas of all files are merged,
        which reads every footer.
        """
        reader = self.spark.read.format(self.file_format).options(
            pathGlobFilter=f"*.{self.file_format}", **_FORMAT_OPTIONS[self.file_format]
        )
        if schema is None:
            data_schema = (
                reader.load(self.root, mergeSchema=True)
                .drop(*DATE_PARTITION_COLUMNS)
                .schema
            )
            schema = StructType([*data_schema, *StructType.fromDDL(DAY_FIELDS)])
        elif isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return reader.load(self.root, schema=schema).to(schema.toNullable())

    def replace_days(self, df: DataFrame, covered: Iterable[date] = ()) -> None:
        """Overwrite the daily partitions present in `df`, leaving the others unchanged.

        Days in `covered` with no rows in `df` are truncated to clear stale data from earlier runs.
        Each task writes one file per day it holds, so call `repartition_by_day` on long histories.
        """
        stale_days = {day for day in covered if self.exists(day)}
        if stale_days:
            stale_days -= set(list_snapshot_dates(df))
        self._writer(df).partitionBy(*DATE_PARTITION_COLUMNS).save(
            self.root, partitionOverwriteMode="dynamic"
        )
        for day in stale_days:
            self._writer(df.drop(*DATE_PARTITION_COLUMNS).limit(0)).save(
                self._folder(day)
            )

    def replace_parts(self, df: DataFrame, partition_col: str) -> None:
        """Overwrite the partitions in `df`, for a table partitioned by day and `partition_col`."""
        writer = self._writer(
            df.hint("rebalance", *DATE_PARTITION_COLUMNS, partition_col)
        ).partitionBy(*DATE_PARTITION_COLUMNS, partition_col)
        writer.save(self.root, partitionOverwriteMode="dynamic")

    def updated_with(self, df: DataFrame, covered: Iterable[date] = ()) -> DataFrame:
        """Call `replace_days`, then read the full table using the schema of `df`."""
        self.replace_days(df, covered)
        return self.read(df.schema)

    def add_missing_days(self, df: DataFrame) -> None:
        """Write only the daily partitions of `df` that do not exist yet."""
        if self.exists():
            df = df.filter(
                is_in_dates(
                    day for day in list_snapshot_dates(df) if not self.exists(day)
                )
            )
        self.replace_days(repartition_by_day(df))

    def _writer(self, df: DataFrame):
        writer = df.write.format(self.file_format).mode("overwrite")
        return writer.options(**_FORMAT_OPTIONS[self.file_format])

    def _folder(self, day: date) -> str:
        return f"{self.root}/{partition_folder(day)}"
