"""Tombstones for files in a zone that later runs have superseded.

Jobs never delete earlier output. They tombstone it instead, so that readers of the zone skip it
and storage retention policies can remove it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from snaplake.functions.paths import RETIRED_DIR
from snaplake.sinks.versioned import VersionedTable


def get_tombstone_table(spark: SparkSession, zone: str) -> VersionedTable:
    """Return the table holding the zone-relative `key` of each tombstoned file."""
    return VersionedTable(spark, f"{zone}/{RETIRED_DIR}", "key string")


def update_tombstones(zone: str, previous_df: DataFrame, current_df: DataFrame) -> None:
    """Tombstone each `key` in `previous_df`, then clear the tombstones of keys in `current_df`."""
    normalized_key = regexp_replace("key", r"\A/+|/(?=/)", "").alias("key")
    table = get_tombstone_table(previous_df.sparkSession, zone)
    table.replace(
        table.read()
        .union(previous_df.select(normalized_key))
        .subtract(current_df.select(normalized_key))
    )
