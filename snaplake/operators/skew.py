"""Joins and sorts that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALT_BUCKETS = 32
# Duplicate counts are chunked in two passes to keep each array of chunk offsets small.
CHUNK_SIZES = (10_000_000, 1000)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count for a compute-heavy stage with a small input.

    Adaptive query execution (AQE) sizes tasks by input bytes and would otherwise coalesce such a
    stage into a few tasks.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def splittable_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose hot keys AQE can always split across tasks.

    Spark splits a skewed join partition only if the join has its own shuffles. It does not in the
    common case where one side was just aggregated by the join key, or the result is grouped by it
    next. Adding a hash of the key to the join condition gives the join a partitioning that no other
    operator shares. Unlike salting, this replicates no rows unless there is skew, and it also
    distributes identical rows.
    """
    key_hash = F.hash(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        facts.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Check the measured data size against `max_bytes`, since Spark's estimates can be far off."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


def salted_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner join, salting `rows` by content hash and replicating `lookup` per salt.

    Use this for high fan-out joins, whose skew Spark cannot detect from the input sizes.
    """
    num_partitions = get_shuffle_partitions(rows)
    num_salts = max(NUM_SALT_BUCKETS, num_partitions // 4)
    salted_keys = [*keys, "_salt"]
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(num_salts)))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    joined = salted.repartition(num_partitions, *salted_keys).join(
        replicated.hint("merge"), salted_keys
    )
    return joined.drop("_salt")


def replicated_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner join on keys that are all hot, broadcasting `lookup` if it fits and salting if not."""
    if fits_broadcast(lookup, max_bytes):
        return rows.join(broadcast(lookup), list(keys))
    return salted_join(rows, lookup, keys)


def skew_safe_sort(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort globally, allowing tied rows, even identical ones, to go to different partitions."""
    with_partition_id = rows.withColumn("_origin", spark_partition_id())
    return with_partition_id.orderBy(*sort_cols, "_origin").drop("_origin")


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return distinct rows with a `copies` count, partially aggregated before the shuffle."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def sort_and_expand(counted_df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort rows that have a `copies` count, then repeat each row that many times.

    Rows are shuffled and sorted before they are expanded. Large counts are first split into small
    chunks so that heavily duplicated rows are distributed across tasks.
    """
    columns = [name for name in counted_df.columns if name != "copies"]
    copies, offset = col("copies"), col("_start")
    chunks = counted_df.withColumn("_spread", F.hash(*columns))
    for chunk_size in CHUNK_SIZES:
        offsets = sequence(lit(0), copies - 1, lit(chunk_size))
        chunks = chunks.withColumn("_start", explode(offsets)).withColumns(
            {
                "copies": least(copies - offset, lit(chunk_size)),
                "_spread": F.hash("_spread", offset),
            }
        )
    partitioned = chunks.repartitionByRange(
        get_shuffle_partitions(counted_df), *sort_cols, "_spread"
    )
    repeats = explode(array_repeat(lit(True), copies.cast("int")))
    return (
        partitioned.sortWithinPartitions(*sort_cols)
        .select(*columns, repeats)
        .select(*columns)
    )
