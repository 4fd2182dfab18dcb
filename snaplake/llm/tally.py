"""Exact corpus-wide counts with sharded lookups, without collecting the counts on one node.

Each block of documents pre-aggregates its key counts and sends them to the shards that own the
keys. Each shard sums the counts it receives and responds to every block for the keys that block
sent. A hot key that occurs in every document therefore costs only one entry per block. This
implements the batched lookup of Brants et al., "Large Language Models in Machine Translation"
(2007), in two shuffles.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, lit, struct

from snaplake.llm.arrays import (
    from_binary_array,
    splitmix64,
    find_run_starts,
    to_binary_array,
)
from snaplake.llm.frames import Columns, map_batches

ENTRY_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])

# Maps a block to its distinct keys and their counts.
CountFn = Callable[[pa.StructScalar], tuple[np.ndarray, np.ndarray]]
# Maps a shard id and its keys' target and total counts to one response value per key.
ResponseFn = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def aggregate_sharded_counts(
    blocks_df: DataFrame, count: CountFn, answer: ResponseFn, shards: int
) -> DataFrame:
    """Aggregate key counts by shard and return the `answers` for each `shard` and `block`.

    `nonzero` is the shard's total number of nonzero answers. Input rows need a unique `block` id
    and a `target` flag that marks whether they belong to the target sample.
    """
    schema = "shard int, block long, target boolean, entries binary"
    requests_df = map_batches(
        blocks_df, partial(_build_requests, count, shards), schema
    )
    # Each shard streams its requests twice, first to aggregate and then to respond, so it only
    # needs to hold its distinct keys in memory.
    pass_flag = explode(array(lit(False), lit(True)))
    two_pass_df = requests_df.repartitionById(shards, col("shard")).withColumn(
        "replying", pass_flag
    )
    schema = "shard int, block long, answers binary, nonzero long"
    return map_batches(
        two_pass_df.sortWithinPartitions("replying"),
        partial(_serve_requests, answer),
        schema,
    )


def join_responses(blocks_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Left join each block to its responses from `aggregate_sharded_counts`, as `replies`.

    The responses are no larger than the blocks themselves.
    """
    response_list = collect_list(struct("shard", "answers")).alias("replies")
    return blocks_df.join(
        responses_df.groupBy("block").agg(response_list), "block", "left"
    )


def unpack_responses(
    block: pa.StructScalar, keys: np.ndarray, shards: int, dtype: DTypeLike
) -> np.ndarray:
    """Return the response values for a block from `join_responses`, in the order of `keys`."""
    values = np.empty(len(keys), dtype)
    if len(keys):
        responses = block["replies"].values.sort(by="shard")
        values[_route_to_shards(keys, shards)[0]] = from_binary_array(
            responses.field("answers"), dtype
        )[0]
    return values


def _route_to_shards(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    shard_ids = (splitmix64(keys) % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _build_requests(
    count: CountFn, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        keys, counts = count(block)
        order, shard_ids = _route_to_shards(keys, shards)
        entries = np.empty(len(keys), ENTRY_DTYPE)
        entries["key"], entries["count"] = keys[order], counts[order]
        starts = find_run_starts(shard_ids)
        block_cols = [
            pa.repeat(block[name], len(starts)) for name in ("block", "target")
        ]
        yield shard_ids[starts], *block_cols, to_binary_array(
            entries, np.append(starts, len(keys))
        )


class _CountAccumulator:
    """Accumulates target and total counts for each distinct key, sorted by key."""

    def __init__(self) -> None:
        self._parts = [
            (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
        ]
        self._unmerged = 0

    def add(self, requests: pa.RecordBatch) -> None:
        entries, offsets = from_binary_array(requests["entries"], ENTRY_DTYPE)
        in_target = np.repeat(
            requests["target"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        self._parts.append(
            (entries["key"], entries["count"] * in_target, entries["count"])
        )
        self._unmerged += len(entries)
        if self._unmerged > len(self._parts[0][0]):
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self._unmerged:
            keys, *counts = map(np.concatenate, zip(*self._parts))
            order = np.argsort(keys)
            starts = find_run_starts(keys := keys[order])
            sums = (np.add.reduceat(column[order], starts) for column in counts)
            self._parts, self._unmerged = [(keys[starts], *sums)], 0
        return self._parts[0]


def _serve_requests(
    answer: ResponseFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    accumulator, values = _CountAccumulator(), None
    for batch in batches:
        if n_first_pass := batch["replying"].false_count:
            accumulator.add(batch[:n_first_pass])
        if not len(lookups := batch[n_first_pass:]):
            continue
        keys, target_counts, total_counts = accumulator.merged()
        if values is None:
            values = answer(lookups["shard"][0].as_py(), target_counts, total_counts)
            n_nonzero = np.count_nonzero(values.view(f"u{values.itemsize}"))
        entries, offsets = from_binary_array(lookups["entries"], ENTRY_DTYPE)
        responses = to_binary_array(
            values[np.searchsorted(keys, entries["key"])], offsets
        )
        yield lookups["shard"], lookups["block"], responses, np.full(
            len(lookups), n_nonzero
        )
