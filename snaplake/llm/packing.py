"""Packing of documents into training sequences with the minimum bin slack heuristic.

Based on Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem"
(1999). Each window (bin) takes the longest remaining chunk, then the combination of remaining
lengths that leaves the least slack. This depends only on the number of chunks of each length, so
the plan is computed from a histogram whose size is bounded by the window capacity. Spark indexes
the chunks of each length, and a chunk's index determines its position in the plan.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

from snaplake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
    to_binary_array,
)
from snaplake.llm.frames import Columns, map_sub_batches, store, text_hash_key
from snaplake.llm.tokenizing import DocumentTokenizer, unpack_ids
from snaplake.operators.skew import get_shuffle_partitions
from snaplake.workspace import create_local_df

SEQUENCE_LENGTH = 4096
# Chunks that would leave more than this fraction of a window empty are split to fit instead.
MAX_SLACK_RATIO = 0.005


class PackingSlot(NamedTuple):
    """The placement of the chunks of one `length` with indices in `[first, stop)`.

    The first chunk starts at `position`, a global token offset across all windows. After every
    `per_window` chunks, placement continues at the same offset in the next window.
    """

    length: int
    first: int
    stop: int
    per_window: int
    position: int


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = SEQUENCE_LENGTH,
    max_slack_ratio: float = MAX_SLACK_RATIO,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per chunk.

    The columns are `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.
    Every token of every row belongs to exactly one chunk; a null or empty text yields only its end
    token. A sequence's chunks are contiguous from offset zero, and sequence ids start at zero.
    Duplicate rows are packed separately. Chunks of equal length are assigned in hash order, so the
    result is independent of input ordering and partitioning.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_hash_key().alias("key"), "text"
    )
    schema = (
        "doc_id long, key long, doc_tokens long, start long, length long, ids binary"
    )
    chunks = store(
        map_sub_batches(texts, partial(_chunk_documents, tokenizer, capacity), schema),
        "chunks",
    )
    histogram = dict(chunks.groupBy("length").count().collect())
    slots = plan_packing(histogram, capacity, int(capacity * max_slack_ratio))
    plan = create_local_df(
        docs.sparkSession,
        slots,
        ", ".join(f"{name} long" for name in PackingSlot._fields),
    )

    index_in_slot = col("number") - col("first")
    length = col("length")
    assigned = _index_chunks_by_length(chunks).join(broadcast(plan), "length")
    assigned = assigned.filter((index_in_slot >= 0) & (col("number") < col("stop")))
    window_in_slot = call_function("div", index_in_slot, col("per_window"))
    position = (
        col("position")
        + window_in_slot * capacity
        + index_in_slot % col("per_window") * length
    )
    return _split_at_window_boundaries(
        assigned.withColumn("position", position), capacity, tokenizer.id_type
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `n_tokens` and chunk `offsets`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = chunks.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    padding = when(bit_count("n_tokens") == 1, 0).otherwise(capacity - col("n_tokens"))
    ids = concat(flatten("parts.ids"), array_repeat(lit(pad_id), padding.cast("int")))
    offsets = col("parts.offset").alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), "n_tokens", offsets)


def plan_packing(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[PackingSlot]:
    """Plan the slots for all chunks from a histogram of chunk lengths.

    Each packing pattern is repeated while enough chunks remain, which either exhausts a length or
    more than halves its count. The number of slots therefore depends on the capacity rather than
    the corpus size. Chunks with no pattern within `max_slack` are concatenated after all others
    and may cross window boundaries.
    """
    remaining = dict(histogram)
    lengths = sorted(histogram)
    slots, leftovers, position = [], {}, 0

    def add_slot(
        length: int, available: int, count: int, per_window: int, start: int
    ) -> None:
        first = histogram[length] - available
        slots.append(PackingSlot(length, first, first + count, per_window, start))

    while lengths:
        pattern = find_best_fill(lengths, remaining, capacity)
        if (
            capacity - sum(length * count for length, count in pattern.items())
            > max_slack
        ):
            longest = lengths.pop()
            leftovers[longest] = remaining[longest]
            continue
        repeats = min(remaining[length] // count for length, count in pattern.items())
        offset = 0
        for length, count in pattern.items():
            add_slot(
                length, remaining[length], repeats * count, count, position + offset
            )
            offset += count * length
            remaining[length] -= repeats * count
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        position += repeats * capacity
    for length, count in leftovers.items():
        add_slot(length, count, count, count, position)
        position += count * length
    return slots


def find_best_fill(
    lengths: list[int], remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Return the longest length plus the multiset of lengths that best fills the rest of a window.

    `lengths` must be sorted ascending. This is a bounded subset-sum search, where bit `s` of
    `reachable` is set if the lengths seen so far can sum to `s`. Long chunks are tried first and
    the search stops at an exact fit, which saves the short ones for later windows.
    """
    pattern = Counter([lengths[-1]])
    free_space = capacity - lengths[-1]
    reachable = 1
    mask = (2 << free_space) - 1
    history = []
    for i in reversed(range(bisect_right(lengths, free_space))):
        length = lengths[i]
        history.append((length, reachable))
        count = min(remaining[length] - pattern[length], free_space // length)
        group_size = 1
        while group_size := min(group_size, count):
            reachable |= reachable << group_size * length & mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> free_space:
            break
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern


def _chunk_documents(
    tokenizer: DocumentTokenizer, capacity: int, slab: pa.RecordBatch
) -> Columns:
    """Tokenize documents and split each into chunks of `capacity` tokens plus a remainder."""
    ids, doc_offsets = tokenizer.encode(slab["text"])
    doc_lengths = np.diff(doc_offsets)
    chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_segment_ids(chunk_offsets)
    starts = positions_in_segments(chunk_offsets) * capacity
    token_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
    key_columns = slab.select(["doc_id", "key"]).take(doc_indices).columns
    return (
        *key_columns,
        doc_lengths[doc_indices],
        starts,
        np.diff(token_offsets),
        to_binary_array(ids, token_offsets),
    )


def _index_chunks_by_length(chunks: DataFrame) -> DataFrame:
    """Index the chunks of each length from zero, bucketing by hash range to avoid skew."""
    chunk_hash = xxhash64("doc_id", "key", "start")
    keys = ["length", "range"]
    range_bits = get_shuffle_partitions(chunks).bit_length() + 2
    bucketed = chunks.withColumn("range", shiftright(chunk_hash, 64 - range_bits))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("range"))
    bucket_offsets = (
        bucketed.groupBy(*keys)
        .count()
        .select(*keys, (running_total - col("count")).alias("base"))
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy(*keys).orderBy(chunk_hash, "doc_id", "start")
        )
        - 1
    )
    indexed = bucketed.withColumn("within", index_in_bucket).join(
        bucket_offsets.hint("merge"), keys
    )
    return indexed.withColumn("number", col("base") + col("within"))


def _split_at_window_boundaries(
    chunks: DataFrame, capacity: int, id_type: np.dtype
) -> DataFrame:
    head_length = least("length", capacity - col("position") % capacity)
    splits = [
        (lit(0).cast("long"), head_length),
        (head_length, col("length") - head_length),
    ]
    parts = array(
        *(struct(skip.alias("skip"), size.alias("size")) for skip, size in splits)
    )
    skip, size = col("skip"), col("size")
    position = col("position") + skip
    ids = substr("ids", skip * id_type.itemsize + 1, size * id_type.itemsize)
    return (
        chunks.select("*", inline(parts))
        .filter(size > 0)
        .select(
            "doc_id",
            (col("start") + skip).alias("start"),
            size.alias("length"),
            "doc_tokens",
            call_function("div", position, lit(capacity)).alias("sequence_id"),
            (position % capacity).alias("offset"),
            unpack_ids(ids, id_type).alias("ids"),
        )
    )
