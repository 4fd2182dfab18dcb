"""Passage deduplication: co-locate duplicates in shards and remove them from their documents.

A window, a fixed number of consecutive words, is removed if it also occurs in a document with a
smaller id. The search functions that find such windows process one shard at a time, so this module
partitions the data such that no duplicate is missed across shards:

1. Each window is anchored at its minimizer, the short n-gram in it with the smallest hash. Equal
   windows have equal anchors. Consecutive windows with the same anchor form a passage.
2. Passages whose anchor occurs in only one document cannot be duplicates, and are filtered out
   before their text is fetched.
3. Identical passages are collapsed: the earliest copy and one later copy represent all of them.
4. Passages are partitioned by anchor. Those with a hot (`crowded`) anchor are split again, with
   each window as its own anchor. This bounds the shard size however frequent a phrase is.

Anchors and copies are identified by two 64-bit hashes. Removal is decided by comparing the words.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, lit, pmod, struct

from snaplake.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    splitmix64,
    offsets_to_segment_ids,
    find_run_starts,
    segment_sums,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from snaplake.llm.frames import (
    Columns,
    doc_sort_key,
    map_batches,
    map_sub_batches,
    compute_num_shards,
    store,
    make_text_udf,
    text_hash_key,
    temp_column_name,
    with_struct_fields,
)
from snaplake.llm.words import Words, WordSpans
from snaplake.operators.skew import splittable_join
from snaplake.workspace import scratch_scope

WINDOW_WORDS = 50
# Ratio of window to anchor length. Longer anchors match less by chance, but produce more passages.
ANCHOR_DIVISOR = 5
WORDS_PER_SHARD = 600_000
CROWDED_PASSAGES = 2000

_ANCHOR_BASE = 0x9E3779B97F4A7C15
_DIGEST_BASE = 0xD1342543DE82EF95
_PASSAGE_GROUP_KEYS = ["anchor", "digest", "later"]


class PassageShard(NamedTuple):
    """A partition of passages that are searched against each other for duplicates.

    For each passage it holds the document id, the anchor's offset within the passage, and whether
    it is a `later` copy of another passage in the shard.
    """

    words: Words
    doc_ids: np.ndarray
    anchor_at: np.ndarray
    later: np.ndarray


# Returns the start positions, in a shard's words, of windows that occur in an earlier document.
SearchFn = Callable[[PassageShard, int], np.ndarray]


def remove_duplicate_passages(
    docs: DataFrame, search: SearchFn, window: int
) -> DataFrame:
    """Remove duplicate passages from each row's `text` and add `n_words`, `n_removed` and `spans`.

    Spans are the removed ranges of word positions. Whitespace outside a span is preserved unless it
    directly follows one, so null texts and texts without duplicates are returned unchanged. Windows
    are matched against the original input. Rows with the same id are not deduplicated against each
    other.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(
        doc_sort_key().alias("doc_id"), text_hash_key().alias("key"), "text"
    )
    with scratch_scope(docs.sparkSession):
        duplicates = _find_duplicate_spans(
            texts, search, window, max(1, window // ANCHOR_DIVISOR)
        )
        spans_agg = collect_set(struct("start", "end")).alias("spans")
        spans = store(
            duplicates.groupBy("doc_id", "key").agg(spans_agg), "spans", lasting=True
        )
    doc_id_col, key_col, spans_col = (temp_column_name() for _ in spans.columns)
    join_condition = (doc_sort_key() == col(doc_id_col)) & (
        text_hash_key() == col(key_col)
    )
    joined = docs.join(
        spans.toDF(doc_id_col, key_col, spans_col), join_condition, "left"
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        "struct<text: string, n_words: long, n_removed: long, "
        "spans: array<struct<start: long, end: long>>>",
    )
    return with_struct_fields(joined, remove_spans_udf("text", spans_col)).drop(
        doc_id_col, key_col, spans_col
    )


def _find_duplicate_spans(
    texts: DataFrame, search: SearchFn, window: int, anchor_words: int
) -> DataFrame:
    """Return the `doc_id`, `key`, `start` and `end` of each duplicate span. Spans may overlap."""
    copies = store(_find_candidate_passages(texts, window, anchor_words), "copies")
    passages = store(_fetch_passage_texts(texts, copies), "passages")
    is_hot = col("crowded") & lit(anchor_words < window)
    word_counts = dict(passages.groupBy(is_hot).sum("length").collect())

    num_shards = compute_num_shards(passages, word_counts.get(False), WORDS_PER_SHARD)
    partitioned = passages.filter(~is_hot).repartitionById(
        num_shards, pmod("anchor", num_shards).cast("int")
    )
    schema = "anchor long, digest long, later boolean, start long, end long"
    duplicates = map_batches(
        partitioned, partial(_search_shard, search, window), schema
    )
    if word_counts.get(True):
        hot_passages = passages.filter(is_hot).select(
            "doc_id", struct(*_PASSAGE_GROUP_KEYS).alias("key"), "text"
        )
        hot_duplicates = _find_duplicate_spans(hot_passages, search, window, window)
        duplicates = duplicates.union(hot_duplicates.select("key.*", "start", "end"))
    doc_span_cols = [
        (col("first") + col(bound)).alias(bound) for bound in ("start", "end")
    ]
    return splittable_join(copies, duplicates, _PASSAGE_GROUP_KEYS).select(
        "doc_id", "key", *doc_span_cols
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the locations of passages whose anchor occurs in more than one document."""
    schema = (
        f"doc_id long, key {texts.schema['key'].dataType.simpleString()}, "
        "first int, length int, anchor_at int, anchor long, digest long"
    )
    locations = store(
        map_sub_batches(texts, partial(_locate_passages, window, anchor_words), schema),
        "anchors",
    )
    anchors = locations.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    candidates = splittable_join(
        locations, anchors.filter("shared"), ["anchor"], "left_semi"
    )
    candidates = store(candidates, "shared")
    earliest = candidates.groupBy("anchor", "digest").agg(
        F.min("doc_id").alias("earliest")
    )
    copies = splittable_join(candidates, earliest, ["anchor", "digest"])
    return copies.select(
        *locations.columns, (col("doc_id") > col("earliest")).alias("later")
    )


def _fetch_passage_texts(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """Fetch the text of one representative copy per passage group.

    Requests are grouped by document, so each document is shuffled only once.
    """
    first_location = F.min(
        struct("doc_id", "key", "first", "length", "anchor_at")
    ).alias("place")
    representatives = (
        copies.groupBy(*_PASSAGE_GROUP_KEYS)
        .agg(first_location)
        .select(*_PASSAGE_GROUP_KEYS, "place.*")
    )
    hot_anchors = (
        representatives.groupBy("anchor")
        .count()
        .filter(col("count") > CROWDED_PASSAGES)
    )
    is_hot = col("count").isNotNull().alias("crowded")
    request = struct(
        *_PASSAGE_GROUP_KEYS, is_hot, "doc_id", "first", "length", "anchor_at"
    )
    by_document = splittable_join(
        representatives, hot_anchors, ["anchor"], "left"
    ).groupBy("doc_id", "key")
    requests = by_document.agg(collect_list(request).alias("orders"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "key").orderBy("doc_id")
    )
    distinct_texts = texts.withColumn("copy", row_number).filter(col("copy") == 1)
    schema = (
        "anchor long, digest long, later boolean, crowded boolean, doc_id long, "
        "first int, length int, anchor_at int, text string"
    )
    requested_texts = distinct_texts.join(requests, ["doc_id", "key"]).select(
        "text", "orders"
    )
    return map_sub_batches(requested_texts, _extract_passages, schema)


def _make_range_hasher(
    hashes: np.ndarray, base: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes the polynomial hash of any word range in constant time."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), pow(base, exponent, 2**64), np.uint64))
        for exponent in (1, -1)
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return lambda starts, ends: splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _locate_passages(window: int, anchor_words: int, slab: pa.RecordBatch) -> Columns:
    words = Words.of(slab["text"])
    hashes = words.hashes()[words.codes]
    doc_indices = offsets_to_segment_ids(words.bounds)
    positions = np.arange(max(0, len(hashes) - anchor_words + 1))
    anchor_hashes = _make_range_hasher(hashes, _ANCHOR_BASE)(
        positions, positions + anchor_words
    )

    # Pack the position into the low bits so the sliding minimum identifies the leftmost minimizer.
    sliding_min = (anchor_hashes >> 33).astype(np.int64) << 32 | positions
    width = 1
    while step := min(width, window - anchor_words + 1 - width):
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step
    window_starts = np.flatnonzero(
        np.arange(len(hashes)) + window <= words.bounds[doc_indices + 1]
    )
    minimizer_positions = sliding_min[window_starts] & 0xFFFFFFFF

    run_starts = find_run_starts(minimizer_positions)
    starts = window_starts[run_starts]
    anchor_positions = minimizer_positions[run_starts]
    lengths = np.diff(run_starts, append=len(window_starts)) + window - 1
    digests = _make_range_hasher(hashes, _DIGEST_BASE)(starts, starts + lengths)
    row_indices = doc_indices[starts]
    return (
        *slab.select(["doc_id", "key"]).take(row_indices).columns,
        starts - words.bounds[row_indices],
        lengths,
        anchor_positions - starts,
        anchor_hashes[anchor_positions].view(np.int64),
        digests.view(np.int64),
    )


def _extract_passages(slab: pa.RecordBatch) -> Columns:
    words = WordSpans.of(slab["text"])
    requests, offsets = from_list_array(slab["orders"])
    first_word = (
        words.bounds[offsets_to_segment_ids(offsets)]
        + requests.field("first").to_numpy()
    )
    last_word = first_word + requests.field("length").to_numpy() - 1
    spans = map(
        slice, words.starts[first_word].tolist(), words.ends[last_word].tolist()
    )
    return *requests.flatten(), list(map(bytes(words.data).__getitem__, spans))


def _search_shard(
    search: SearchFn, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each passage's duplicate span. Its windows all overlap, so there is at most one."""
    if not (all_batches := list(batches)):
        return
    passages = pa.concat_batches(all_batches)
    words = Words.of(passages["text"])
    metadata_columns = passages.select(["doc_id", "anchor_at", "later"]).columns
    shard = PassageShard(
        words, *(column.to_numpy(zero_copy_only=False) for column in metadata_columns)
    )
    starts = np.sort(search(shard, window))
    offsets = np.searchsorted(starts, words.bounds)
    row_indices = np.flatnonzero(np.diff(offsets))
    first_start, last_start = (
        starts[idx] - words.bounds[row_indices]
        for idx in (offsets[row_indices], offsets[row_indices + 1] - 1)
    )
    yield *passages.select(_PASSAGE_GROUP_KEYS).take(
        row_indices
    ).columns, first_start, last_start + window


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = WordSpans.of(texts)
    flat_spans, offsets = from_list_array(spans)
    doc_indices = offsets_to_segment_ids(offsets)
    starts, ends = (
        np.sort(doc_indices << 32 | bound.to_numpy()) for bound in flat_spans.flatten()
    )
    has_gap = np.ones(len(doc_indices) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    doc_indices = doc_indices[has_gap[:-1]]
    starts = starts[has_gap[:-1]] & 0xFFFFFFFF
    ends = ends[has_gap[1:]] & 0xFFFFFFFF
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))

    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.bounds[doc_indices] + starts]
    byte_ends = np.minimum(
        word_starts[words.bounds[doc_indices] + ends],
        words.text_bounds[doc_indices + 1],
    )
    retained_slices = map(
        slice, [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(words.data)]
    )
    data = np.frombuffer(
        b"".join(map(words.data.__getitem__, retained_slices)), np.uint8
    )
    deduped_texts = to_binary_array(
        data, words.text_bounds - lengths_to_offsets(byte_ends - byte_starts)[offsets]
    )
    return to_struct_array(
        text=pc.if_else(texts.is_null(), None, deduped_texts.view(pa.string())),
        n_words=np.diff(words.bounds),
        n_removed=segment_sums(ends - starts, offsets),
        spans=to_list_array(to_struct_array(start=starts, end=ends), offsets),
    )
