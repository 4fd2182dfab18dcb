"""Passage deduplication with sparse suffix arrays.

Only suffixes that start at minimisers are indexed, about one in twenty. Minimisers are
content-defined, so every copy of a window has an indexed suffix at the same offset, its anchor.
Each shard sorts its suffixes, compares adjacent ones, and extends their matches to the right and
left of the anchor.
"""

import numpy as np
from pyspark.sql import DataFrame

from snaplake.llm import passages
from snaplake.llm.arrays import find_run_starts
from snaplake.llm.passages import WINDOW_WORDS, PassageShard


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove passages of at least `window` words that also occur in a document with a smaller id.

    Every row is returned with its new `text`, `n_words`, `n_removed` and the removed `spans`. Null
    and short texts are unchanged, and rows with the same id are not deduplicated against each other.
    """
    return passages.remove_duplicate_passages(docs, repeated_windows, window)


def repeated_windows(shard: PassageShard, window: int) -> np.ndarray:
    """Return the start positions of a shard's windows that also occur in an earlier document.

    Two suffixes share a window if they match for some number of words to the left and for the rest
    of the window to the right. Suffixes with a common prefix of a given length are contiguous in
    sorted order, and intersecting the groups from both directions also finds matches between
    non-adjacent suffixes.
    """
    codes = shard.words.codes
    offsets = shard.words.bounds
    doc_order = np.argsort(shard.doc_ids, kind="stable")
    doc_ids = shard.doc_ids[doc_order]
    left_lengths = shard.anchor_at[doc_order]
    suffix_starts = offsets[doc_order] + left_lengths
    right_lengths = offsets[doc_order + 1] - suffix_starts
    right_index = _rank_suffixes_with_lcp(codes, suffix_starts, right_lengths, 1)
    left_index = _rank_suffixes_with_lcp(codes, suffix_starts - 1, left_lengths, -1)

    duplicate_starts = []
    for n_left in range(left_lengths.max() + 1):
        rows = np.flatnonzero(
            (left_lengths >= n_left) & (right_lengths >= window - n_left)
        )
        group_keys = (
            _group_by_common_prefix(*left_index, n_left) << 32
            | _group_by_common_prefix(*right_index, window - n_left)
        )[rows]
        order = np.argsort(group_keys, kind="stable")
        rows = rows[order]
        group_starts = find_run_starts(group_keys[order])
        min_doc_ids = np.repeat(
            doc_ids[rows[group_starts]], np.diff(group_starts, append=len(rows))
        )
        duplicate_starts.append(
            suffix_starts[rows[min_doc_ids < doc_ids[rows]]] - n_left
        )
    return np.concatenate(duplicate_starts)


def _rank_suffixes_with_lcp(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix ranks and longest common prefix (LCP) array, reading in `direction`."""
    steps = np.arange(lengths.max() + 1)
    in_bounds = steps < lengths[:, None]
    words = codes.take(starts[:, None] + direction * steps, mode="clip")
    # Use big-endian so that sorting rows as bytes orders them lexicographically by word code.
    rows = np.where(in_bounds, words + 1, 0).astype(">u4")
    order = np.argsort(rows.view(f"V{rows.strides[0]}").ravel())
    rows = rows[order]
    matches_prev = (rows[1:] == rows[:-1]) & (rows[1:] > 0)
    return np.argsort(order), np.append(0, matches_prev.argmin(axis=1))


def _group_by_common_prefix(
    ranks: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return a group id per suffix, shared by suffixes whose first `prefix_length` words match."""
    return np.cumsum(lcp < prefix_length)[ranks]
