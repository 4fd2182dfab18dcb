"""Vectorised Simple-8b codec for token ids.

Based on Anh and Moffat, "Index Compression Using 64-Bit Words" (2010). The top four bits of each
word are a selector that determines how many equal-width values are packed into the other 60 bits.
Ids are encoded in word-aligned blocks, so each block can be decoded independently.

An id of `ESCAPE_VALUE` or more is written as `ESCAPE_VALUE`, and the overflow is stored after the
block's last id. This way a rare large id never reduces its word's capacity below four ids.
"""

from itertools import pairwise

import numpy as np

from snaplake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
)

IDS_PER_BLOCK = 4096
ESCAPE_VALUE = 2**15 - 1
# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit ids, returning the packed words and the block offsets into them."""
    id_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    escaped_indices = np.flatnonzero(ids >= ESCAPE_VALUE)
    block_ends = id_offsets[escaped_indices // IDS_PER_BLOCK + 1]
    values = np.insert(
        np.minimum(ids, ESCAPE_VALUE), block_ends, ids[escaped_indices] - ESCAPE_VALUE
    )
    value_offsets = id_offsets + np.searchsorted(escaped_indices, id_offsets)

    selectors = _densest_selectors(values, value_offsets)
    word_starts = _find_word_starts(SELECTOR_COUNTS[selectors], value_offsets)
    selectors = selectors[word_starts]
    words = np.empty(len(word_starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), selector << 60, np.uint64)
        for slot in range(
            SELECTOR_COUNTS[selector] if SELECTOR_BIT_WIDTHS[selector] else 0
        ):
            packed |= (
                values[starts + slot].astype(np.uint64)
                << slot * SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_indices] = packed
    return words, np.searchsorted(word_starts, value_offsets)


def decode(words: np.ndarray, word_offsets: np.ndarray, n_ids: int) -> np.ndarray:
    """Decode `n_ids` ids from consecutive blocks. Only the last block may be partial."""
    selectors = (words >> 60).astype(np.uint8)
    word_starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(word_starts[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        width = SELECTOR_BIT_WIDTHS[selector]
        starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            values[starts + slot] = packed >> slot * width & (1 << width) - 1

    value_offsets = word_starts[word_offsets]
    id_ends = value_offsets[:-1] + np.minimum(
        IDS_PER_BLOCK, n_ids - IDS_PER_BLOCK * np.arange(len(value_offsets) - 1)
    )
    overflow_offsets = lengths_to_offsets(value_offsets[1:] - id_ends)
    overflow_indices = id_ends[
        offsets_to_segment_ids(overflow_offsets)
    ] + positions_in_segments(overflow_offsets)
    ids = np.delete(values, overflow_indices)
    ids[ids == ESCAPE_VALUE] += values[overflow_indices]
    return ids


def _densest_selectors(values: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within the block."""
    remaining = np.repeat(block_offsets[1:], np.diff(block_offsets)) - np.arange(
        len(values)
    )
    remaining = np.minimum(remaining, SELECTOR_COUNTS[0]).astype(np.uint8)
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    window_max = values.astype(np.uint32)
    # If a selector fits, so does every selector that packs fewer values.
    for (prev_count, count), width in zip(
        pairwise(SELECTOR_COUNTS[::-1].tolist()), SELECTOR_BIT_WIDTHS[-2::-1]
    ):
        window_max = np.maximum(window_max, np.roll(window_max, prev_count - count))
        fits = (window_max < 1 << width) & (remaining >= count)
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _find_word_starts(counts: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks in lockstep."""
    is_start = np.zeros(len(counts), bool)
    cursors = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + counts[cursors]
        if not (is_active := cursors < block_ends).all():
            cursors = cursors[is_active]
            block_ends = block_ends[is_active]
    return np.flatnonzero(is_start)
