"""Substring deduplication with one FM-index per shard.

Each index stores the shard's distinct passages as a Burrows-Wheeler transform in an entropy-shaped
wavelet tree, and retains neither the text nor a suffix array. Every passage in the shard is then
queried from right to left. Backward search computes the matching statistics, as in Ohlebusch et
al., "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes"
(2010), restricted here to matches in earlier documents. Matches that reach the length threshold
are removed.

The search is vectorized with NumPy across all passages in a shard.
"""

import numpy as np
from pyspark.sql import DataFrame

from snaplake.llm import passages
from snaplake.llm.arrays import lengths_to_offsets, find_run_starts
from snaplake.llm.passages import WINDOW_WORDS, PassageShard

SEPARATOR = 0


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller id.

    Returns every row with its updated `text`, `n_words`, `n_removed` and the removed `spans`. Null
    and short texts are unchanged. Rows with the same id are not deduplicated against each other.
    """
    return passages.remove_duplicate_passages(docs, repeated_windows, window)


def repeated_windows(shard: PassageShard, window: int) -> np.ndarray:
    """Return the start positions of the shard's windows that also occur in an earlier document."""
    symbols = shard.words.codes + 1
    offsets = shard.words.bounds
    lengths = np.diff(offsets)
    is_indexed = ~shard.later
    doc_ranks = np.unique(shard.doc_ids, return_inverse=True)[1].astype(np.int32)
    alphabet_size = len(shard.words.vocabulary) + 1
    index = FmIndex(
        symbols[np.repeat(is_indexed, lengths)],
        lengths[is_indexed],
        doc_ranks[is_indexed],
        alphabet_size,
    )
    return np.flatnonzero(
        index.matching_statistics(symbols, offsets, doc_ranks, window) >= window
    )


class WaveletTree:
    """Answers rank queries on a sequence stored within one bit per symbol of its entropy.

    A symbol's leaf depth is its Shannon code length, so frequent words need fewer bits and fewer
    steps. Nodes are laid out level by level as a wavelet matrix, with each level's leaves last.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        counts = np.bincount(symbols, minlength=alphabet_size)
        code_lengths = np.frexp((len(symbols) - 1) // counts.clip(1))[1].clip(1)
        self._depths = np.where(counts > 0, code_lengths, 0).astype(np.int8)
        self._codes = _build_prefix_codes(self._depths)
        self._leaf_starts = np.zeros(alphabet_size, np.int32)
        self._levels = []
        for bit in range(self._depths.max()):
            is_set = (self._codes >> bit & 1).astype(bool)[symbols]
            padded = np.pad(is_set, (0, 64 - len(symbols) % 64))
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(blocks)).astype(np.int32)
            self._levels.append((blocks, ones_before, len(symbols) - ones_before[-1]))
            next_level = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
            symbols, leaf_symbols = np.split(
                next_level, [counts[self._depths > bit + 1].sum()]
            )
            run_starts = find_run_starts(leaf_symbols)
            self._leaf_starts[leaf_symbols[run_starts]] = len(symbols) + run_starts

    def stored_bits(self) -> int:
        """Return the size of the bit vectors, excluding the 50% overhead of the `rank` counts."""
        return sum(64 * len(blocks) for blocks, _, _ in self._levels)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its end position, or before each in a column."""
        depths = self._depths[symbols]
        order = np.argsort(depths, kind="stable")
        codes = self._codes[symbols[order]]
        positions = ends.take(order, axis=-1)
        for bit, n_finished in enumerate(np.cumsum(np.bincount(depths))[:-1]):
            (blocks, ones_before, n_zeros), active_pos = (
                self._levels[bit],
                positions[..., n_finished:],
            )
            block_idx = active_pos >> 6
            low_mask = ((1 << (active_pos & 63)) - 1).view(np.uint64)
            n_ones = ones_before[block_idx] + np.bitwise_count(
                blocks[block_idx] & low_mask
            )
            active_pos[:] = np.where(
                codes[n_finished:] >> bit & 1, n_zeros + n_ones, active_pos - n_ones
            )
        positions[..., order] = positions.copy()
        return np.where(depths > 0, positions - self._leaf_starts[symbols], 0)


class RangeMinTree:
    """A bottom-up segment tree of pairwise minima, using twice the space of its input."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values := np.minimum(values[:-1:2], values[1::2])):
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range `[low, high)` contains a value below its limit."""
        found = np.zeros(len(limits), bool)
        query_ids = np.arange(len(limits))
        for values in self._levels:
            if not len(pending := np.flatnonzero((low < high) & ~found[query_ids])):
                break
            query_ids = query_ids[pending]
            low = low[pending]
            high = high[pending]
            found[query_ids] = (
                np.minimum(values[low], values[high - 1]) < limits[query_ids]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found


class FmIndex:
    """An FM-index over texts of positive symbols, each with a document rank (lower is earlier)."""

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        doc_ranks: np.ndarray,
        alphabet_size: int,
    ) -> None:
        text = np.insert(symbols, np.cumsum(lengths), SEPARATOR).astype(np.int32)
        suffix_array, lcp = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        self._smaller_symbols = lengths_to_offsets(
            np.bincount(text, minlength=alphabet_size)
        )
        self._common = _downcast_ints(np.concatenate([[-1], lcp, [-1]]))
        self._opens = _previous_smaller_indices(self._common)
        self._closes = self._size - _previous_smaller_indices(self._common[::-1])[::-1]
        self._ages = RangeMinTree(
            np.repeat(_downcast_ints(doc_ranks), lengths + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        doc_ranks: np.ndarray,
        threshold: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match in an earlier text starting at each position.

        The search of a text stops early once no match can reach `threshold`, so lengths below the
        threshold may be reported as zero.
        """
        statistics = np.zeros(len(symbols), np.int64)
        zeros = np.zeros(len(doc_ranks), np.int64)
        # Per-text state: start offset, document rank, cursor, match length, suffix array interval.
        state = np.stack(
            [offsets[:-1], doc_ranks, offsets[1:], zeros, zeros, zeros + self._size]
        )
        while True:
            remaining = state[2] - state[0]
            state = state.compress(
                (remaining > 0) & (remaining + state[3] >= threshold), axis=1
            )
            if not state.size:
                return statistics
            (_, doc_rank, cursor, match_len), intervals = state[:4], state[4:]
            symbol = symbols[cursor - 1]
            next_intervals = self._smaller_symbols[symbol] + self._transform.rank(
                symbol, intervals
            )
            can_extend = self._ages.any_below(*next_intervals, doc_rank)
            np.copyto(intervals, next_intervals, where=can_extend)
            must_shorten = ~can_extend & (match_len > 0)
            (
                match_len[must_shorten],
                intervals[0, must_shorten],
                intervals[1, must_shorten],
            ) = self._shorten(*intervals[:, must_shorten])
            match_len += can_extend
            cursor -= ~must_shorten
            statistics[cursor[can_extend]] = match_len[can_extend]

    def _shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the prefix length and bounds of each match's parent LCP interval."""
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        return self._common[boundary], self._opens[boundary], self._closes[boundary]


def _build_prefix_codes(depths: np.ndarray) -> np.ndarray:
    """Build LSB-first prefix-free codes of the given lengths, with leaves last in each level."""
    codes = np.zeros(len(depths), np.int32)
    nodes = np.zeros(1, np.int32)
    for bit in range(depths.max()):
        leaf_symbols = np.flatnonzero(depths == bit + 1)
        children = np.concatenate([nodes, nodes | 1 << bit])
        nodes, codes[leaf_symbols] = np.split(
            children, [len(children) - len(leaf_symbols)]
        )
    return codes


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    """Cast integers that are at least -1 to the smallest signed dtype that fits them."""
    return values.astype(np.min_scalar_type(-1 - int(values.max(initial=0))))


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array, by prefix doubling, and its longest common prefix (LCP) array.

    Each separator gets a distinct rank, so the longest text bounds the number of passes.
    """
    positions = np.arange(len(text))
    keys = np.where(text == SEPARATOR, positions - len(text), text)
    levels = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty(len(text), np.int32)
        ranks[suffix_array] = lengths_to_offsets(np.diff(keys[suffix_array]) != 0)
        if ranks[suffix_array[-1]] == len(text) - 1:
            break
        keys = ranks.astype(np.int64) << 32 | np.roll(ranks, -(1 << len(levels)))
        levels.append(ranks)
    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    while levels:
        ranks = levels.pop()
        step = (ranks[left] == ranks[right]) * (1 << len(levels))
        left += step
        right += step
    return suffix_array, left - suffix_array[:-1]


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Find the index of each interior position's previous smaller value, by pointer jumping."""
    indices = np.arange(-1, len(values) - 1)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[indices[pending]] >= values[pending]]):
        indices[pending] = indices[indices[pending]]
    return indices.astype(np.int32)
