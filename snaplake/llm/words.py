"""Vectorized word splitting for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from snaplake.llm.arrays import (
    from_binary_array,
    from_list_array,
    offsets_to_segment_ids,
    segment_sums,
)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: `codes` index a `vocabulary` of distinct words.

    Per-word values can be computed once on the vocabulary and then looked up by code.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words and dictionary-encode them."""
        words, offsets = from_list_array(split_words(texts))
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def totals(self, word_values: pa.Array) -> np.ndarray:
        """Sum `word_values`, which has one count per vocabulary entry, over each text's words."""
        return segment_sums(
            word_values.to_numpy(zero_copy_only=False)[self.codes], self.bounds
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as arrays of text index, word code and count, sorted by text."""
        pairs, counts = np.unique(
            offsets_to_segment_ids(self.bounds) << 32 | self.codes, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


class WordSpans(NamedTuple):
    """Start and end byte offsets of each word in the UTF-8 `data` of a batch of texts."""

    data: memoryview
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordSpans":
        """Find the byte offsets of the words in each text."""
        data, text_offsets = from_binary_array(texts.fill_null(""), np.uint8)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data.data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )
