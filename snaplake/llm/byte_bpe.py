"""Linear-time byte-level BPE that produces the same output as rank-based merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes yields the same pair. The encoder therefore starts with the
longest token at each position, tries shorter ones until one is compatible with the previous token,
and backtracks if none is. Only one valid sequence can end at any position, so a failed position is
never retried.

Bytes are represented as Latin-1 characters because the Aho-Corasick automaton operates on strings.
"""

import base64
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snaplake.llm.arrays import (
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from snaplake.llm.frames import (
    Columns,
    map_batches,
    map_sub_batches,
    cache_per_worker,
    iter_sub_batches,
)
from snaplake.llm.memo import MemoCache

# Pre-tokenization pattern: contractions, then letters, digits or symbols with an optional leading
# space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAIR_CACHE_SIZE = 300_000

_DECODED_SCHEMA = "doc_id long, ids array<int>, decoded binary"


class ByteBpeTokenizer:
    """Encode and decode documents using a rank file with `<base64 token> <rank>` lines.

    The file is read on the driver. Special tokens are not supported.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        ranks = read_ranks(rank_file)
        self._encoder = cache_per_worker(
            spark, partial(ByteBpeEncoder, pattern=pattern), ranks
        )
        self._spellings = cache_per_worker(spark, _spellings, ranks)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and token `ids` without a shuffle. Null text yields no IDs."""
        text_df = docs.select(col("doc_id").cast("long"), "text")
        return map_sub_batches(
            text_df,
            partial(_encode_batch, self._encoder),
            "doc_id long, ids array<int>",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `ids`, with the corresponding bytes in `decoded`.

        A null list decodes to empty bytes. An out-of-vocabulary ID raises an error.
        """
        ids_df = encoded_df.select(
            col("doc_id").cast("long"), col("ids").cast("array<int>")
        )
        return map_batches(
            ids_df, partial(_decode_batches, self._spellings), _DECODED_SCHEMA
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs))` using one Python worker per task instead of two."""
        text_df = docs.select(col("doc_id").cast("long"), "text")
        return map_sub_batches(
            text_df,
            partial(_round_trip_batch, self._encoder, self._spellings),
            _DECODED_SCHEMA,
        )


def read_ranks(rank_file: str) -> dict[str, int]:
    """Read a rank file into a mapping from Latin-1 token string to rank."""
    lines = (
        line.split()
        for line in Path(rank_file).read_bytes().splitlines()
        if line.strip()
    )
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
    }
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError(f"{rank_file} lacks a token for some single byte")
    return ranks


class ByteBpeEncoder:
    """Encode individual strings within a Spark task."""

    def __init__(self, ranks: dict[str, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._pieces_of = regex.compile(pattern).findall
        self._automaton = ahocorasick.Automaton()
        for token in ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._shorter = {token: self._longest_proper_prefix(token) for token in ranks}
        self._compatible = MemoCache(self._is_own_encoding, PAIR_CACHE_SIZE)
        self._encoded = MemoCache(self._encode_piece)

    def encode(self, text: str) -> bytes:
        """Return the text's token IDs packed as little-endian 32-bit integers."""
        return b"".join(
            map(self._encoded.__getitem__, self._pieces_of(text, concurrent=False))
        )

    def _longest_proper_prefix(self, token: str) -> str | None:
        prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
        return next(filter(self._ranks.__contains__, prefixes), None)

    def _is_own_encoding(self, pair: tuple[str, str]) -> bool:
        """Check whether merging the pair's bytes by rank reproduces the pair.

        The cost is bounded by the maximum token length.
        """
        parts = list("".join(pair))
        while ranks := [
            self._ranks.get(left + right, inf) for left, right in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == [token for token in pair if token]

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        if latin1_piece in self._ids:
            return self._ids[latin1_piece]
        length = len(latin1_piece)
        compatible = self._compatible
        longest_prefix = self._shorter
        # Next candidate token at each position. Matches are ordered by end index, so the longest
        # match for each start position is assigned last.
        candidates = [""] * (length + 1)
        for end_index, (offset, token) in self._automaton.iter(latin1_piece):
            candidates[end_index - offset] = token

        tokens, pos = [""], 0
        while pos < length:
            if (token := candidates[pos]) is None:
                pos -= len(tokens.pop())
                continue
            candidates[pos], next_pos = longest_prefix[token], pos + len(token)
            if candidates[next_pos] is not None and compatible[tokens[-1], token]:
                tokens.append(token)
                pos = next_pos
        return b"".join(map(self._ids.__getitem__, tokens[1:]))


def _encode_batch(
    encoder: Callable[[], ByteBpeEncoder], slab: pa.RecordBatch
) -> Columns:
    encoded = list(map(encoder().encode, slab["text"].fill_null("").to_pylist()))
    return slab["doc_id"], to_list_array(
        *from_binary_array(pa.array(encoded, pa.binary()), "<i4")
    )


def _spellings(ranks: dict[str, int]) -> pa.BinaryArray:
    bytes_by_rank = {rank: token.encode("latin-1") for token, rank in ranks.items()}
    return pa.array(
        [bytes_by_rank.get(rank) for rank in range(max(bytes_by_rank) + 1)], pa.binary()
    )


def _decode_batches(
    spellings: Callable[[], pa.BinaryArray], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for sub_batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_sub_batches(batch["ids"])
    ):
        yield *sub_batch.columns, _ids_to_bytes(spellings(), sub_batch["ids"])


def _round_trip_batch(
    encoder: Callable[[], ByteBpeEncoder],
    spellings: Callable[[], pa.BinaryArray],
    slab: pa.RecordBatch,
) -> Columns:
    doc_ids, token_ids = _encode_batch(encoder, slab)
    return doc_ids, token_ids, _ids_to_bytes(spellings(), token_ids)


def _ids_to_bytes(spellings: pa.BinaryArray, id_lists: pa.ListArray) -> pa.BinaryArray:
    token_ids, doc_offsets = from_list_array(id_lists)
    tokens = spellings.take(token_ids)
    if tokens.null_count:
        raise ValueError("An id is null or not in the vocabulary")
    data, token_offsets = from_binary_array(tokens, np.uint8)
    return to_binary_array(data, token_offsets[doc_offsets])
