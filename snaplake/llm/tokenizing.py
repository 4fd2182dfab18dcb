"""Tokenize documents using a tokenizer file from the `tokenizers` library."""

from collections.abc import Callable
from pathlib import Path
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from snaplake.llm.arrays import from_binary_array, to_list_array
from snaplake.llm.frames import cache_per_worker
from snaplake.llm.memo import MAX_CACHE_ENTRIES, MemoCache
from snaplake.llm.words import Words

_PROBE_TEXT = " One  two,\tTHREE.\n\nIt's 45 (six)\r\n\x0b\x0cÜbergröße?! a#$%&* Señoríaqxz... aB; "
_TRAILING_PUNCTUATION = '.,;:!?")#$%&*'
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Matches most Western-language words: letters that need no normalisation, then optional punctuation.
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}{_LETTERS.upper()}]+[{_TRAILING_PUNCTUATION}]*$"
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}


class _TextEncoder:
    """Encodes texts to token ids within a Spark task.

    Some tokenizers strip whitespace, lowercase the text and split letters from punctuation, so a
    word's ids do not depend on its context. For these, each distinct word is encoded once, and
    plain words are passed directly to the tokenizer's model. If word-level encoding does not
    reproduce the tokenizer's output on a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._pieces = MemoCache(self._piece_ids)
        self._other_words = MemoCache(self._ids, MAX_CACHE_ENTRIES // 4)
        try:
            self._wordwise = self._by_word(pa.array([_PROBE_TEXT]))[
                0
            ].tobytes() == self._ids(_PROBE_TEXT)
        except Exception:
            # The library raises a plain Exception when its model cannot tokenize a piece.
            self._wordwise = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._wordwise:
            return self._by_word(texts)
        return from_binary_array(_encode_each(self._ids, texts.fill_null("")), "<u4")

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        plain_words = pc.utf8_lower(words.vocabulary.filter(is_plain))
        letters = pc.ascii_rtrim(plain_words, _TRAILING_PUNCTUATION).dictionary_encode()
        punctuation = pc.utf8_ltrim(plain_words, _LETTERS).dictionary_encode()
        encode_piece = self._pieces.__getitem__
        piece_ids = (
            _encode_each(encode_piece, part.dictionary).take(part.indices)
            for part in (letters, punctuation)
        )
        other_ids = _encode_each(
            self._other_words.__getitem__, words.vocabulary.filter(pc.invert(is_plain))
        )
        encoded = pa.concat_arrays(
            [other_ids, pc.binary_join_element_wise(*piece_ids, b"")]
        )
        positions = pc.rank(is_plain, tiebreaker="first").to_numpy() - 1
        ids, offsets = from_binary_array(
            encoded.take(positions).take(words.codes), "<u4"
        )
        return ids, offsets[words.bounds]

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _piece_ids(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        return b"".join(
            [token.id.to_bytes(4, "little") for token in self._merge(piece)]
        )


def _encode_each(encode: Callable[[str], bytes], texts: pa.Array) -> pa.BinaryArray:
    return pa.array(
        list(map(encode, texts.to_numpy(zero_copy_only=False))), pa.binary()
    )


class DocumentTokenizer(NamedTuple):
    """Encodes each document to token ids, without special tokens, and appends `end_id`."""

    encoder: Callable[[], _TextEncoder]
    end_id: int
    id_type: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, tokenizer_file: str, end_id: int
    ) -> "DocumentTokenizer":
        """Read the tokenizer file on the driver and distribute it to the executors."""
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        return cls(
            cache_per_worker(spark, _TextEncoder, tokenizer_json), end_id, id_type
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. A null or empty text yields only `end_id`."""
        ids, offsets = self.encoder().encode(texts)
        ids = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))


def unpack_ids(packed: Column | str, id_type: DTypeLike) -> Column:
    """Unpack token ids into an array. They are stored and shuffled as binary for size and speed."""

    def unpack(binary_values: pa.Array) -> pa.Array:
        ids, offsets = from_binary_array(binary_values, id_type)
        return to_list_array(pa.array(ids.astype(np.int32)), offsets)

    return arrow_udf(unpack, "array<int>")(packed)
