"""Text quality signals: counts that measure how closely a text resembles prose."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from snaplake.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    segment_sums,
    to_struct_array,
)
from snaplake.llm.frames import make_text_udf
from snaplake.llm.words import Words

SIGNAL_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_plain_words",
    "n_upper_words",
    "n_stop_words",
    "n_sentences",
)
REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Letters, optionally hyphenated or quoted, with at most one trailing punctuation mark.
PLAIN_WORD_PATTERN = r"""^["'(«“¿¡]?\pL[\pL\pM'’-]*["')»”]?[.,;:!?…]?["')»”]?$"""
SENTENCE_END_PATTERN = r"""[.!?…。]["')»”]?$"""
# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it was for on as with
    der die das und den von zu mit sich des auf für ist im
    le la les de du et un une est que dans pour
    el los las y en del se por con para
""".split()


def text_signals(text: Column | str) -> Column:
    """Return a struct of the `SIGNAL_NAMES` counts, all zero if the text is null or has no words.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and
    `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by trigrams that occur more than once in the text, including the first occurrence.
    """
    fields = ", ".join(f"{name}: long" for name in SIGNAL_NAMES)
    return make_text_udf(_compute_text_signals, f"struct<{fields}>")(text)


def _compute_text_signals(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    vocab = words.vocabulary
    n_lines, n_dup_lines = _count_lines(texts)
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=words.totals(pc.utf8_length(vocab)),
        n_symbols=words.totals(pc.count_substring_regex(vocab, SYMBOL_PATTERN)),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(words),
        n_distinct_words=np.bincount(words.frequencies()[0], minlength=len(texts)),
        n_plain_words=words.totals(pc.match_substring_regex(vocab, PLAIN_WORD_PATTERN)),
        n_upper_words=words.totals(pc.utf8_is_upper(vocab)),
        n_stop_words=words.totals(
            pc.is_in(pc.ascii_lower(vocab), pa.array(STOP_WORDS))
        ),
        n_sentences=words.totals(pc.match_substring_regex(vocab, SENTENCE_END_PATTERN)),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines, offsets = from_list_array(pc.split_pattern(texts, "\n"))
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_keys = (
        offsets_to_segment_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    n_lines = segment_sums(is_nonblank, offsets)
    return n_lines, n_lines - np.bincount(
        np.unique(line_keys[is_nonblank]) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are extended one word at a time, and those that become unique are pruned at each step.
    """
    doc_indices = offsets_to_segment_ids(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(doc_indices)) + REPEAT_WINDOW <= words.bounds[doc_indices + 1]
    )
    ngram_ids = doc_indices[starts]
    for step in range(REPEAT_WINDOW):
        extended_ngrams = pa.array(
            ngram_ids << 32 | words.codes[starts + step]
        ).dictionary_encode()
        ngram_ids = extended_ngrams.indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(doc_indices), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.bounds)
