import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaplake.llm import passages, queries
from snaplake.llm.arrays import lengths_to_offsets
from snaplake.llm.fm_index import (
    FmIndex,
    RangeMinTree,
    WaveletTree,
    remove_repeated_substrings,
)
from snaplake.llm.sparse_suffixes import remove_repeated_passages
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, rank, read_rows, split_words


def naive_remove_repeats(docs, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]

    def iter_ngrams(words):
        return enumerate(
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    first_seen_rank = {}
    for doc_id, words in sorted(tokenized_docs, key=lambda doc: rank(doc[0])):
        for _, ngram in iter_ngrams(words):
            first_seen_rank.setdefault(ngram, rank(doc_id))
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i, ngram in iter_ngrams(words)
            if first_seen_rank[ngram] < rank(doc_id)
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        yield doc_id, words, [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.suffix_array_dedup])
def test_substring_dedup_matches_brute_force(spark, any_dir, query):
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, words, retained in naive_remove_repeats(read_rows(any_dir), 50)
    ]

    assert_rows(query(spark, any_dir).drop("spans"), expected)


@pytest.mark.parametrize(
    "remove", [remove_repeated_substrings, remove_repeated_passages]
)
def test_dedup_handles_skewed_anchors_and_partial_matches(spark, monkeypatch, remove):
    monkeypatch.setattr(passages, "CROWDED_PASSAGES", 800)
    rng = random.Random(7)
    docs = [(i, " ".join(rng.choices("ab", k=rng.randrange(120)))) for i in range(300)]

    cleaned_rows = collect_rows(
        remove(make_documents_df(spark, docs), window=15).select("doc_id", "text")
    )

    expected = {
        doc_id: retained for doc_id, _, retained in naive_remove_repeats(docs, 15)
    }
    assert {doc_id: split_words(text) for doc_id, text in cleaned_rows} == expected


def test_dedup_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc é\na b c\n"), (3, None), (4, " a\nb ")]
    docs_df = make_documents_df(spark, rows)

    cleaned_df = remove_repeated_substrings(docs_df, window=3)

    assert cleaned_df.columns == [*docs_df.columns, "n_removed"]
    assert_rows(
        cleaned_df.select("doc_id", "text", "spans", "key"),
        [
            (1, "a b c", [], "extra"),
            (2, " x\n\né\n", [(1, 4), (5, 8)], None),
            (3, None, [], "extra"),
            (4, " a\nb ", [], None),
        ],
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=200))
def test_wavelet_tree_rank_matches_prefix_counts(symbols):
    tree = WaveletTree(np.array(symbols * 3), 10)
    ends = np.arange(3 * len(symbols) + 1)

    for symbol in range(10):
        counts = tree.rank(np.full(len(ends), symbol), ends)
        assert (
            counts.tolist()
            == lengths_to_offsets(np.array(symbols * 3) == symbol).tolist()
        )


def test_wavelet_tree_size_is_within_one_bit_of_entropy():
    symbols = np.random.default_rng(3).zipf(1.5, 100_000) % 30_000
    probabilities = np.unique(symbols, return_counts=True)[1] / len(symbols)
    entropy = -probabilities @ np.log2(probabilities)

    assert WaveletTree(symbols, 30_000).stored_bits() / len(symbols) < entropy + 1 < 7


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=40), st.integers(0, 10))
def test_range_min_tree_matches_brute_force(values, limit):
    low, high = np.triu_indices(len(values) + 1)

    actual = RangeMinTree(np.array(values)).any_below(
        low, high, np.full(len(low), limit)
    )

    assert actual.tolist() == [
        min(values[a:b], default=limit) < limit for a, b in zip(low, high)
    ]


@pytest.mark.parametrize("length", [127, 128, 300])
def test_match_lengths_and_ages_do_not_overflow_one_byte(length):
    symbols = np.tile(np.arange(1, length + 1), 3)
    lengths = np.full(3, length)
    symbols[2 * length] = length + 1
    ages = np.array([length - 1, length, 70_000])

    index = FmIndex(symbols[: 2 * length], lengths[:2], ages[:2], length + 2)

    actual = index.matching_statistics(symbols, lengths_to_offsets(lengths), ages)
    assert actual.tolist() == [
        *[0] * length,
        *range(length, 0, -1),
        0,
        *range(length - 1, 0, -1),
    ]


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 3), st.text("123", min_size=1)), min_size=1))
def test_matching_statistics_match_brute_force(texts):
    ages, lengths = np.array([(age, len(text)) for age, text in texts]).T
    symbols = np.array([int(symbol) for _, text in texts for symbol in text])

    index = FmIndex(symbols, lengths, ages, 4)

    def longest_match_length(suffix, age):
        earlier_text = " ".join(text for other_age, text in texts if other_age < age)
        return max(
            size for size in range(len(suffix) + 1) if suffix[:size] in earlier_text
        )

    expected = [
        longest_match_length(text[i:], age)
        for age, text in texts
        for i in range(len(text))
    ]
    assert (
        index.matching_statistics(symbols, lengths_to_offsets(lengths), ages).tolist()
        == expected
    )
