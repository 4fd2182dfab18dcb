import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snaplake.llm import queries
from snaplake.llm.packing import assemble_sequences, plan_packing, find_best_fill
from snaplake.llm.tokenizing import DocumentTokenizer
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_rows

HISTOGRAMS = st.dictionaries(
    st.integers(1, 40), st.integers(1, 4), min_size=1, max_size=5
)


def assert_packed(pieces, docs, word_ids):
    """Assert that each token is packed exactly once, with no gaps and at most one underfilled sequence."""
    tokenized_docs = [(doc_id, [*word_ids(text), 2]) for doc_id, text in docs]
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(piece.ids, piece.start)
    )
    assert packed_tokens == Counter(
        (d, len(ids), *pos_token)
        for d, ids in tokenized_docs
        for pos_token in enumerate(ids)
    )

    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4"))
        assert (
            piece.offset == seq_lengths[piece.sequence_id]
            and piece.length == len(piece.ids) > 0
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    assert max(seq_lengths.values(), default=0) <= 4096
    assert sum(size < 4076 for size in seq_lengths.values()) <= 1


def test_packs_all_tokens_with_minimal_padding(spark, any_dir, word_ids):
    pieces_df = queries.pack_with_checksums(queries.read_documents(spark, any_dir))

    assert_packed(pieces_df.collect(), read_rows(any_dir), word_ids)


def test_splits_leftover_pieces_and_assembles_sequences(spark, word_ids):
    docs = [(i, "a " * 2500) for i in range(7)]

    pieces_df = queries.pack_with_checksums(make_documents_df(spark, docs))

    assert_packed(pieces_df.collect(), docs, word_ids)
    sequences = assemble_sequences(pieces_df, pad_id=0).orderBy("sequence_id").collect()
    expected_ids = [*word_ids("a " * 2500), 2] * 7
    assert [token for row in sequences for token in row.ids] == expected_ids + [0] * (
        -len(expected_ids) % 4096
    )


def test_packing_is_independent_of_partitioning(spark, sample_dir, configured):
    expected = collect_rows(queries.packed_pieces(spark, sample_dir))

    with configured({"spark.sql.shuffle.partitions": "3"}):
        docs_df = queries.read_documents(spark, sample_dir).repartition(5)
        assert_rows(queries.pack_with_checksums(docs_df).drop("ids"), expected)


@settings(deadline=None, derandomize=True)
@given(HISTOGRAMS)
def test_best_fill_is_optimal_among_fills_containing_longest_piece(histogram):
    lengths = sorted(histogram)

    fill = find_best_fill(lengths, histogram, 40)

    candidates = product(
        *(range(length == lengths[-1], histogram[length] + 1) for length in lengths)
    )
    best_total = max(
        total for counts in candidates if (total := np.dot(counts, lengths)) <= 40
    )
    assert sum(fill.elements()) == best_total and fill <= Counter(histogram)


@settings(deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)), st.integers(0, 40))
def test_plan_assigns_each_piece_once_without_overlap(histogram, max_slack):
    pieces, used_positions = [], []
    for slot in plan_packing(histogram, 40, max_slack):
        for piece_idx in range(slot.first, slot.stop):
            window, idx_in_window = divmod(piece_idx - slot.first, slot.per_window)
            start = slot.position + 40 * window + idx_in_window * slot.length
            pieces.append((slot.length, piece_idx))
            used_positions += range(start, start + slot.length)

    assert sorted(pieces) == sorted(
        (size, n) for size in histogram for n in range(histogram[size])
    )
    assert len(used_positions) == len(set(used_positions))


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 513)}

    assert len(plan_packing(histogram, 512, 2)) < 8 * 512


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_regardless_of_whitespace_sensitivity(
    spark, tokenizer_dir, name
):
    texts = [text for _, text in make_edge_case_rows()]
    path = f"{tokenizer_dir}/{name}"

    ids, offsets = DocumentTokenizer.load(spark, path, 1).encode(pa.array(texts))

    reference = Tokenizer.from_file(path)
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.fixture(scope="module")
def word_tokenizer(spark, tokenizer_dir):
    return DocumentTokenizer.load(
        spark, f"{tokenizer_dir}/{queries.WORD_VOCAB_FILE}", 1
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.text("aEstíàÉß .,!'1\n") | st.text(st.characters(max_codepoint=0x310)))
def test_plain_word_fast_path_matches_reference(word_tokenizer, word_ids, text):
    assert word_tokenizer.encode(pa.array([text]))[0].tolist() == [*word_ids(text), 1]
