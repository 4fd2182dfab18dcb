from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from snaplake.llm import queries
from snaplake.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpeTokenizer,
    ByteBpeEncoder,
    read_ranks,
)
from snaplake.llm.memo import MemoCache
from tests.compare import assert_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_rows


def make_reference_encoder(ranks):
    byte_ranks = {token.encode("latin-1"): rank for token, rank in ranks.items()}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_ranks, special_tokens={}
    ).encode_ordinary


def encode_to_ids(encoder, text):
    return np.frombuffer(encoder.encode(text), "<i4").tolist()


@pytest.fixture(scope="module")
def encoders(tokenizer_dir):
    ranks = read_ranks(f"{tokenizer_dir}/{queries.BYTE_BPE_RANKS_FILE}")
    return ByteBpeEncoder(ranks), make_reference_encoder(ranks)


def test_document_token_ids_match_tiktoken_and_round_trip(spark, any_dir, encoders):
    def make_expected_row(doc_id, text):
        ids = encoders[1](text or "")
        digests = (
            sha256(part.encode()) for part in (",".join(map(str, ids)), text or "")
        )
        return doc_id, len(ids), *(digest.hexdigest() for digest in digests)

    result = queries.byte_bpe_round_trip(spark, any_dir)

    assert_rows(result, [make_expected_row(*row) for row in read_rows(any_dir)])


def test_decode_restores_text_from_token_ids_alone(spark, tokenizer_dir):
    tokenizer = ByteBpeTokenizer(
        spark, f"{tokenizer_dir}/{queries.BYTE_BPE_RANKS_FILE}"
    )

    decoded_df = tokenizer.decode(
        tokenizer.encode(make_documents_df(spark, make_edge_case_rows()))
    ).drop("ids")

    assert_rows(
        decoded_df,
        [(doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()],
    )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("aeinst '\n1é語")
)
def test_encoder_matches_tiktoken_for_arbitrary_text(encoders, text):
    assert encode_to_ids(encoders[0], text) == encoders[1](text)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_encoder_matches_tiktoken_for_arbitrary_ranks_including_unmergeable_tokens(
    tokens, text
):
    ranks = {token: rank for rank, token in enumerate([*map(chr, range(256)), *tokens])}

    assert encode_to_ids(ByteBpeEncoder(ranks), text) == make_reference_encoder(ranks)(
        text
    )


def test_memo_cache_respects_size_limit():
    cache = MemoCache(str.upper, limit=8)

    assert [cache[f"k{i}"] for i in range(100)] == [f"K{i}" for i in range(100)]
    assert len(cache) <= 8 and "k0" in cache
