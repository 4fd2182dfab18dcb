import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaplake.llm import queries, simple8b
from snaplake.llm.token_files import TokenFileReader, read_manifest
from tests.compare import collect_rows
from tests.llm.corpus import rank, read_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_token_files_store_all_documents_in_order(spark, any_dir, word_ids, configured):
    with configured(NO_COALESCE_CONF):
        actual = sorted(
            collect_rows(queries.token_file_round_trip(spark, any_dir)),
            key=lambda r: r[1],
        )

    documents = [(doc_id, [*word_ids(text), 1]) for doc_id, text in read_rows(any_dir)]
    expected = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids in documents
    ]
    assert Counter((doc_id, size, crc) for doc_id, _, size, crc in actual) == Counter(
        expected
    )
    assert [row[0] for row in actual] == sorted((row[0] for row in actual), key=rank)
    assert [row[1] for row in actual] == [0, *accumulate(row[2] for row in actual)][:-1]


def test_token_files_support_range_reads_and_reject_overwrite(
    spark, sample_dir, tmp_path, word_ids
):
    output_dir = str(tmp_path / "tokens")
    queries.token_file_round_trip(spark, sample_dir, output=output_dir)
    entry = read_manifest(spark, output_dir).orderBy("start").first()

    reader = TokenFileReader(pa.OSFile(f"{output_dir}/{entry.file}"))

    expected_ids = [
        token
        for _, text in sorted(read_rows(sample_dir))
        for token in (*word_ids(text), 1)
    ]
    for start, end in [
        (0, 0),
        (0, 1),
        (4095, 4097),
        (4096, 8192),
        (5000, entry.n_tokens),
    ]:
        assert reader.ids(start, end).tolist() == expected_ids[start:end]
    assert entry.size_bytes < 2.4 * entry.n_tokens
    with pytest.raises(FileExistsError):
        queries.token_file_round_trip(spark, sample_dir, output=output_dir)


def test_reader_rejects_truncated_file():
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(bytes(100)))


@settings(deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(1, 3000)), max_size=8))
def test_simple8b_round_trips_any_bit_width(runs):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(2**bits, size=size) for bits, size in runs)]
    )

    words, bounds = simple8b.encode(ids.astype(np.uint32))

    assert simple8b.decode(words, bounds, len(ids)).tolist() == ids.tolist()


def test_simple8b_word_layout_matches_documented_format():
    ids = np.array([0] * 240 + [1] * 60 + [7, simple8b.ESCAPE_VALUE + 5, 9], np.uint32)

    words, _ = simple8b.encode(ids)

    word_with_escape = 12 << 60 | 5 << 45 | 9 << 30 | simple8b.ESCAPE_VALUE << 15 | 7
    assert words.tolist() == [0, 2 << 60 | 2**60 - 1, word_with_escape]
