from collections import Counter
from itertools import pairwise
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit

from snaplake.llm import queries
from snaplake.llm.cross_entropy import SMOOTHING, cross_entropy_difference
from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    rank,
    read_rows,
    split_words,
)

END, UNKNOWN = "<end> ", "<unknown> "


def naive_losses(docs, target_ids):
    texts = [
        split_words(pc.utf8_lower(pa.scalar(text or "")).as_py()) for _, text in docs
    ]
    target_mask = [doc_id in target_ids for doc_id, _ in docs]
    word_counts = Counter(
        word
        for words, is_target in zip(texts, target_mask)
        if is_target
        for word in words
    )
    texts = [
        [word if word_counts[word] >= 2 else UNKNOWN for word in words] + [END]
        for words in texts
    ]
    vocab_size = 2 + sum(count >= 2 for count in word_counts.values())
    doc_counts = [
        Counter([*text, *pairwise([END, *text]), *[None] * len(text)]) for text in texts
    ]
    target_counts = Counter()
    corpus_counts = Counter()
    for counts, is_target in zip(doc_counts, target_mask):
        corpus_counts.update(counts)
        target_counts.update(counts if is_target else ())

    def compute_loss(text, model_counts, held_out_counts):
        def scaled_count(key):
            return (
                (model_counts[key] - held_out_counts[key])
                * target_counts[None]
                / model_counts[None]
            )

        def bigram_probability(prev_word, word):
            prior = (scaled_count(word) + 1) / (scaled_count(None) + vocab_size)
            return (scaled_count((prev_word, word)) + SMOOTHING * prior) / (
                scaled_count(prev_word) + SMOOTHING
            )

        return -sum(
            log2(bigram_probability(*bigram)) for bigram in pairwise([END, *text])
        ) / len(text)

    for (doc_id, _), text, counts, is_target in zip(
        docs, texts, doc_counts, target_mask
    ):
        losses = compute_loss(
            text, target_counts, counts if is_target else Counter()
        ), compute_loss(text, corpus_counts, counts)
        yield doc_id, len(text), *losses, losses[0] - losses[1]


def test_losses_match_brute_force(spark, any_dir):
    labels = read_rows(any_dir, "labels", ["doc_id", "quality"])
    target_ids = {
        doc_id for doc_id, quality in labels if quality == 1 and doc_id is not None
    }

    scores = collect_rows(queries.cross_entropy_scores(spark, any_dir))

    expected = naive_losses(read_rows(any_dir), target_ids)
    sorted_results = (
        sorted(rows, key=lambda row: (rank(row[0]), row[1]))
        for rows in (scores, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2:] == pytest.approx(expected_row[2:], abs=1e-4)


def test_held_out_low_quality_docs_score_worse_than_high_quality_docs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = dict(read_rows(data_dir, "labels", ["doc_id", "quality"]))
    target_ids = [
        doc_id for doc_id, is_good in labels.items() if is_good and doc_id % 2
    ]

    scores_df = cross_entropy_difference(
        queries.read_documents(spark, data_dir), col("doc_id").isin(target_ids)
    )

    held_out = [
        row
        for row in scores_df.collect()
        if row.doc_id in labels and row.doc_id % 2 == 0
    ]
    bad_scores, good_scores = (
        [r.difference for r in held_out if labels[r.doc_id] == q] for q in (0, 1)
    )
    assert sum(bad > good for bad in bad_scores for good in good_scores) > 0.9 * len(
        bad_scores
    ) * len(good_scores)


def test_difference_is_zero_without_target_documents(spark):
    scores_df = cross_entropy_difference(
        make_documents_df(spark, make_edge_case_rows()), lit(None).cast("boolean")
    )

    assert [row.difference for row in scores_df.collect()] == [0] * len(
        make_edge_case_rows()
    )
