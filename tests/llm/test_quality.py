import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from snaplake.llm import queries
from snaplake.llm.quality import drop_low_quality, fit_label_model, score_quality
from snaplake.workspace import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)


def naive_base_signals(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_word_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        n_word_chars,
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_base_signals_match_brute_force(spark, any_dir):
    scores = queries.quality_verdicts(spark, any_dir).toArrow()

    assert_rows(
        scores.select(range(7)),
        [naive_base_signals(*row) for row in read_rows(any_dir)],
    )
    for row in scores.to_pylist():
        assert row["kept"] == (not row["base_failed"] and row["probability"] >= 0.5)


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = random.Random(5)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.6}

    def sample_vote(label, accuracy):
        return 0 if rng.random() < 0.3 else label if rng.random() < accuracy else -label

    true_labels = rng.choices([1, -1], [0.7, 0.3], k=20_000)
    rows = [
        [sample_vote(label, accuracy) for accuracy in accuracies.values()]
        for label in true_labels
    ]
    votes_df = create_local_df(spark, rows, "a int, b int, c int, d int")

    model = fit_label_model(votes_df, {name: col(name) for name in accuracies})

    assert model.accuracies == pytest.approx(accuracies, abs=0.025)
    assert model.good_share == pytest.approx(0.7, abs=0.025)


def test_predictions_agree_with_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores_df = queries.quality_verdicts(spark, data_dir).filter(~col("base_failed"))

    labelled_df = scores_df.join(queries.read_labels(spark, data_dir), "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )

    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_keeps_doc_with_one_negative_vote_and_drops_doc_with_several(spark):
    uppercase_text, symbol_heavy_text = generate_text(
        "loud", 200
    ).upper(), generate_text("junk", 200).replace(" ", "### ")
    rows = [
        *((i, generate_text(i, 200)) for i in range(30)),
        (30, uppercase_text),
        (31, symbol_heavy_text),
    ]

    scores = {
        row.doc_id: row
        for row in score_quality(make_documents_df(spark, rows)).collect()
    }

    assert scores[30].objections == ["shouting"]
    assert [doc_id for doc_id, row in scores.items() if not row.kept] == [31]


def test_drop_low_quality_returns_passing_rows_unchanged(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())

    filtered_df = drop_low_quality(docs_df)

    assert set(collect_rows(filtered_df)) < set(collect_rows(docs_df))
    assert_rows(
        filtered_df.select("doc_id"),
        collect_rows(score_quality(docs_df).filter("kept").select("doc_id")),
    )
