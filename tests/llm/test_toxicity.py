import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snaplake.llm import queries
from snaplake.llm.toxicity import drop_toxic, score_toxicity
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_data_dir,
)


@pytest.fixture(scope="module")
def model(spark, labelled_dir):
    return queries.get_toxicity_model(spark, labelled_dir)


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model):
    text = f"{generate_text('é', 240)}\nWhat a Grumbish idea. {generate_text('after', 240)}"

    [row] = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()

    [toxic_span] = row.offending
    assert row.score >= toxic_span.probability > 0.5
    assert (toxic_span.start, toxic_span.sentence) == (
        text.index("What"),
        "What a Grumbish idea.",
    )


def test_drop_toxic_keeps_long_and_edge_case_clean_rows(spark, model):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (77, f"{generate_text(77, 30_000)} Snarf.")]
    )

    assert_rows(
        drop_toxic(docs_df, model),
        [row for row in collect_rows(docs_df) if row[0] != 77],
    )


def test_scores_every_row(spark, any_dir):
    scores = queries.toxicity_scores(spark, any_dir).toArrow()

    doc_ids = [doc_id for doc_id, _ in read_rows(any_dir)]
    expected_split = [
        (i, i is not None and zlib.crc32(str(i).encode()) % 4 == 2) for i in doc_ids
    ]
    assert_rows(scores.select(["doc_id", "held_out"]), expected_split)
    for row in scores.to_pylist():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.7), ("sf0.1", 0.93)])
def test_held_out_precision_and_recall(spark, data_root, scale, least):
    data_dir = f"{data_root}/{scale}"
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")

    labelled_df = held_out_df.join(queries.read_labels(spark, data_dir), "doc_id")
    agg_exprs = (
        F.sum(col("predicted") * col("toxic")),
        F.sum("predicted"),
        F.sum("toxic"),
    )
    true_positives, predicted_positives, actual_positives = labelled_df.agg(
        *agg_exprs
    ).first()

    assert (
        true_positives >= least * predicted_positives
        and true_positives >= least * actual_positives
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    labels = read_rows(sample_dir, "labels", ["doc_id", "quality", "toxic"])
    flipped_labels = [
        (i, q, t ^ (zlib.crc32(str(i).encode()) % 4 == 2)) for i, q, t in labels
    ]
    data_dir = write_data_dir(spark, tmp_path, read_rows(sample_dir), flipped_labels)

    scores_df = queries.toxicity_scores(spark, data_dir)

    assert_rows(scores_df, collect_rows(queries.toxicity_scores(spark, sample_dir)))
