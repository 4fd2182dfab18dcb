from pyspark.sql.functions import length

import corpus_pipeline
from snaplake.llm.frames import store
from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.llm.test_packing import assert_packed


def test_each_stage_removes_only_expected_content(spark, labelled_dir, word_ids):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 6000)
    clean_docs = {i: generate_text(i, 204) for i in range(10)} | {
        10: f"{generate_text(10, 96)} {passage}"
    }
    # The insult and the low-quality text are synthetic.
    dirty_docs = {
        20: f"{generate_text(20, 96)} Go away, grumbok.",
        21: generate_text(21, 200).replace(" ", "$$$ "),
        22: None,
        23: long_text,
        24: long_text + " Extra.",
        25: f"{generate_text(25, 300)}\n{passage}\n{generate_text(250, 300)}",
    }
    docs_df = make_documents_df(spark, (clean_docs | dirty_docs).items())
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    expected_dtypes, dropped_ids = docs_df.dtypes, []

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = store(stage(spark, docs_df, labelled_dir), name)
        dropped_ids.append(input_ids - {row.doc_id for row in docs_df.collect()})
        assert docs_df.dtypes == expected_dtypes

    assert dropped_ids == [{20}, {21, 22}, {24}, set()]
    texts = dict(collect_rows(docs_df.select("doc_id", "text")))
    assert texts == clean_docs | {
        23: long_text,
        25: f"{generate_text(25, 300)}\n{generate_text(250, 300)}",
    }
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())
    pieces = corpus_pipeline.pack(spark, docs_df, labelled_dir).collect()
    assert_packed(pieces, texts.items(), word_ids)


def test_pipeline_handles_edge_case_rows(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir).filter("start = 0").collect()

    prose_ids = {
        doc_id
        for doc_id, text in make_edge_case_rows()
        if len(set(split_words(text))) > 30
    }
    assert {piece.doc_id for piece in pieces} == prose_ids - {10}
    assert [piece.doc_id for piece in pieces].count(11) == 1


def test_empty_corpus_returns_no_pieces(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
