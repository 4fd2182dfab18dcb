import random
from collections import Counter
from math import log, sqrt

from pyspark.sql.functions import col

from snaplake.llm import weighted_sampling
from snaplake.llm.weighted_sampling import (
    NUM_SAMPLES,
    fingerprint,
    fingerprints,
    estimate_similarity,
)
from snaplake.workspace import create_local_df
from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def generalised_jaccard(left, right):
    a, b = (
        Counter(
            {word: 1 + log(n) for word, n in Counter(split_words(text.lower())).items()}
        )
        for text in (left, right)
    )
    return (a & b).total() / (a | b).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng, num_samples = random.Random(3), 1024
    pairs = [
        ("a b", "a " * 30 + "b"),
        ("Same words", "WORDS same"),
        ("one side", "other part"),
    ]
    for seed in range(30):
        vocab_size = rng.choice([5, 50, 5000])
        shared_prefix = generate_text(seed, rng.randrange(1, 600), vocab_size)
        pairs.append(
            tuple(
                f"{shared_prefix} {generate_text(rng.random(), 200, vocab_size)}"
                for _ in "ab"
            )
        )
    pairs_df = create_local_df(spark, pairs, "a string, b string")

    fingerprints_df = pairs_df.withColumn(
        "prints", fingerprints("a", "b", samples=num_samples)
    )
    rates = collect_rows(
        fingerprints_df.select(
            "a", "b", estimate_similarity(col("prints")[0], col("prints")[1])
        )
    )

    errors = [rate - generalised_jaccard(a, b) for a, b, rate in rates]
    assert max(map(abs, errors)) < 2 / sqrt(num_samples)
    assert abs(sum(errors) / len(errors)) < 0.01


def test_fingerprint_is_independent_of_batching(spark, monkeypatch, configured):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    batched = collect_rows(docs_df.select("text", fingerprint("text")))

    monkeypatch.setattr(weighted_sampling, "SCORE_CELLS", 50_000)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        unbatched = dict(collect_rows(docs_df.select("text", fingerprint("text"))))

    assert len(batched) == len(make_edge_case_rows())
    for text, signature in batched:
        assert signature == unbatched[text] and len(signature) == 2 * NUM_SAMPLES
        assert any(signature) == bool(split_words(text))


def test_null_and_blank_texts_match_only_each_other(spark):
    pairs_df = create_local_df(spark, [(None, " "), ("", "word")], "a string, b string")

    assert collect_rows(
        pairs_df.select(estimate_similarity(fingerprint("a"), fingerprint("b")))
    ) == [(1.0,), (0.0,)]
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []
