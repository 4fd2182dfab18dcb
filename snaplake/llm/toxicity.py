"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a probability
from its feature weights, and a noisy-or combines these: the document is clean only if every
sentence is. The weights are trained through the noisy-or on document-level labels, and can then
identify the offending sentences.

A sentence's features are its words and their prefixes, so an insult is also recognised in forms
missing from the training data. A sentence with no weighted feature has probability zero, so length
alone never makes a document toxic.
"""

import string
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, when, xxhash64

from snaplake.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    offsets_to_segment_ids,
    to_list_array,
    to_struct_array,
)
from snaplake.llm.frames import (
    Columns,
    map_sub_batches,
    store,
    make_text_udf,
    text_hash_key,
    with_struct_fields,
)
from snaplake.llm.words import Words
from snaplake.workspace import scratch_scope

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_DOCS = 10_000
MAX_FEATURES = 5000
STEM_LENGTHS = range(3, 11)
# Feature selection thresholds: toxic-to-clean frequency ratio and log-likelihood ratio (evidence).
MIN_ODDS_RATIO, MIN_EVIDENCE = 5.0, 4.0
# Each feature's prior is this pseudo-count of clean sentences, divided by its evidence.
PRIOR_SENTENCES = 30.0
# Prior value of the noisy-or leak, and the strength of that prior as a pseudo-count of documents.
PRIOR_LEAK, PRIOR_DOCS = 0.01, 10
EM_ITERATIONS = 200
NEGLIGIBLE_WEIGHT = 1e-4

_PUNCTUATION = string.punctuation + "«»“”‘’¿¡…"
_WHOLE_WORD_SUFFIX = " "
_SCORE_SCHEMA = (
    "struct<score: double, "
    "offending: array<struct<start: long, sentence: string, probability: double>>>"
)


class ToxicityModel(NamedTuple):
    """Noisy-or model in which a sentence is clean with probability `exp(-sum of feature weights)`.

    Features ending in a space match whole words. `leak` is the background weight for toxicity that
    no feature explains.
    """

    features: list[str]
    weights: np.ndarray
    leak: float

    def verdict(
        self, text: Column | str, threshold: float = TOXICITY_THRESHOLD
    ) -> Column:
        """Return a struct column with a text's toxicity `score` and `offending` sentences.

        Offending sentences are those that reach the threshold, or the highest-scoring ones if only
        the combined score does. Each has a `start` offset in code points. Null and empty texts are
        scored on the leak alone, which is near zero.
        """
        return make_text_udf(partial(_judge, self, threshold), _SCORE_SCHEMA)(text)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS
) -> ToxicityModel:
    """Fit the model on at most `max_training_docs` labelled documents, sampled by id hash.

    `labels` has `doc_id` and `toxic` (0 or 1); rows with a null in either are ignored. Texts are
    deduplicated and count as toxic if any duplicate is labelled toxic. With no labels, the model
    flags nothing as toxic.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_training_docs
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        train_df = store(
            labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled"
        )
        features, evidence = _select_features(train_df)
        schema = "key long, toxic boolean, hits array<int>"
        keyed_df = train_df.withColumn("key", text_hash_key())
        bags = (
            map_sub_batches(keyed_df, partial(_build_feature_bags, features), schema)
            .toArrow()
            .sort_by("key")
        )
    weights, leak = _fit_noisy_or(bags, evidence)
    keep_mask = weights > NEGLIGIBLE_WEIGHT
    return ToxicityModel(list(compress(features, keep_mask)), weights[keep_mask], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a toxicity `score` (0 to 1) and the `offending` sentences to each row, without a shuffle."""
    return with_struct_fields(docs, model.verdict("text", threshold))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns. Null texts are kept."""
    return docs.filter(model.verdict("text", threshold)["score"] < threshold)


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on newlines and on the space after sentence-ending punctuation."""
    for terminator in ".!?":
        texts = pc.replace_substring(texts, f"{terminator} ", f"{terminator}\n")
    return from_list_array(pc.split_pattern(texts, "\n"))


def _extract_word_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the whole words and one prefix array per stem length, null where a word is too short."""
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.less(lengths, length), None, pc.utf8_slice_codeunits(words, 0, length)
        )
        for length in STEM_LENGTHS
    ]
    return [pc.binary_join_element_wise(words, _WHOLE_WORD_SUFFIX, ""), *stems]


def _match_features(words: Words, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence id, feature id) matches as two arrays, sorted by sentence."""
    feature_array = pa.array(features, pa.string())
    feature_ids = [
        pc.index_in(values, feature_array).fill_null(-1)
        for values in _extract_word_features(words.vocabulary)
    ]
    feature_ids = np.stack(feature_ids, axis=1)
    match_positions = np.flatnonzero((feature_ids >= 0).any(axis=1)[words.codes])
    sentence_ids = np.searchsorted(words.bounds, match_positions, side="right") - 1
    feature_ids = feature_ids[words.codes[match_positions]]
    pairs = np.unique((sentence_ids[:, None] << 32 | feature_ids)[feature_ids >= 0])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_features(slab: pa.RecordBatch) -> Columns:
    words = Words.of(slab["text"])
    doc_indices, codes, _ = words.frequencies()
    is_toxic = slab["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
    class_counts = [
        np.bincount(codes[mask], minlength=len(words.vocabulary))
        for mask in (is_toxic, ~is_toxic)
    ]
    column_names = ["feature", "toxic", "clean"]
    tables = [
        pa.table([values, *class_counts], column_names)
        for values in _extract_word_features(words.vocabulary)
    ]
    grouped = (
        pa.concat_tables(tables).drop_null().group_by("feature", use_threads=False)
    )
    totals = grouped.aggregate([("toxic", "sum"), ("clean", "sum")])
    return [
        totals[name].combine_chunks() for name in ("feature", "toxic_sum", "clean_sum")
    ]


def _select_features(train_df: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the features most associated with toxic documents and their log-likelihood ratios."""
    counts_df = map_sub_batches(
        train_df, _count_features, "feature string, toxic long, clean long"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts_df = store(counts_df.groupBy("feature").agg(*sum_exprs), "features")
    total_toxic, total_clean = (
        1 + (total or 0) for total in counts_df.agg(*sum_exprs).first()
    )
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    evidence = sum(
        when(observed > 0, observed * log(observed / (pooled_rate * total))).otherwise(
            0.0
        )
        for observed, total in ((toxic, total_toxic), (clean, total_clean))
    )
    candidates_df = counts_df.filter(
        toxic / total_toxic >= MIN_ODDS_RATIO * clean / total_clean
    )
    significant_df = candidates_df.filter(evidence >= MIN_EVIDENCE).select(
        "feature", evidence.alias("evidence")
    )
    rows = significant_df.orderBy(desc("evidence"), "feature").take(MAX_FEATURES)
    return [row.feature for row in rows], np.array([row.evidence for row in rows])


def _build_feature_bags(features: list[str], slab: pa.RecordBatch) -> Columns:
    """Return each document's key, label and the ids of the features matched in its sentences."""
    sentences, offsets = _split_sentences(slab["text"])
    sentence_ids, feature_ids = _match_features(Words.of(sentences), features)
    hits = to_list_array(
        pa.array(feature_ids, pa.int32()), np.searchsorted(sentence_ids, offsets)
    )
    return slab["key"], slab["toxic"], hits


def _fit_noisy_or(bags: pa.Table, evidence: np.ndarray) -> tuple[np.ndarray, float]:
    """Maximise the likelihood of the labels under the noisy-or using expectation-maximisation.

    Each iteration distributes responsibility for a toxic document across its sentences' features,
    then sets each weight to the feature's responsibility per sentence. The weights of words that
    merely co-occur with insults decay towards zero.
    """
    is_toxic = bags["toxic"].to_numpy()
    hits, offsets = from_list_array(bags["hits"].combine_chunks())
    bag_ids = offsets_to_segment_ids(offsets)
    feature_ids = hits.to_numpy()
    sentence_counts = (
        np.bincount(feature_ids, minlength=len(evidence)) + PRIOR_SENTENCES / evidence
    )
    weights, leak = np.ones(len(evidence)), PRIOR_LEAK
    for _ in range(EM_ITERATIONS):
        responsibility = is_toxic / -np.expm1(
            -leak - np.bincount(bag_ids, weights[feature_ids], len(bags))
        )
        weights *= (
            np.bincount(feature_ids, responsibility[bag_ids], len(weights))
            / sentence_counts
        )
        leak = (leak * responsibility.sum() + PRIOR_LEAK * PRIOR_DOCS) / (
            len(bags) + PRIOR_DOCS
        )
    return weights, float(leak)


def _judge(model: ToxicityModel, threshold: float, texts: pa.Array) -> pa.StructArray:
    sentences, offsets = _split_sentences(texts)
    sentence_ids, feature_ids = _match_features(Words.of(sentences), model.features)
    hazards = np.bincount(
        sentence_ids, model.weights[feature_ids], len(sentences)
    ).astype(float)
    doc_indices = offsets_to_segment_ids(offsets)
    probabilities = -np.expm1(-hazards)
    # Noisy-or, with the product of the per-sentence clean probabilities computed in log space.
    scores = -np.expm1(-model.leak - np.bincount(doc_indices, hazards, len(texts)))

    max_probabilities = np.zeros(len(texts))
    np.maximum.at(max_probabilities, doc_indices, probabilities)
    cutoffs = np.where(
        scores >= threshold, np.minimum(max_probabilities, threshold), np.inf
    )
    offending_ids = np.flatnonzero(
        (hazards > 0) & (probabilities >= cutoffs[doc_indices])
    )
    char_offsets = lengths_to_offsets(pc.utf8_length(sentences).to_numpy() + 1)
    offending = to_struct_array(
        start=char_offsets[offending_ids]
        - char_offsets[offsets[doc_indices[offending_ids]]],
        sentence=sentences.take(offending_ids),
        probability=probabilities[offending_ids],
    )
    return to_struct_array(
        score=scores,
        offending=to_list_array(offending, np.searchsorted(offending_ids, offsets)),
    )
