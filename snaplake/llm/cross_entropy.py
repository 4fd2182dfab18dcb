"""Document scoring by the cross-entropy difference of two language models.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). One bigram
model is trained on the target documents and a background model on all documents. To keep them
comparable, both use the same smoothing, the background counts are scaled to the target size, and
they share a vocabulary: the words that meet a minimum count in the target. All other words map to
a single unknown token.

The vocabulary and models are neither pruned nor broadcast. They stay sharded; see
`aggregate_sharded_counts`.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from snaplake.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from snaplake.llm.frames import (
    Columns,
    map_batches,
    map_sub_batches,
    compute_num_shards,
    store,
)
from snaplake.llm.tally import (
    unpack_responses,
    aggregate_sharded_counts,
    join_responses,
)
from snaplake.llm.words import Words
from snaplake.workspace import scratch_scope

MIN_COUNT = 2
# Context word count at which the bigram estimate and the unigram prior have equal weight.
SMOOTHING = 2000.0
BLOCK_BYTES = 4 * 1024 * 1024
KEYS_PER_SHARD = 1_500_000

UNKNOWN, BOUNDARY, FIRST_WORD = range(3)

_COUNTS_DTYPE = np.dtype([("target", "<f4"), ("overall", "<f4")])
_BLOCK_SCHEMA = "target boolean, doc_ids array<long>, lengths array<long>, n_tokens long, tokens binary"


class _CorpusStats(NamedTuple):
    id_limit: int
    vocabulary_size: int
    target_tokens: int
    tokens: int


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    min_count: int = MIN_COUNT,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `target_loss`, `background_loss` and `difference` for each row.

    Tokens are the lowercased words plus a trailing boundary token; a null or empty text has only
    the boundary. Losses are in bits per token. A lower difference means a document is more similar
    to those matching `is_target`, where null is treated as false. Scoring is leave-one-out: a row's
    own counts are excluded from both models, so target rows get no advantage. Duplicate rows are
    counted separately. With no target rows, both models are uniform and all differences are zero.
    """
    target = coalesce(is_target, lit(False)).alias("target")
    texts = docs.select(col("doc_id").cast("long"), target, "text")
    blocks, corpus = _build_token_blocks(texts, min_count)
    shards = compute_num_shards(blocks, corpus.tokens, KEYS_PER_SHARD)
    counts = store(
        aggregate_sharded_counts(
            blocks, partial(_count_ngrams, corpus), _pack_counts, shards
        ),
        "ngrams",
    )
    schema = "doc_id long, n_tokens long, target_loss double, background_loss double"
    score_fn = partial(_score_blocks, corpus, smoothing, shards)
    losses = map_batches(join_responses(blocks, counts), score_fn, schema)
    return losses.withColumn("difference", col("target_loss") - col("background_loss"))


def _build_token_blocks(
    texts: DataFrame, min_count: int
) -> tuple[DataFrame, _CorpusStats]:
    """Encode documents as blocks of shared vocabulary ids and compute corpus statistics."""
    with scratch_scope(texts.sparkSession):
        sorted_texts = texts.sortWithinPartitions("target")
        tokenized = map_sub_batches(
            sorted_texts,
            _tokenize_into_blocks,
            f"{_BLOCK_SCHEMA}, n_words long, words binary",
            BLOCK_BYTES,
        )
        tokenized = store(
            tokenized.withColumn("block", monotonically_increasing_id()), "words"
        )
        n_words, target_tokens, total_tokens = tokenized.agg(
            F.sum("n_words"),
            F.sum(when(col("target"), col("n_tokens"))),
            F.sum("n_tokens"),
        ).first()
        shards = compute_num_shards(tokenized, n_words, KEYS_PER_SHARD)
        assign_ids = partial(_assign_word_ids, min_count, shards)
        word_ids = store(
            aggregate_sharded_counts(tokenized, _count_words, assign_ids, shards),
            "vocabulary",
        )
        shard_sizes = word_ids.select("shard", "nonzero").distinct()
        max_shard_size, n_known_words = shard_sizes.agg(
            F.max("nonzero"), F.sum("nonzero")
        ).first()
        id_limit = FIRST_WORD + shards * (max_shard_size or 0)
        if id_limit >= 2**32:
            raise ValueError(
                "The vocabulary needs ids of over 32 bits; raise min_count"
            )
        remap_ids = partial(_map_to_global_ids, shards)
        blocks = map_batches(
            join_responses(tokenized, word_ids),
            remap_ids,
            f"block long, {_BLOCK_SCHEMA}",
        )
        corpus = _CorpusStats(
            id_limit,
            FIRST_WORD + (n_known_words or 0),
            target_tokens or 0,
            total_tokens or 0,
        )
        return store(blocks, "tokens", lasting=True), corpus


def _compress_ids(ids: np.ndarray) -> bytes:
    """Compress ids after a byte shuffle (grouping by significance), which halves their size."""
    return zstandard.compress(
        ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ids(block: pa.StructScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(block["tokens"].as_buffer()), np.uint8
    )
    return np.stack(byte_planes.reshape(4, -1), axis=1).view("<u4").ravel()


def _tokenize_into_blocks(slab: pa.RecordBatch) -> Columns:
    blocks = []
    for target in pc.unique(slab["target"]).to_pylist():
        docs = slab.filter(pc.equal(slab["target"], target))
        words = Words.of(pc.utf8_lower(docs["text"]))
        lengths = np.diff(words.bounds) + 1
        doc_fields = (
            docs["doc_id"].to_pylist(),
            lengths,
            lengths.sum(),
            _compress_ids(words.codes),
        )
        blocks.append(
            (target, *doc_fields, len(words.vocabulary), words.hashes().tobytes())
        )
    return [list(column) for column in zip(*blocks)]


def _word_keys(block: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(block["words"].as_py(), np.uint64)


def _count_words(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    return _word_keys(block), np.bincount(_decompress_ids(block))


def _assign_word_ids(
    min_count: int, shards: int, shard: int, target: np.ndarray, overall: np.ndarray
) -> np.ndarray:
    in_vocabulary = target >= min_count
    ids = FIRST_WORD + shard + shards * (np.cumsum(in_vocabulary) - 1)
    return np.where(in_vocabulary, ids, UNKNOWN).astype("<u4")


def _map_to_global_ids(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        tokens = []
        for block in batch.to_struct_array():
            ids = unpack_responses(block, _word_keys(block), shards, "<u4")[
                _decompress_ids(block)
            ]
            doc_ends = np.cumsum(block["lengths"].values.to_numpy() - 1)
            tokens.append(_compress_ids(np.insert(ids, doc_ends, BOUNDARY)))
        yield *batch.select(
            ["block", "target", "doc_ids", "lengths", "n_tokens"]
        ).columns, tokens


def _ngram_keys(
    corpus: _CorpusStats, block: pa.StructScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram key and the key of the bigram ending at that token.

    Bigram keys sort after all unigram keys. Every document ends with a boundary token, so the
    context of a document's first token is always a boundary.
    """
    tokens = _decompress_ids(block).astype(np.uint64)
    return tokens, (np.roll(tokens, 1) + 1) * corpus.id_limit + tokens


def _count_ngrams(
    corpus: _CorpusStats, block: pa.StructScalar
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(_ngram_keys(corpus, block)), return_counts=True)


def _pack_counts(shard: int, target: np.ndarray, overall: np.ndarray) -> np.ndarray:
    counts = np.empty(len(target), _COUNTS_DTYPE)
    counts["target"], counts["overall"] = target, overall
    return counts


def _in_document_counts(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the frequency of each token's n-gram within its own document."""
    _, inverse, counts = np.unique(
        doc_indices << 32 | codes, return_inverse=True, return_counts=True
    )
    return counts.astype(np.float32)[inverse]


def _score_blocks(
    corpus: _CorpusStats,
    smoothing: float,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        lengths = block["lengths"].values.to_numpy()
        doc_indices = offsets_to_segment_ids(lengths_to_offsets(lengths))
        unique_ngrams = [
            np.unique(keys, return_inverse=True) for keys in _ngram_keys(corpus, block)
        ]
        (unigram_keys, unigram_codes), (bigram_keys, bigram_codes) = unique_ngrams
        counts = unpack_responses(
            block, np.concatenate([unigram_keys, bigram_keys]), shards, _COUNTS_DTYPE
        )
        doc_unigram_counts = _in_document_counts(unigram_codes, doc_indices)
        doc_bigram_counts = _in_document_counts(bigram_codes, doc_indices)

        losses = []
        for model, model_tokens, in_model in (
            ("target", corpus.target_tokens, block["target"].as_py()),
            ("overall", corpus.tokens, True),
        ):
            scale = corpus.target_tokens / max(model_tokens, 1)
            unigram_counts = scale * (
                counts[model][unigram_codes] - in_model * doc_unigram_counts
            )
            bigram_counts = scale * (
                counts[model][len(unigram_keys) + bigram_codes]
                - in_model * doc_bigram_counts
            )
            totals = (
                scale * (model_tokens - in_model * lengths) + corpus.vocabulary_size
            )
            prior = (unigram_counts + 1) / totals[doc_indices]
            # Rolling across documents is safe: the context of a first token is the boundary
            # token, which occurs exactly once in every document.
            likelihood = (bigram_counts + smoothing * prior) / (
                np.roll(unigram_counts, 1) + smoothing
            )
            losses.append(-np.bincount(doc_indices, np.log2(likelihood)) / lengths)
        yield block["doc_ids"].values, lengths, *losses
