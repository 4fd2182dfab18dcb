"""Document fingerprinting using consistent weighted sampling (weighted MinHash).

Based on Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). A text is
a set of terms (its lowercased words), each weighted by `1 + log(count)`. Two texts produce the same
sample with probability equal to their generalised Jaccard similarity: the sum of the per-term
minimum weights divided by the sum of the per-term maximum weights.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, length, lit, sequence, size, substr

from snaplake.functions.arrays import bind_once
from snaplake.llm.arrays import splitmix64, to_binary_array, to_list_array
from snaplake.llm.frames import cache_per_worker, iter_sub_batches
from snaplake.llm.words import Words

NUM_SAMPLES = 128
# A term's random values are looked up by five bit slices of its hash, as in tabulation hashing.
SLICE_BITS = 12
TERMS_PER_STEP = 256
# Maximum number of scores held in memory. Texts with very many terms are sampled in several passes.
SCORE_CELLS = 12_000_000

_SAMPLE_DTYPE = np.dtype(">u2")


def fingerprints(*texts: Column | str, samples: int = NUM_SAMPLES) -> Column:
    """Return an array with one binary fingerprint per text column, at two bytes per sample.

    A fingerprint depends only on its own text; passing columns together just shares computation.
    Null texts and texts with no words get an all-zero fingerprint, which shares no sample with the
    fingerprint of any text that has words.
    """
    get_tables = cache_per_worker(SparkSession.active(), _build_random_tables, samples)

    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        signature_chunks = []
        for batch_slice in iter_sub_batches(*columns):
            batch_texts = pa.concat_arrays(
                [column[batch_slice] for column in columns]
            ).fill_null("")
            batch_texts = batch_texts.dictionary_encode()
            indices_by_row = batch_texts.indices.to_numpy().reshape(len(columns), -1).T
            signature_chunks.append(
                _compute_signatures(batch_texts.dictionary, get_tables())[
                    indices_by_row
                ].ravel()
            )
        offsets = np.arange(len(columns) * len(columns[0]) + 1)
        packed = to_binary_array(
            np.concatenate(signature_chunks, dtype=_SAMPLE_DTYPE), offsets * samples
        )
        return to_list_array(packed, offsets[:: len(columns)])

    return arrow_udf(compute_fingerprints, "array<binary>")(*texts)


def fingerprint(text: Column | str, samples: int = NUM_SAMPLES) -> Column:
    """Return the fingerprint of a single text column; see `fingerprints`."""
    return fingerprints(text, samples=samples)[0]


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching samples in two equal-length fingerprints."""
    sample_width = lit(_SAMPLE_DTYPE.itemsize)

    def match_fraction(pair: Column) -> Column:
        def is_match(position: Column) -> Column:
            return substr(pair[0], position, sample_width) == substr(
                pair[1], position, sample_width
            )

        starts = sequence(lit(1), length(pair[0]), sample_width)
        return size(F.filter(starts, is_match)) / size(starts)

    return bind_once(array(left, right), match_fraction)


def _build_random_tables(samples: int) -> np.ndarray:
    """Build five random lookup tables (four exponential, one uniform) with a column per sample."""
    counters = (
        np.arange(1, (5 * samples << SLICE_BITS) + 1, dtype=np.uint64)
        * 0x9E3779B97F4A7C15
    )
    tables = ((splitmix64(counters) >> 11) + 0.5).reshape(5, -1, samples) / 2**53
    tables[:4] = -np.log(tables[:4])
    return tables.astype(np.float32)


def _compute_icws_scores(
    hashes: np.ndarray, log_weights: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Compute the logarithm of Ioffe's `a` for each weighted term and sample.

    Gamma(2, 1) variates are drawn as the sum of two exponential variates.
    """
    scores = np.empty((len(hashes), tables.shape[2]), np.float32)
    table_indices = [
        (hashes >> SLICE_BITS * i).astype(np.int64) % (1 << SLICE_BITS)
        for i in range(5)
    ]
    for start in range(0, len(hashes), TERMS_PER_STEP):
        term_slice = slice(start, start + TERMS_PER_STEP)
        draws = [
            table[indices[term_slice]] for table, indices in zip(tables, table_indices)
        ]
        spacing = draws[0] + draws[1]
        gamma = draws[2] + draws[3]
        shift = draws[4]
        level = np.floor(log_weights[term_slice, None] / spacing + shift)
        scores[term_slice] = np.log(gamma) - spacing * (level - shift + 1)
    return scores


def _compute_signatures(texts: pa.Array, tables: np.ndarray) -> np.ndarray:
    """Compute a signature matrix with one row of samples per text.

    Each sample is the term with the minimum score. That score depends only on the (term, level)
    pair that identifies the sample, so storing a hash of the score is sufficient.
    """
    words = Words.of(pc.utf8_lower(texts))
    text_indices, codes, counts = words.frequencies()
    weighted_terms, term_indices = np.unique(codes << 32 | counts, return_inverse=True)
    hashes = words.hashes()[weighted_terms >> 32]
    log_weights = np.log1p(np.log(weighted_terms & 0xFFFFFFFF)).astype(np.float32)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    min_scores = np.empty((len(texts), tables.shape[2]), np.float32)
    samples_per_pass = max(1, SCORE_CELLS // max(1, len(weighted_terms)))
    for first_sample in range(0, min_scores.shape[1], samples_per_pass):
        sample_slice = slice(first_sample, first_sample + samples_per_pass)
        scores = _compute_icws_scores(hashes, log_weights, tables[:, :, sample_slice])
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            min_scores[row, sample_slice] = scores.take(
                term_indices[start:end], axis=0
            ).min(axis=0, initial=np.inf)
    signatures = splitmix64(min_scores.view(np.uint32).astype(np.uint64)) % 0xFFFF + 1
    return (signatures * (np.diff(offsets) > 0)[:, None]).astype(np.uint16)
