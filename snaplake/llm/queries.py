"""Queries that run the corpus operators on a data directory's `documents` and `labels` tables.

Each query reports on every document, with checksums in place of long texts and token id lists.
Vocabulary files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
variable.
"""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
)

from snaplake.llm.arrays import from_list_array
from snaplake.llm.byte_bpe import ByteBpeTokenizer
from snaplake.llm.cross_entropy import cross_entropy_difference
from snaplake.llm.fm_index import remove_repeated_substrings
from snaplake.llm.packing import pack_documents
from snaplake.llm.quality import score_quality
from snaplake.llm.simhash import find_near_duplicate_groups
from snaplake.llm.sparse_suffixes import remove_repeated_passages
from snaplake.llm.token_files import read_token_files, write_token_files
from snaplake.llm.tokenizing import DocumentTokenizer
from snaplake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from snaplake.operators.skew import fits_broadcast, splittable_join
from snaplake.workspace import new_scratch_folder

BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCAB_FILE = "word_bpe_49k.json"
PACKED_END_ID, STORED_END_ID = 2, 1
FOLDS, HELD_OUT_FOLD = 4, 2
LABEL_BYTES = 16 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text` and any metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id`, and `quality` and `toxic` as 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference: documents labelled good vs. the corpus."""
    labels_df = (
        read_labels(spark, data_dir)
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    good_labels_df = labels_df.filter(col("quality") == 1)
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    # Broadcast the labels when they are small enough, to avoid shuffling the texts.
    good_labels_df = (
        broadcast(good_labels_df)
        if fits_broadcast(good_labels_df, LABEL_BYTES)
        else good_labels_df
    )
    labelled_df = splittable_join(docs, good_labels_df, ["doc_id"], "left")
    return cross_entropy_difference(labelled_df, col("quality") == 1)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and checksum both results."""
    tokenizer = ByteBpeTokenizer(
        spark, _resolve_vocab_path(tokenizer_dir, BYTE_BPE_RANKS_FILE)
    )
    return tokenizer.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with labeling rules whose accuracies are estimated from the corpus."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = score_quality(read_documents(spark, data_dir))
    return scored_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "probability", "objections"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words that occur in earlier documents, using sparse suffix arrays."""
    return _build_removal_report(
        remove_repeated_passages(read_documents(spark, data_dir))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that occur in earlier documents, using FM-indexes."""
    return _build_removal_report(
        remove_repeated_substrings(read_documents(spark, data_dir))
    )


def get_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model for a data directory, excluding labels in the held-out fold."""
    train_labels_df = read_labels(spark, data_dir).filter(~_is_held_out())
    return train_toxicity_model(read_documents(spark, data_dir), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and extract its offending sentences."""
    scored_df = score_toxicity(
        read_documents(spark, data_dir), get_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their checksum."""
    vocab_path = _resolve_vocab_path(tokenizer_dir, WORD_VOCAB_FILE)
    tokenizer = DocumentTokenizer.load(docs.sparkSession, vocab_path, PACKED_END_ID)
    return pack_documents(docs, tokenizer).select(
        "doc_id",
        "start",
        "length",
        _ids_crc32(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each piece."""
    return pack_with_checksums(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents to `output` as Simple-8b token files, then read back a summary."""
    output_dir = output or new_scratch_folder(spark, "tokens")
    vocab_path = _resolve_vocab_path(tokenizer_dir, WORD_VOCAB_FILE)
    tokenizer = DocumentTokenizer.load(spark, vocab_path, STORED_END_ID)
    write_token_files(read_documents(spark, data_dir), tokenizer, output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def _resolve_vocab_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def _build_removal_report(deduped_df: DataFrame) -> DataFrame:
    # In Java regexes, \s matches exactly the whitespace characters used as word delimiters.
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest, "spans")


def _ids_crc32() -> Column:
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_list_array(id_lists)
        ids = ids.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "long")("ids").alias("ids_crc32")
