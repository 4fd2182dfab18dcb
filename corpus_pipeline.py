"""Preprocessing pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Cheap filters run first to reduce the data shuffled by
later stages. See `snaplake.llm` for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from snaplake.llm.fm_index import remove_repeated_substrings
from snaplake.llm.frames import store
from snaplake.llm.quality import drop_low_quality
from snaplake.llm.queries import pack_with_checksums, read_documents, get_toxicity_model
from snaplake.llm.simhash import drop_near_duplicates
from snaplake.llm.toxicity import drop_toxic
from snaplake.workspace import scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Null texts are kept."""
    return drop_toxic(docs, get_toxicity_model(spark, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that fail the weighted quality rules."""
    return drop_low_quality(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that also occur in earlier documents and recompute `n_chars`.

    Rows whose text becomes empty are kept.
    """
    passthrough = struct("*").alias("rest")
    input_df = docs.select("doc_id", "text", passthrough).withColumn(
        "rest", col("rest").dropFields("text")
    )
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = [
        overrides.get(name, col("rest")[name]).alias(name) for name in docs.columns
    ]
    return remove_repeated_substrings(input_df).select(columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token IDs into sequences, returning one row per document segment.

    An empty text still contributes its end-of-document token.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_substrings),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), name, lasting=True)
    return docs
