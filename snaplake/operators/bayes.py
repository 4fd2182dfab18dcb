"""Multinomial naive Bayes with the model stored as a DataFrame, so it scales to any vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    log,
    size,
    struct,
    when,
)

from snaplake.operators.skew import replicated_join, splittable_join
from snaplake.workspace import materialize

SMOOTHING = 0.1


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm as a fixed-point integer, so sums and ties do not depend on row order."""
    return F.round(log(value) * 1_000_000).cast("long")


def classify(
    train_df: DataFrame, input_df: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Train on `train_df` and predict the most likely `label` for each `id` in `input_df`.

    `train_df` has a `label` and an array of `tokens`; `input_df` has an `id` and `tokens`. Only
    labels that share a token with the input row are considered. If there are none, the row gets
    the most frequent label.
    """
    # Append a null token to every training example, so the same aggregation counts label frequencies.
    token = explode(array_append(coalesce("tokens", array()), lit(None))).alias("token")
    counts = materialize(
        train_df.select("label", token).groupBy("label", "token").count(), "model"
    )
    is_token = col("token").isNotNull()
    count = col("count")

    vocabulary_size = counts.agg(count_distinct("token")).scalar()
    label_stats = counts.groupBy("label").agg(
        F.sum(when(~is_token, count)).alias("examples"),
        F.sum(when(is_token, count)).alias("mentions"),
    )
    unseen_probability = smoothing / (col("mentions") + smoothing * vocabulary_size)
    weights = splittable_join(counts.filter(is_token), label_stats, ["label"]).select(
        "token",
        "label",
        _fixed_point_log(col("examples")).alias("prior"),
        _fixed_point_log(unseen_probability).alias("unseen"),
        _fixed_point_log(1 + count / smoothing).alias("bonus"),
    )

    input_tokens = input_df.select(
        "id", size("tokens").alias("size"), explode("tokens").alias("token")
    )
    score = F.max(col("prior") + col("size") * col("unseen")) + F.sum("bonus")
    matched_tokens = replicated_join(
        input_tokens, materialize(weights, "weights"), ["token"]
    )
    scores = matched_tokens.groupBy("id", "label").agg(score.alias("score"))
    best_labels = scores.groupBy("id").agg(
        F.max(struct("score", "label"))["label"].alias("label")
    )
    most_frequent_label = label_stats.agg(
        F.max(struct("examples", "label"))["label"]
    ).scalar()
    predictions = input_df.select("id").join(best_labels, "id", "left")
    return predictions.withColumn("label", coalesce("label", most_frequent_label))
