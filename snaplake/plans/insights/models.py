"""Models trained on the roster, and their evaluation metrics."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    lit,
    lower,
    make_date,
    pmod,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from snaplake.functions.days import parse_iso_date
from snaplake.functions.skills import parse_skills
from snaplake.functions.text import blank_to_null
from snaplake.operators.bayes import classify
from snaplake.operators.skew import splittable_join
from snaplake.operators.snapshots import get_min_row_per_key
from snaplake.plans.members import ATTRIBUTES, get_members_on_day, get_distinct_skills
from snaplake.workspace import materialize

# Members whose ID is divisible by this value are held out of training to measure accuracy.
HOLDOUT_MODULUS = 5
# Inclusive upper bounds of the tenure buckets, in days.
TENURE_BANDS = (90, 365, 730, 1825)
NUM_FEATURES = 1 << 14
SEED = 7


def predict_domains(roster: DataFrame, day: date) -> DataFrame:
    """Predict the domain of unlabelled and holdout members from their skills alone."""
    members = get_min_row_per_key(
        get_members_on_day(roster, day), ["s_no"], ATTRIBUTES
    ).select(
        col("s_no").alias("id"),
        lower(blank_to_null("domain")).alias("label"),
        array_distinct(parse_skills(lower("skill_set"))).alias("tokens"),
    )
    members = materialize(members, "members")
    is_training = col("label").isNotNull() & (col("id") % HOLDOUT_MODULUS != 0)
    to_predict = members.filter(~is_training).withColumnRenamed("label", "known_domain")
    role = when(col("known_domain").isNull(), "unlabelled").otherwise("holdout")
    return to_predict.join(
        classify(members.filter(is_training), to_predict), "id"
    ).select(
        col("id").alias("s_no"),
        role.alias("role"),
        "known_domain",
        col("label").alias("predicted_domain"),
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout set's size and prediction accuracy."""
    is_correct = col("predicted_domain").eqNullSafe(col("known_domain")).cast("int")
    holdout = predictions.filter(col("role") == "holdout")
    return holdout.agg(count("*").alias("members"), avg(is_correct).alias("accuracy"))


def predict_offboarding_risk(
    roster: DataFrame, train_day: date, day: date, eval_day: date
) -> DataFrame:
    """Predict each member's offboarding `risk`, training on departures from `train_day` to `day`.

    The `left_later` label marks members who had left by `eval_day`. It is joined after scoring
    and is used only for evaluation.
    """
    feature_columns = ["domain", "tenure", "skills"]
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=NUM_FEATURES
    )
    labelled = _with_offboarding_label(
        _build_member_features(roster, train_day), roster, day
    )
    # Aggregate identical examples into weighted rows so that training does not rescan the roster.
    training = labelled.groupBy(
        *feature_columns, col("left_later").cast("double").alias("label")
    ).count()
    training = materialize(training, "training")

    current_features = _build_member_features(roster, day)
    if training.isEmpty():
        scored = current_features.withColumn("risk", lit(0.5))
    else:
        regression = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=0.002,
            standardization=False,
            maxIter=20,
        )
        scored = regression.fit(hasher.transform(training)).transform(
            hasher.transform(current_features)
        )
        scored = scored.withColumn(
            "risk", F.round(vector_to_array("probability")[1], 6)
        )
    return _with_offboarding_label(scored.select("s_no", "risk"), roster, eval_day)


def _build_member_features(roster: DataFrame, day: date) -> DataFrame:
    """Build categorical features per member: `domain`, bucketed `tenure` and `skills` count."""
    # Fall back to the year for non-ISO joining dates, which is precise enough for bucketing.
    year = regexp_extract("doj", r"\b((?:19|20)\d\d)\b", 1).try_cast("int")
    joining_date = coalesce(parse_iso_date("doj"), make_date(year, lit(7), lit(1)))
    members = get_members_on_day(roster, day).groupBy("s_no")
    return members.agg(
        F.min(lower(blank_to_null("domain"))).alias("domain"),
        _bucketize(datediff(lit(day), F.min(joining_date)), TENURE_BANDS).alias(
            "tenure"
        ),
        _bucketize(F.max(array_size(parse_skills("skill_set"))), (0, 1, 2, 3, 5)).alias(
            "skills"
        ),
    )


def _bucketize(value: Column, upper_bounds: tuple[int, ...]) -> Column:
    return sum((value > bound).cast("int") for bound in upper_bounds).cast("string")


def _with_offboarding_label(
    members: DataFrame, roster: DataFrame, day: date
) -> DataFrame:
    retained = (
        get_members_on_day(roster, day)
        .select("s_no", lit(False).alias("left_later"))
        .distinct()
    )
    return members.join(retained, "s_no", "left").fillna(True, "left_later")


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC of the risk scores, counting ties as half."""
    has_left = col("left_later")
    counts_by_risk = predictions.groupBy("risk").agg(
        count_if(has_left).alias("left"), count_if(~has_left).alias("stayed")
    )
    # Risks are rounded to six decimals, which bounds the size of this unpartitioned window.
    negatives_below = F.sum("stayed").over(Window.orderBy("risk")) - col("stayed") / 2
    total_pairs = F.sum("left").cast("double") * F.sum("stayed")
    return counts_by_risk.withColumn("outranked", negatives_below).agg(
        F.sum("left").alias("leavers"),
        F.sum("stayed").alias("stayers"),
        try_divide(F.sum(col("left") * col("outranked")), total_pairs).alias(
            "area_under_roc"
        ),
    )


def cluster_members(roster: DataFrame, day: date, num_clusters: int = 20) -> DataFrame:
    """Assign a `cluster` to each member with skills, using k-means on L2-normalized vectors."""
    # Hash skills before collecting them to bound the size of each member's set.
    skill_hashes = sort_array(
        collect_set(pmod(xxhash64("skill"), lit(64 * NUM_FEATURES)))
    )
    members = get_distinct_skills(get_members_on_day(roster, day), "s_no").groupBy(
        "s_no"
    )
    members = members.agg(
        count("*").cast("int").alias("skill_count"), skill_hashes.alias("slots")
    )
    members = materialize(members, "profiles")
    if members.isEmpty():
        return members.select("s_no", "skill_count", lit(0).alias("cluster"))

    hashing_tf = HashingTF(
        inputCol="slots", outputCol="held", numFeatures=NUM_FEATURES, binary=True
    )
    vectors = Normalizer(inputCol="held", outputCol="features").transform(
        hashing_tf.transform(members)
    )
    # The block solver fails when there are fewer distinct vectors than clusters.
    k_means = KMeans(
        k=num_clusters, seed=SEED, maxIter=15, solver="row", predictionCol="cluster"
    )
    return (
        k_means.fit(vectors).transform(vectors).select("s_no", "skill_count", "cluster")
    )


def describe_clusters(
    roster: DataFrame, day: date, assignments: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each cluster's size (`members`) and its `top_n` skills (`commonest_skills`)."""
    member_skills = splittable_join(
        get_distinct_skills(get_members_on_day(roster, day), "s_no"),
        assignments,
        ["s_no"],
    )
    rank = row_number().over(
        Window.partitionBy("cluster").orderBy(desc("count"), "skill")
    )
    ranked_skills = (
        member_skills.groupBy("cluster", "skill").count().withColumn("rank", rank)
    )
    skills = sort_array(collect_list(struct("rank", "skill")))["skill"]
    top_skills = ranked_skills.filter(col("rank") <= top_n).groupBy("cluster")
    sizes = assignments.groupBy("cluster").agg(count("*").alias("members"))
    return sizes.join(top_skills.agg(skills.alias("commonest_skills")), "cluster")
