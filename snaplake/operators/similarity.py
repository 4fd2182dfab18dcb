"""Exact nearest-neighbor search over sets by Jaccard similarity, without comparing all pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    getbit,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from snaplake.operators.skew import salted_join, get_shuffle_partitions, splittable_join
from snaplake.workspace import materialize

# A set of this size has 1,023 non-empty subsets.
MAX_SUBSET_ITEMS = 10
# An item is popular if it appears in more than this many candidates in its scope.
MAX_RARE_ITEM_FREQUENCY = 64

_SET_KEYS = ["is_probe", "scope", "id"]
_MATCH_COLUMNS = ["scope", "id", "size", "match_id", "match_size", "shared"]


def find_most_similar(
    probes: DataFrame,
    candidates: DataFrame,
    max_subset_items: int = MAX_SUBSET_ITEMS,
    max_rare_frequency: int = MAX_RARE_ITEM_FREQUENCY,
) -> DataFrame:
    """For each probe set, find the candidate in its scope with the highest Jaccard similarity.

    Both inputs have one row per `scope`, set `id` and `item`. The result has `scope`, `id`,
    `match_id`, `shared` and `similarity`, with ties broken by the lowest `match_id`. Probes that
    share no item with any candidate are omitted.

    Identical sets are deduplicated first. A rare item pairs a probe with a bounded number of
    candidates, which are compared directly. A popular item would pair all sets that contain it, so
    sets are instead joined on subsets of their `max_subset_items` most popular items, with one best
    candidate per subset. Only popular items beyond that limit fall back to generating all pairs.
    """
    scoped_candidates = splittable_join(
        candidates, probes.select("scope").distinct(), ["scope"], "left_semi"
    )
    set_items = probes.withColumn("is_probe", lit(True))
    set_items = set_items.unionByName(
        scoped_candidates.withColumn("is_probe", lit(False))
    )
    sorted_items = sort_array(collect_list("item")).alias("items")
    all_sets = materialize(set_items.groupBy(*_SET_KEYS).agg(sorted_items), "sets")
    deduplicated = all_sets.groupBy("is_probe", "scope", "items").agg(
        F.min("id").alias("id")
    )
    sets = materialize(deduplicated.withColumn("size", size("items")), "distinct-sets")

    items = materialize(
        _find_shared_items(sets, max_subset_items, max_rare_frequency), "matchable"
    )
    matches = _match_on_subsets(items.filter("in_subsets")).union(
        _compare(_find_candidate_pairs(items), sets)
    )
    similarity = col("shared") / (col("size") + col("match_size") - col("shared"))
    sort_key = struct((-similarity).alias("negated"), "match_id", "shared")
    best_matches = matches.groupBy("scope", "id").agg(F.min(sort_key).alias("best"))
    best_by_items = (
        sets.filter("is_probe")
        .join(best_matches, ["scope", "id"])
        .select("scope", "items", "best")
    )
    return splittable_join(
        all_sets.filter("is_probe"), best_by_items, ["scope", "items"]
    ).select(
        "scope",
        "id",
        "best.match_id",
        "best.shared",
        (-col("best.negated")).alias("similarity"),
    )


def _find_shared_items(
    sets: DataFrame, max_subset_items: int, max_rare_frequency: int
) -> DataFrame:
    """Return items in both probes and candidates of a scope, flagged `popular` and `in_subsets`."""
    set_items = sets.select(*_SET_KEYS, "size", explode("items").alias("item"))
    item_stats = set_items.groupBy("scope", "item").agg(
        count_if(~col("is_probe")).alias("holders"), bool_or("is_probe").alias("sought")
    )
    shared_items = splittable_join(
        set_items, item_stats.filter("sought AND holders > 0"), ["scope", "item"]
    )
    rank = row_number().over(
        Window.partitionBy(*_SET_KEYS).orderBy(desc("holders"), "item")
    )
    is_popular = col("holders") > max_rare_frequency
    flags = {
        "popular": is_popular,
        "in_subsets": is_popular & (rank <= max_subset_items),
    }
    return shared_items.withColumns(flags).drop("holders", "sought")


def _match_on_subsets(items: DataFrame) -> DataFrame:
    """Match each subset of a probe with the smallest candidate that contains it.

    Each match is scored as if the subset were the full intersection, so scores are lower bounds.
    The best candidate is found with its exact score whenever the intersection is such a subset.
    """
    sets = items.groupBy(*_SET_KEYS, "size").agg(
        sort_array(collect_list("item")).alias("items")
    )
    bitmasks = sequence(lit(1), F.pow(2, size("items")).cast("int") - 1)
    subsets = (
        sets.repartition(get_shuffle_partitions(items), *_SET_KEYS)
        .withColumn("selector", explode(bitmasks))
        .withColumn(
            "subset", F.filter("items", lambda _, idx: getbit("selector", idx) == 1)
        )
    )
    candidates_by_subset = subsets.filter(~col("is_probe")).groupBy("scope", "subset")
    smallest_candidates = candidates_by_subset.agg(
        F.min(struct("size", "id")).alias("match")
    )
    probe_subsets = subsets.filter("is_probe").select("scope", "subset", "id", "size")
    # Force a sort-merge join: Spark's size estimates miss the subset explosion and could broadcast.
    joined = splittable_join(
        probe_subsets, smallest_candidates.hint("merge"), ["scope", "subset"]
    )
    matches = joined.select(
        "scope", "id", "size", "match.id", "match.size", size("subset")
    )
    return matches.toDF(*_MATCH_COLUMNS)


def _find_candidate_pairs(items: DataFrame) -> DataFrame:
    """Return probe-candidate pairs sharing an item that is not `in_subsets` for at least one."""

    def select_side(is_probe: bool, condition: str) -> DataFrame:
        filtered = items.filter(col("is_probe") == is_probe).filter(condition)
        return filtered.select(
            "scope", "item", col("id").alias("id" if is_probe else "match_id")
        )

    keys = ["scope", "item"]
    overflow_filter = "popular AND NOT in_subsets"
    pairs = splittable_join(
        select_side(True, "NOT popular"), select_side(False, "NOT popular"), keys
    )
    if not items.filter(overflow_filter).isEmpty():
        for is_probe in (True, False):
            joined = salted_join(
                select_side(not is_probe, "popular"),
                select_side(is_probe, overflow_filter),
                keys,
            )
            pairs = pairs.unionByName(joined)
    return pairs.drop("item").distinct()


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    columns = ["scope", "id", "size", "items"]
    probes = sets.filter("is_probe").select(columns)
    candidates = sets.filter("NOT is_probe").select(columns)
    candidates = candidates.toDF("scope", "match_id", "match_size", "match_items")
    joined = splittable_join(pairs, probes, ["scope", "id"])
    joined = splittable_join(joined, candidates, ["scope", "match_id"])
    intersection_size = size(array_intersect("items", "match_items"))
    return joined.withColumn("shared", intersection_size).select(_MATCH_COLUMNS)
