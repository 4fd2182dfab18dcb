"""Frequent item pair mining for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from snaplake.operators.skew import get_shuffle_partitions, splittable_join
from snaplake.workspace import materialize

ITEMS_PER_BLOCK = 256

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Find the item pairs that co-occur in at least `min_support` baskets, with exact counts.

    `basket_items` has one row per `basket` and `item`. The result has `item_a` < `item_b`, their
    joint `support`, `support_a` and `support_b`.

    Items below `min_support` are pruned first. Baskets of up to `block_size` items are then grouped
    by identical contents and expanded into pairs within a task. Longer baskets are never collected
    into a single row; see `_count_long_basket_pairs`.
    """
    item_supports = basket_items.groupBy("item").agg(count("*").alias("support"))
    frequent_items = splittable_join(
        basket_items, item_supports.filter(col("support") >= min_support), ["item"]
    )
    # Store each item's support in a struct with the item to avoid joining it back to the pairs.
    frequent_items = frequent_items.select(
        "basket", struct("item", "support").alias("item")
    )
    basket_sizes = frequent_items.groupBy("basket").agg(count("*").alias("size"))
    sized_baskets = materialize(
        splittable_join(frequent_items, basket_sizes, ["basket"]), "baskets"
    )

    pair_counts = _count_short_basket_pairs(
        sized_baskets.filter(col("size") <= block_size)
    )
    long_baskets = sized_baskets.filter(col("size") > block_size).drop("size")
    if not long_baskets.isEmpty():
        pair_counts = materialize(pair_counts, "pairs")
        long_basket_counts = _count_long_basket_pairs(
            long_baskets, pair_counts, min_support, block_size
        )
        pair_counts = (
            pair_counts.union(long_basket_counts)
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("support").alias("support"))
        )
    return pair_counts.filter(col("support") >= min_support).select(
        col("item_a.item").alias("item_a"),
        col("item_b.item").alias("item_b"),
        "support",
        col("item_a.support").alias("support_a"),
        col("item_b.support").alias("support_b"),
    )


def _count_short_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    itemset_counts = baskets.groupBy("items").count()
    exploded_items = itemset_counts.select(
        "*", posexplode("items").alias("at", "item_a")
    )
    item_b = explode(F.slice("items", col("at") + 2, size("items")))
    pairs = exploded_items.select("item_a", item_b.alias("item_b"), "count")
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("count").alias("support"))


def _count_long_basket_pairs(
    long_baskets: DataFrame, known_pairs: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Count the long-basket occurrences of every pair that could reach `min_support`.

    Such a pair either occurs in a short basket (`known_pairs`) and is looked up by join, or each of
    its items occurs in at least `min_support` long baskets. A single huge basket therefore
    generates no new candidate pairs on its own.
    """
    item_a_matches = splittable_join(
        known_pairs.select(*_PAIR_COLUMNS),
        long_baskets.withColumnRenamed("item", "item_a"),
        ["item_a"],
    )
    matched_pairs = splittable_join(
        item_a_matches,
        long_baskets.withColumnRenamed("item", "item_b"),
        ["basket", "item_b"],
        "left_semi",
    )
    frequent_items = (
        long_baskets.groupBy("item").count().filter(col("count") >= min_support)
    )
    generated_pairs = _generate_pairs_by_block(
        splittable_join(long_baskets, frequent_items, ["item"], "left_semi"), block_size
    )
    grouped_pairs = matched_pairs.unionByName(generated_pairs).groupBy(*_PAIR_COLUMNS)
    return grouped_pairs.agg(count_distinct("basket").alias("support"))


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate each basket's item pairs with a blocked self-join that spreads work across tasks."""
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = (
        splittable_join(basket_items, block_counts, ["basket"])
        .groupBy("basket", "blocks", pmod(F.hash("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    other_block_id = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    block_pairs = splittable_join(
        blocks.select("basket", col("items").alias("firsts"), other_block_id),
        blocks,
        ["basket", "block"],
    ).repartition(get_shuffle_partitions(basket_items), "basket", "block", "firsts")
    return (
        block_pairs.select("basket", "items", explode("firsts").alias("item_a"))
        .select("basket", "item_a", explode("items").alias("item_b"))
        .filter(col("item_a") < col("item_b"))
    )
