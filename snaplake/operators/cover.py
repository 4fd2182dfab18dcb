"""Greedy set cover that scales to any number of candidates."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, collect_set, lit, size, sort_array

from snaplake.workspace import create_local_df, materialize

SHORTLIST_SIZE = 256


def greedy_set_cover(
    coverage_df: DataFrame, shortlist_size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Repeatedly pick the candidate that covers the most uncovered items, until all are covered.

    `coverage_df` pairs a candidate's integer `id` with each string `item` it covers. The result has
    a 1-based `pick`, `id`, the sorted `new_items` and `covered_total`. Ties go to the smallest id.

    Picks are sequential, but one pass over the data can yield several. Each pass ranks all
    candidates and collects the top `shortlist_size` to the driver. Marginal gains never increase,
    so picks from the shortlist are exact as long as they rank no lower than its last entry did.
    """
    candidates = coverage_df.groupBy("id").agg(
        sort_array(collect_set("item")).alias("items")
    )
    candidates = materialize(_deduplicate_candidates(candidates), "candidates")
    picks, covered_items = [], []
    while True:
        uncovered_items = array_except(
            "items", lit(covered_items).cast("array<string>")
        )
        remaining_df = _deduplicate_candidates(
            candidates.withColumn("items", uncovered_items)
        )
        ranked_df = remaining_df.filter(size("items") > 0).orderBy(
            size("items").desc(), "id"
        )
        shortlist = ranked_df.limit(shortlist_size).collect()
        is_exhaustive = len(shortlist) < shortlist_size
        for candidate_id, new_items in _iter_guaranteed_picks(shortlist, is_exhaustive):
            covered_items.extend(new_items)
            picks.append((len(picks) + 1, candidate_id, new_items, len(covered_items)))
        if is_exhaustive:
            schema = (
                "pick int, id bigint, new_items array<string>, covered_total bigint"
            )
            return create_local_df(coverage_df.sparkSession, picks, schema)


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the smallest id for each distinct item set, since the others can never be picked."""
    return candidates.groupBy("items").agg(F.min("id").alias("id"))


def _iter_guaranteed_picks(
    shortlist: list[Row], is_exhaustive: bool
) -> Iterator[tuple[int, list[str]]]:
    """Yield greedy picks from the ranked `shortlist` while no outside candidate could outrank them."""
    cutoff_rank = (
        None if is_exhaustive else (-len(shortlist[-1]["items"]), shortlist[-1]["id"])
    )
    uncovered_by_id = {row["id"]: set(row["items"]) for row in shortlist}
    while uncovered_by_id:
        best_rank = min(
            (-len(items), candidate_id)
            for candidate_id, items in uncovered_by_id.items()
        )
        if cutoff_rank is not None and best_rank > cutoff_rank:
            return
        new_items = uncovered_by_id[best_rank[1]]
        yield best_rank[1], sorted(new_items)
        uncovered_by_id = {
            candidate_id: remaining
            for candidate_id, items in uncovered_by_id.items()
            if (remaining := items - new_items)
        }
