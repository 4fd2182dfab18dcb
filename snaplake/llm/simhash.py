"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Each fingerprint is mapped to a vector of Hamming distances to fixed reference fingerprints, the
pivots. By the triangle inequality, the difference in any coordinate of two such vectors is a lower
bound on the distance between their fingerprints. Candidate pairs are pruned by their maximum
coordinate difference, and the exact Hamming distance is computed only for the remaining pairs.

Scanning a single table for the whole corpus would still take quadratic time, so it is partitioned:
fingerprints are bucketed into cells by bit segments, such that any two near duplicates share a
cell. Neither step produces false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from snaplake.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    offsets_to_segment_ids,
    positions_in_segments,
)
from snaplake.llm.frames import (
    Columns,
    doc_sort_key,
    map_batches,
    store,
    make_text_udf,
    text_hash_key,
)
from snaplake.llm.words import WordSpans, split_words
from snaplake.operators.components import connected_components
from snaplake.operators.skew import get_shuffle_partitions, splittable_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Must be a multiple of eight, since pivot distances are compared eight per 64-bit word.
PIVOTS = 32
# Larger cells are salted into splits of about this size, and each pair of splits forms a tile.
CELL_ROWS = 1024
LINKS_PER_TASK = 1_000_000
MAX_SEGMENTS = 12

_EDGE_SCHEMA = "a long, b long"


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. A text with fewer than `shingle_words` words is a single shingle, and
    a text with no words has fingerprint zero.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is
    the minimum `doc_id` in the connected component. Null and empty texts are matched like any
    others. Duplicate rows are preserved, and `component_id` is null only if every id in the
    component is null.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    min_ids_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    groups_df = splittable_join(members_df, min_ids_df, ["component"])
    return groups_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum `doc_id` per near-duplicate group, with all columns."""
    key_cols = ["doc_key", "text_key"]
    members_df = _assign_components(docs, shingle_words, max_distance).withColumn(
        "doc_key", doc_sort_key()
    )
    canonical_df = members_df.groupBy("component").agg(
        F.min(struct(*key_cols)).alias("winner")
    )
    keyed_df = docs.select(doc_sort_key(), text_hash_key(), struct("*")).toDF(
        *key_cols, "row"
    )
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols))
    deduped_df = keyed_df.withColumn("copy", row_number).filter(col("copy") == 1)
    return deduped_df.join(
        canonical_df.select("winner.*"), key_cols, "left_semi"
    ).select("row.*")


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each distinct `fingerprint` that has a near duplicate, with its `component`.

    A component is identified by its minimum fingerprint.
    """
    if not 0 <= max_distance < MAX_SEGMENTS:
        raise ValueError(f"The distance must be from 0 to {MAX_SEGMENTS - 1} bits")
    distinct_df = store(
        fingerprints_df.select("fingerprint").distinct(), "fingerprints"
    )
    tiles_df = _assign_tiles(
        distinct_df, _build_bucket_masks(distinct_df.count(), max_distance)
    )
    sorted_df = tiles_df.repartition(
        get_shuffle_partitions(tiles_df), "tile"
    ).sortWithinPartitions("tile")
    edges_df = store(
        map_batches(sorted_df, partial(_find_tile_edges, max_distance), _EDGE_SCHEMA),
        "near",
    )
    # Merge the spanning trees of many tiles within each task first, to save distributed iterations.
    coalesced_df = edges_df.coalesce(edges_df.count() // LINKS_PER_TASK + 1)
    star_edges_df = map_batches(coalesced_df, _contract_edges, _EDGE_SCHEMA)
    return connected_components(star_edges_df, "a", "b").toDF(
        "fingerprint", "component"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = docs.select(
        "doc_id", text_hash_key(), simhash("text", shingle_words)
    )
    fingerprints_df = store(
        fingerprints_df.toDF("doc_id", "text_key", "fingerprint"), "simhash"
    )
    components_df = cluster_fingerprints(fingerprints_df, max_distance)
    members_df = splittable_join(
        fingerprints_df, components_df, ["fingerprint"], "left"
    )
    return members_df.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = WordSpans.of(pc.binary_join(split_words(pc.ascii_lower(texts)), " "))
    n_words = np.diff(words.bounds)
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_sizes + 1, 0)
    offsets = lengths_to_offsets(n_shingles)
    doc_indices = offsets_to_segment_ids(offsets)
    first_words = words.bounds[doc_indices] + positions_in_segments(offsets)
    last_words = first_words + shingle_sizes[doc_indices] - 1
    spans = map(
        slice, words.starts[first_words].tolist(), words.ends[last_words].tolist()
    )
    shingles = map(bytes(words.data).__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_docs = np.flatnonzero(n_shingles)
    for byte_index, hash_bytes in enumerate(
        hashes.view(np.uint8).reshape(-1, 8).T.copy()
    ):
        for bit in range(8):
            bit_counts = np.add.reduceat(
                hash_bytes >> bit & 1, offsets[nonempty_docs], dtype=np.int64
            )
            fingerprints[nonempty_docs[2 * bit_counts > n_shingles[nonempty_docs]]] |= (
                1 << 8 * byte_index + bit
            )
    return pa.array(fingerprints.view(np.int64))


def _build_bucket_masks(count: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two near-duplicate fingerprints are equal under at least one.

    The differing bits fall in at most `max_distance` segments, and each mask excludes one such
    combination of segments. Larger inputs use more segments to keep the average cell small.
    """
    for n_segments in range(max_distance + 1, MAX_SEGMENTS + 1):
        if count >> 64 // n_segments * (n_segments - max_distance) <= CELL_ROWS // 2:
            break
    segment_masks = [
        sum(1 << bit for bit in range(start, 64, n_segments))
        for start in range(n_segments)
    ]
    masks = [
        sum(subset) for subset in combinations(segment_masks, n_segments - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(distinct_df: DataFrame, masks: list[int]) -> DataFrame:
    """Assign fingerprints to tiles of bounded size, so any two in the same cell share a tile."""
    fingerprint = col("fingerprint")
    cell_ids = [xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks]
    cells_df = distinct_df.withColumn("cell", explode(array(*cell_ids)))
    skewed_cells_df = cells_df.groupBy("cell").count().filter(col("count") > CELL_ROWS)
    n_splits = coalesce(ceil(col("count") / CELL_ROWS), lit(1))
    salt = pmod(xxhash64(fingerprint), n_splits)
    other_salt = col("other")
    with_counts_df = splittable_join(cells_df, skewed_cells_df, ["cell"], "left")
    replicated_df = with_counts_df.withColumn(
        "other", explode(sequence(lit(0), n_splits - 1))
    )
    tile_id = xxhash64("cell", least(salt, other_salt), greatest(salt, other_salt))
    return replicated_df.filter((salt != other_salt) | (n_splits == 1)).select(
        tile_id.alias("tile"), fingerprint
    )


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pending_rows = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_rows, [column.to_numpy() for column in batch.columns]]
        )
        complete_tiles, pending_rows = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield _find_spanning_edges(*complete_tiles, max_distance)
    yield _find_spanning_edges(*pending_rows, max_distance)


def _find_spanning_edges(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    """Return edges that connect the near duplicates in each tile, at most one per fingerprint.

    Rows are sorted by distance to the first pivot. Each row is compared with the following rows at
    increasing offsets, until that distance alone rules out all remaining rows.
    """
    pivots = splitmix64(np.arange(1, PIVOTS + 1, dtype=np.uint64))
    distances = np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).view(
        np.int8
    )
    order = np.lexsort((distances[:, 0], tile_ids))
    tile_ids = tile_ids[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    first_distances = distances[:, 0].copy()
    packed_distances = distances.view(np.uint64).T.copy()

    roots = np.arange(len(fingerprints))
    rows = np.arange(len(fingerprints))
    offset = 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(fingerprints)]
        in_range = (
            first_distances[rows + offset] - first_distances[rows] <= max_distance
        )
        rows = rows[in_range & (tile_ids[rows + offset] == tile_ids[rows])]
        candidates = rows[roots[rows] != roots[rows + offset]]
        for packed in packed_distances:
            lower_bounds = np.abs(
                packed[candidates].view(np.int8)
                - packed[candidates + offset].view(np.int8)
            )
            candidates = candidates[(lower_bounds > max_distance).view(np.uint64) == 0]
        differing_bits = (
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        ).view(np.uint64)
        candidates = candidates[np.bitwise_count(differing_bits) <= max_distance]
        roots = _union_find(roots, candidates, candidates + offset)
    return _to_star_edges(fingerprints, roots)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract edges into star graphs with the same connectivity, in chunks of bounded size."""
    for batch in batches:
        edges = pa.table(batch)
        while (
            len(edges) < LINKS_PER_TASK
            and (next_batch := next(batches, None)) is not None
        ):
            edges = pa.concat_tables([edges, pa.table(next_batch)])
        fingerprints, endpoints = np.unique(
            np.concatenate(edges.columns), return_inverse=True
        )
        yield _to_star_edges(
            fingerprints,
            _union_find(np.arange(len(fingerprints)), *np.split(endpoints, 2)),
        )


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs of nodes and return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _to_star_edges(fingerprints: np.ndarray, roots: np.ndarray) -> Columns:
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    return fingerprints[leaves], fingerprints[roots[leaves]]
