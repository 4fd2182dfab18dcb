import random
import re
from itertools import combinations

import pytest
import xxhash

from snaplake.llm import queries, simhash
from snaplake.workspace import create_local_df
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    rank,
    read_rows,
    split_words,
)


def naive_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def naive_groups(fingerprints, max_distance=4):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def test_simhash_groups_match_brute_force(spark, any_dir):
    docs = [(doc_id, naive_fingerprint(text)) for doc_id, text in read_rows(any_dir)]
    groups = naive_groups({value for _, value in docs})

    def get_min_doc_id(value):
        return min(
            (doc_id for doc_id, other in docs if other in groups[value]), key=rank
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in docs
    ]
    assert_rows(queries.simhash_groups(spark, any_dir), expected)


@pytest.mark.parametrize("distance", [0, 4])
def test_clustering_handles_skewed_buckets_and_long_chains(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 500)
    rng = random.Random(1)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(63), num_bits))

    centre = rng.getrandbits(63)
    chain = [-rng.getrandbits(63)]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], rng.choice([4, 4, 4, 4, 5])))
    fingerprints = {
        *chain,
        *(flip_bits(centre, rng.randrange(7)) for _ in range(400)),
        1,
        1 - 2**63,
    }

    clusters_df = simhash.cluster_fingerprints(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), distance
    )

    groups = naive_groups(fingerprints, distance)
    assert_rows(
        clusters_df,
        [(value, min(group)) for value, group in groups.items() if len(group) > 1],
    )


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_similar_fingerprints_share_bucket_at_any_corpus_size(count):
    masks = simhash._build_bucket_masks(count, 4)
    rng = random.Random(count)

    assert (
        min((mask % 2**64).bit_count() for mask in masks)
        >= (count // 1024).bit_length()
    )
    for _ in range(3000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())

    deduplicated_df = simhash.drop_near_duplicates(docs_df)

    groups = naive_groups(
        {naive_fingerprint(text) for _, text in make_edge_case_rows()}
    )
    first_row_by_group = {}
    for doc_id, text in sorted(make_edge_case_rows(), key=lambda row: rank(row[0])):
        first_row_by_group.setdefault(
            min(groups[naive_fingerprint(text)]), (doc_id, text)
        )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), first_row_by_group.values())
