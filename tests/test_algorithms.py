"""Test the operators that avoid all-pairs comparison against brute-force implementations."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise
from unittest import mock

import pytest

from snaplake.operators import similarity
from snaplake.operators.bayes import classify
from snaplake.operators.components import connected_components
from snaplake.operators.cover import greedy_set_cover
from snaplake.operators.itemsets import find_frequent_pairs
from snaplake.operators.matching import containment_join, keyword_join, match_keywords
from snaplake.operators.similarity import find_most_similar
from snaplake.operators.typos import find_typos
from tests import naive
from tests.builders import make_df
from tests.compare import assert_rows


def generate_sets(seed, count, largest, items=25):
    """Generate random sets keyed by ID, with a skewed (Zipf) item distribution."""
    rng = random.Random(seed)
    pool = [f"item{n}" for n in range(items)]
    weights = [1 / (n + 1) for n in range(items)]
    return {
        set_id: set(rng.choices(pool, weights, k=rng.randint(1, largest)))
        for set_id in range(count)
    }


def members(sets):
    return [(set_id, item) for set_id, items in sets.items() for item in items]


@pytest.mark.parametrize("max_bytes", [10**6, 0], ids=["broadcast", "salted"])
@pytest.mark.parametrize("wildcards", [False, True])
def test_containment_join(wildcards, max_bytes):
    rng = random.Random(3)

    def generate_strings(count, length_limit):
        sizes = (rng.randrange(length_limit) for _ in range(count))
        return {"".join(rng.choices("aaab\\%_é😀\n", k=size)) for size in sizes}

    def contains(text, needle):
        wildcard_to_regex = {"%": ".*", "_": "."} if wildcards else {}
        return re.search(
            "(?s)" + "".join(wildcard_to_regex.get(c, re.escape(c)) for c in needle),
            text,
        )

    texts = generate_strings(80, 14) | {"x" * 50_000 + "the end"}
    needles = generate_strings(90, 6) | {"the end"}
    joined_df = containment_join(
        make_df("text string", zip([*texts, None])),
        "text",
        make_df("needle string", zip([*needles, None])),
        "needle",
        wildcards,
        max_bytes,
    )

    short_text_pairs = [
        (text, needle) for text in texts for needle in needles if len(text) < 99
    ]
    expected = [pair for pair in short_text_pairs if contains(*pair)]
    assert_rows(joined_df.filter("length(text) < 99"), expected)
    assert joined_df.filter("length(text) > 99 AND needle = 'the end'").count() == 1


def test_keyword_join_deduplicates_pairs_with_multiple_shared_keywords():
    def make_keywords_df(column_name, texts):
        keywords = match_keywords(column_name, ["AWS", "docker"])
        return make_df(f"{column_name} string", zip(texts)).select(
            column_name, keywords
        )

    joined_df = keyword_join(
        make_keywords_df("skills", ["docker, aws", "Laws", "Go", None]),
        make_keywords_df("service", ["AWS Docker", "Docker", None]),
        max_bytes=0,
    )

    assert_rows(
        joined_df,
        [
            ("docker, aws", "AWS Docker"),
            ("docker, aws", "Docker"),
            ("Laws", "AWS Docker"),
        ],
    )


def test_connected_components_handles_long_chains_hubs_and_cycles():
    chain = random.Random(5).sample(range(100, 160), 60)
    hub, cycle = range(1000, 1300), [7, 9, 8, 7]
    edges = [
        *pairwise(chain),
        *((1299, node) for node in hub),
        *pairwise(cycle),
        (3, 3),
        (9, 7),
    ]

    components_df = connected_components(make_df("a bigint, b bigint", edges), "a", "b")

    assert_rows(
        components_df,
        [(node, min(nodes)) for nodes in (chain, hub, cycle) for node in set(nodes)],
    )


@pytest.mark.parametrize(("min_support", "block_items"), [(2, 256), (1, 4), (3, 6)])
def test_frequent_pairs(min_support, block_items):
    baskets = generate_sets(7, count=50, largest=12) | {
        99: {f"item{n}" for n in range(40)}
    }
    item_counts = Counter(item for _, item in members(baskets))
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )

    baskets_df = make_df("basket int, item string", members(baskets))

    assert_rows(
        find_frequent_pairs(baskets_df, min_support, block_items),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_support
        ],
    )


@pytest.mark.parametrize("limits", [(8, 0), (3, 0), (2, 5)])
def test_most_similar(limits):
    probes = generate_sets(11, count=40, largest=9, items=40) | {99: {"unheard of"}}
    candidates = generate_sets(13, count=90, largest=9)

    def iter_expected_rows():
        for probe_id, items in probes.items():
            matches = [
                (
                    -len(items & other) / len(items | other),
                    candidate_id,
                    len(items & other),
                )
                for candidate_id, other in candidates.items()
                if candidate_id % 2 == probe_id % 2 and items & other
            ]
            if matches:
                neg_jaccard, candidate_id, overlap = min(matches)
                yield probe_id % 2, probe_id, candidate_id, overlap, -neg_jaccard

    def make_scoped_df(sets):
        rows = [(set_id % 2, set_id, item) for set_id, item in members(sets)]
        return make_df("scope int, id bigint, item string", rows)

    assert_rows(
        find_most_similar(make_scoped_df(probes), make_scoped_df(candidates), *limits),
        iter_expected_rows(),
    )


def test_item_shared_by_all_large_sets_does_not_cause_quadratic_comparisons():
    def count_compared_pairs(count):
        rng = random.Random(count)
        sets = {
            set_id: {"common", *map(str, rng.sample(range(count), 10))}
            for set_id in range(count)
        }
        sets_df = make_df(
            "scope int, id bigint, item string", ((0, *pair) for pair in members(sets))
        )
        with mock.patch.object(
            similarity, "_compare", wraps=similarity._compare
        ) as compare_spy:
            find_most_similar(
                sets_df.filter("id % 10 = 0"), sets_df.filter("id % 10 > 0")
            )
        return compare_spy.call_args.args[0].count()

    assert count_compared_pairs(4000) < 2.2 * count_compared_pairs(2000)


@pytest.mark.parametrize("shortlist", [256, 4])
def test_greedy_set_cover_is_independent_of_shortlist_size(shortlist):
    candidate_sets = generate_sets(17, count=60, largest=6)

    picks = greedy_set_cover(
        make_df("id bigint, item string", members(candidate_sets)), shortlist
    )

    assert_rows(picks, naive.greedy_picks(candidate_sets))


def test_classify_falls_back_to_most_frequent_label():
    train_rows = [("data", tokens) for tokens in (["sql", "spark"], ["sql"], None)]
    train_rows.append(("web", ["css", "sql"]))
    test_df = make_df(
        "id int, tokens array<string>", enumerate([["css"], ["spark"], ["?"], [], None])
    )
    schema = "label string, tokens array<string>"

    assert_rows(
        classify(make_df(schema, train_rows), test_df),
        enumerate(["web", *["data"] * 4]),
    )
    assert_rows(classify(make_df(schema, []), test_df), enumerate([None] * 5))


def test_find_typos_flags_only_rare_single_letter_edits():
    misspellings = {"pyton": 2, "pythoon": 1, "pithon": 1, "pyhton": 3}
    non_typos = {
        "python": 200,
        "cython": 40,
        "python2": 1,
        "aks": 90,
        "eks": 1,
        "pythn3": 1,
    }
    rows = [
        (word, count, False) for word, count in (misspellings | non_typos).items()
    ] + [("jython", 1, True)]

    typos_df = find_typos(make_df("word string, uses bigint, trusted boolean", rows))

    assert_rows(
        typos_df.select("word", "meant"), [(typo, "python") for typo in misspellings]
    )


def test_find_typos_handles_very_long_words():
    word = "".join(random.Random(1).choices("abcdefgh", k=3000))
    typo = word[:2500] + word[2501:]
    words_df = make_df(
        "word string, uses bigint, trusted boolean",
        [(word, 9, False), (typo, 1, False)],
    )

    assert_rows(find_typos(words_df), [(typo, word)])
