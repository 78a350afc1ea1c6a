import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm import jaccard_join
from forgepulse.llm.arrays import Ragged
from forgepulse.llm.jaccard_join import near_duplicate_groups, similar_pairs
from forgepulse.llm.prefix_tree import similar_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    connected_component_labels,
    generate_prose,
)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    }


def find_similar_pairs(sets, threshold):
    pairs = itertools.combinations(enumerate(sets), 2)
    similarities = {
        (i, j): Fraction(len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a & b
    }
    return {
        pair: float(jaccard)
        for pair, jaccard in similarities.items()
        if jaccard >= Fraction(str(threshold))
    }


def corpus():
    rng = random.Random(3)
    texts = [generate_prose(rng, rng.randint(1, 300)) for _ in range(30)] + [
        generate_prose(rng, 20_000)
    ]
    texts += [
        apply_random_edits(rng, text, min(rng.randint(0, 3), text.count(" ")))
        for text in texts * 2
    ]
    variants = [generate_prose(rng, 200)]
    for _ in range(120):
        variants.append(
            apply_random_edits(rng, rng.choice(variants), rng.randint(0, 5))
        )
    unique_words = [f"w{i}" for i in range(12)]
    threshold_pair = [" ".join(unique_words), " ".join(unique_words[:-1])]
    texts += [
        *variants,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "É",
        "é",
        *threshold_pair,
    ]
    rng.shuffle(texts)
    return ["first", *texts]


@pytest.fixture
def small_tiles(monkeypatch, salted):
    monkeypatch.setattr(jaccard_join, "TILE_TOKENS", 10 * jaccard_join.MIN_SET_TOKENS)


def assert_expected_components(spark, shingle_size, threshold):
    texts = corpus()
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    result = collect_by_id(
        near_duplicate_groups(documents(spark, texts), shingle_size, threshold)
    )
    assert [row.n_shingles for row in result] == list(map(len, shingle_sets))
    expected = connected_component_labels(
        len(shingle_sets), find_similar_pairs(shingle_sets, threshold)
    )
    assert [row.component_id for row in result] == expected


def test_groups_match_brute_force(spark):
    assert_expected_components(spark, 3, 0.9)


def test_groups_split_across_tiles_match_brute_force(spark, small_tiles):
    assert_expected_components(spark, 5, 0.8)


def test_representative_pairs_match_brute_force(spark, small_tiles):
    texts = corpus()
    shingle_sets = [shingles(text, 3) for text in texts]
    pairs_df, membership_df = similar_pairs(documents(spark, texts), 3, 0.9)
    representatives = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    assert [
        row.representative for row in collect_by_id(membership_df)
    ] == representatives
    expected = find_similar_pairs(
        [
            shingle_set if representatives[i] == i else set()
            for i, shingle_set in enumerate(shingle_sets)
        ],
        0.9,
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.booleans(), st.booleans()),
        min_size=1,
    ),
    st.sampled_from([0.3, 0.5, 0.8, 1]),
)
def test_trie_search_matches_brute_force(members, threshold):
    sets, is_probe, is_target = zip(*members)
    ragged_sets = Ragged.of([np.array(sorted(tokens), np.uint64) for tokens in sets])
    matches = similar_sets(
        ragged_sets, np.array(is_probe), np.array(is_target), Fraction(str(threshold))
    )
    edges = [
        edge
        for pair in find_similar_pairs(sets, threshold)
        for edge in (pair, pair[::-1])
    ]
    expected = sorted(
        (probe, target)
        for probe, target in edges
        if is_probe[probe] and is_target[target]
    )
    assert (
        sorted((probe, target) for target, probes, _ in matches for probe in probes)
        == expected
    )
