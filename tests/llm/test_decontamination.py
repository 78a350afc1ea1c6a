import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    alignment_score,
    flag_contamination,
    score_upper_bound,
)
from forgepulse.operators.rows import create_literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose


def make_benchmark(spark, items):
    return create_literal_table(spark, items, "item_id bigint, text string")


def perturb_text(text):
    """Replace, drop or insert words around every fifth word so that no 6-gram is preserved."""
    edits = {
        4: lambda word: "other",
        9: lambda word: "",
        14: lambda word: f"very {word} indeed",
    }
    return " ".join(edits.get(i % 15, str)(word) for i, word in enumerate(text.split()))


def test_flags_only_exact_reformatted_reworded_and_partial_copies(spark):
    rng = random.Random(6)
    items = [generate_prose(rng, num_words) for num_words in (15, 40, 45, 120, 30)]
    copies = [
        items[0],
        items[1].upper().replace(" ", " ,\n"),
        perturb_text(items[2]),
        " ".join(items[3].split()[50:70]),
    ]
    contaminated = [
        f"{generate_prose(rng, 20_000 * (i == 0))} {text} {generate_prose(rng, 50)}"
        for i, text in enumerate(copies)
    ]
    halves = [" ".join(half) for half in (items[0].split()[:7], items[0].split()[7:14])]
    reordered = " ".join(sorted(items[4].split()))
    clean = [
        *halves,
        reordered,
        *(generate_prose(rng, 400) for _ in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    edge_case_items = [
        (9, items[0]),
        (10, None),
        (11, ""),
        (12, "two words"),
        (None, generate_prose(rng, 20)),
    ]
    texts = [*contaminated, f"{items[4]} {items[1]}", *clean]

    result = collect_by_id(
        flag_contamination(
            documents(spark, texts),
            make_benchmark(spark, [*enumerate(items), *edge_case_items]),
        )
    )
    assert [(row.n_items, row.item_id) for row in result[:5]] == [
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
    ]
    assert [row.similarity == 1 for row in result[:5]] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert [row.contaminated for row in result] == [True] * 5 + [False] * len(clean)


def test_flags_item_repeated_across_many_documents(spark, salted):
    rng = random.Random(7)
    boilerplate = "which of the following is true"
    items = [f"{boilerplate} {generate_prose(rng, 30)}" for _ in range(30)]
    contaminated = [
        f"{generate_prose(rng, 9)} {perturb_text(items[0])} {generate_prose(rng, 9)}"
        for _ in range(200)
    ]
    clean = [
        f"{generate_prose(rng, 30)} {boilerplate} {generate_prose(rng, 30, 'bb')}"
        for _ in range(200)
    ]
    result_df = flag_contamination(
        documents(spark, contaminated + clean), make_benchmark(spark, enumerate(items))
    )
    assert [row.item_id for row in collect_by_id(result_df)] == [0] * 200 + [None] * 200


def test_flags_many_distinct_edited_copies(spark):
    rng = random.Random(8)
    item = generate_prose(rng, 40)
    # Synthetic data: each copy replaces every fifth word with a unique token.
    contaminated = [
        " ".join(
            f"edit{copy_id}x{i}" if i % 5 == 4 else word
            for i, word in enumerate(item.split())
        )
        for copy_id in range(200)
    ]
    phrase = " ".join(item.split()[:4])
    clean = [
        f"{generate_prose(rng, 30)} {phrase} {generate_prose(rng, 30)}"
        for _ in range(50)
    ]
    result_df = flag_contamination(
        documents(spark, contaminated + clean), make_benchmark(spark, [(0, item)])
    )
    expected_similarity = (32 * MATCH + 7 * MISMATCH) / (40 * MATCH)
    assert [row.similarity for row in collect_by_id(result_df)] == [
        expected_similarity
    ] * 200 + [0] * 50


def test_flags_passage_shared_by_many_items(spark):
    rng = random.Random(9)
    passage = generate_prose(rng, 40)
    items = [f"{passage} {generate_prose(rng, 12, 'bb')}" for _ in range(40)]
    snippets = [
        passage,
        perturb_text(passage),
        items[23],
        " ".join(passage.split()[:7]),
    ]
    texts = [
        f"{generate_prose(rng, 300, 'cc')} {snippet} {generate_prose(rng, 300, 'cc')}"
        for snippet in snippets
    ]
    result_df = flag_contamination(
        documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    assert [(row.n_items, row.item_id) for row in collect_by_id(result_df)] == [
        (40, 0),
        (40, 0),
        (40, 23),
        (0, None),
    ]


def test_empty_tables(spark):
    assert flag_contamination(
        documents(spark, []), make_benchmark(spark, [(1, "a b c d")])
    ).isEmpty()
    (row,) = flag_contamination(
        documents(spark, ["a b c d"]), make_benchmark(spark, [])
    ).collect()
    assert not row.contaminated


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_score_matches_reference_smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    assert alignment_score(np.array(item), np.array(passage)) == scores.max()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=15), st.lists(st.integers(0, 9))
)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    item, passage = np.array(item), np.array(passage)
    assert alignment_score(item, passage) <= score_upper_bound(item, passage)
