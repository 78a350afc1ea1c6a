import itertools
import math
import random
from collections import defaultdict

import pytest

from forgepulse.llm import line_dedup
from forgepulse.llm.corpus import WHITESPACE
from forgepulse.llm.line_dedup import dedup_lines
from forgepulse.llm.line_similarity import LineSimilarity
from forgepulse.operators.rows import create_literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    connected_component_labels,
    generate_prose,
)


def brute_force_line_dedup(texts, shingle_size=9):
    doc_lines = [[] if text is None else text.split("\n") for text in texts]
    positions = [
        (doc_id, line_no)
        for doc_id, lines in enumerate(doc_lines)
        for line_no, line in enumerate(lines)
        if line.strip(WHITESPACE)
    ]
    encoded_lines = [
        doc_lines[doc_id][line_no].strip(WHITESPACE).encode("utf-16-le")
        for doc_id, line_no in positions
    ]
    shingle_sets = [
        {
            line[i : i + 2 * shingle_size]
            for i in range(0, max(len(line) - 2 * shingle_size + 1, 1), 2)
        }
        for line in encoded_lines
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)]
    duplicates = {
        positions[i]
        for i, label in enumerate(connected_component_labels(len(shingle_sets), edges))
        if i != label
    }
    return [
        (
            None
            if text is None
            else "\n".join(
                line
                for line_no, line in enumerate(lines)
                if (doc_id, line_no) not in duplicates
            )
        )
        for doc_id, (text, lines) in enumerate(zip(texts, doc_lines))
    ]


def test_matches_brute_force_on_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    originals = [generate_prose(rng, rng.randint(2, 80)) for _ in range(40)] + [
        "😀漢" * 5 + generate_prose(rng, 60)
    ]
    lines = [
        apply_random_edits(rng, line, rng.choice((0, 0, 1, 2)))
        for line in originals * 4
    ]
    rng.shuffle(lines)
    long_line = generate_prose(rng, 20_000)
    texts = ["\n".join(batch) for batch in itertools.batched(lines, 5)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x\r\n\n  x\n\nab ab ab ab ab ab",
        long_line,
        apply_random_edits(rng, long_line, 50),
    ]

    result = collect_by_id(dedup_lines(documents(spark, texts)))
    assert [row.text for row in result] == brute_force_line_dedup(texts)
    assert [(row.n_lines, row.n_removed) for row in result[-3:]] == [
        (5, 3),
        (1, 0),
        (1, 1),
    ]


def test_large_sparse_cluster_split_across_tiles_matches_brute_force(
    spark, salted, monkeypatch
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 8)
    rng = random.Random(2)
    texts = [generate_prose(rng, 70)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 4)))
    rng.shuffle(texts)
    # Use enough single-hash LSH bands that every similar pair becomes a candidate.
    result = collect_by_id(
        dedup_lines(documents(spark, texts), LineSimilarity(bands=10, band_size=1))
    )
    assert [row.text for row in result] == brute_force_line_dedup(texts)
    assert 1 < sum(bool(row.text) for row in result) < 50


@pytest.mark.parametrize("chars, repeats", [(30, 1), (100, 1), (2000, 1), (200, 10)])
def test_lsh_recall_is_high_at_similarity_threshold(spark, chars, repeats):
    rng, rows = random.Random(chars), []
    for pair_id in range(1000):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=chars))
        num_shingles = chars - 8 if repeats == 1 else chars
        rows += [
            (2 * pair_id, line * repeats),
            (2 * pair_id + 1, line[: math.ceil(0.8 * num_shingles) + 8]),
        ]
    lines_df = create_literal_table(spark, rows, "id int, line string")
    band_keys = defaultdict(set)
    for row in LineSimilarity().band_keys(lines_df).collect():
        band_keys[row.id].update(row["keys"])
    assert sum(bool(band_keys[i] & band_keys[i + 1]) for i in range(0, 2000, 2)) >= 990


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("mistake", [{"threshold": 80}, {"bands": 3}])
def test_rejects_invalid_parameters(mistake):
    with pytest.raises(ValueError):
        LineSimilarity(**mistake)
