import random
from collections import Counter

import pytest

from forgepulse.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    score_quality,
)
from forgepulse.operators.rows import create_literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose


def statistics(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    num_chars = len(b"".join(words).decode())
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(13)
    noise = [
        "".join(rng.choices(["a", "#", " ", " ", "\n", "\r", "😀"], k=length))
        for length in range(150)
    ]
    texts = [
        generate_prose(rng, 20_000),
        "a a a a",
        "a b c a b c",
        *noise,
        *EDGE_CASE_TEXTS,
    ]
    result = collect_by_id(score_quality(documents(spark, texts)))
    assert [row[1:6] for row in result] == list(map(statistics, texts))
    for row in result:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert 0 <= row.quality <= 1 and not (row.base_failed and row.kept)


def test_drops_corrupted_text_and_keeps_prose_failing_one_weak_rule(spark):
    rng = random.Random(14)
    clean = [generate_prose(rng, 200) for _ in range(200)]
    with_repeated_lines = [
        f"{generate_prose(rng, 200)}\nTa.\nTa.\nTa." for _ in range(4)
    ]
    corruptions = (
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
    )
    corrupted = [corrupt(generate_prose(rng, 200)) for corrupt in corruptions * 20]
    result = collect_by_id(
        score_quality(documents(spark, clean + with_repeated_lines + corrupted))
    )
    assert {row.votes.repeated_lines for row in result[200:204]} == {BAD}
    assert [row.kept for row in result] == [True] * 204 + [False] * 40


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = random.Random(15)
    accuracies = [0.95, 0.85, 0.7, 0.55]

    def sample_vote(label, accuracy):
        return (
            ABSTAIN
            if rng.random() < 0.2
            else label if rng.random() < accuracy else -label
        )

    true_labels = rng.choices([GOOD, BAD], [7, 3], k=20_000)
    votes = [
        [sample_vote(label, accuracy) for accuracy in accuracies]
        for label in true_labels
    ]
    model = fit_label_model(
        create_literal_table(spark, votes, "a int, b int, c int, count int")
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert list(map(model.accuracy, range(4))) == pytest.approx(accuracies, abs=0.03)


def test_empty_table(spark):
    assert score_quality(documents(spark, [])).isEmpty()
