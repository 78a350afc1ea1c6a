import math
import random
from collections import Counter, defaultdict

import pytest

from forgepulse.llm import kneser_ney
from forgepulse.llm.perplexity_filter import filter_by_perplexity
from forgepulse.operators.rows import create_literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose


def extract_ngrams(text, order):
    words = (text or "").encode().split()
    padded = ["<s>"] * (order - 1) + words + ["</s>"]
    return (
        [tuple(padded[i : i + order]) for i in range(len(words) + 1)] if words else []
    )


class ReferenceKneserNeyModel:
    def __init__(self, texts, order, min_count):
        raw_counts = counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        self.shares = defaultdict(dict)
        for n in range(order, 0, -1):
            counts_of_counts, context_totals, lower_order_raw_counts = (
                Counter(counts.values()),
                Counter(),
                Counter(),
            )
            discounts = kneser_ney.estimate_discounts(
                *(counts_of_counts[k] for k in (1, 2, 3, 4))
            )
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count
                lower_order_raw_counts[ngram[1:]] += raw_counts[ngram]
            for ngram, count in counts.items():
                if n == 1 or raw_counts[ngram] >= min_count:
                    discounted_prob = (
                        count - discounts[min(count, 3) - 1]
                    ) / context_totals[ngram[:-1]]
                    self.shares[ngram[:-1]][ngram[-1]] = discounted_prob
            raw_counts, counts = lower_order_raw_counts, Counter(
                ngram[1:] for ngram in counts
            )
        self.backoffs = {
            context: 1 - sum(probs.values()) for context, probs in self.shares.items()
        }

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.shares[()]) + 1)
        discounted_prob = self.shares[ngram[:-1]].get(ngram[-1], 0)
        return discounted_prob + self.backoffs.get(ngram[:-1], 1) * self.probability(
            ngram[1:]
        )


@pytest.mark.parametrize(
    "order, min_count, hot_slots", [(3, 2, 2**22), (3, 1, 4), (1, 1, 64), (4, 2, 64)]
)
def test_perplexities_match_reference_model(spark, order, min_count, hot_slots):
    rng = random.Random(8)
    train_texts = [
        *(generate_prose(rng, rng.randint(1, 400)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *train_texts[:5],
        generate_prose(rng, 20_000),
        generate_prose(rng, 50, "bb"),
        *EDGE_CASE_TEXTS,
    ]
    reference = ReferenceKneserNeyModel(train_texts, order, min_count)
    context = extract_ngrams(train_texts[0], order)[0][:-1]
    vocabulary = [*reference.shares[()], "unknown"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = kneser_ney.train(documents(spark, train_texts), order, min_count)
    result = collect_by_id(
        kneser_ney.perplexities(documents(spark, texts), model, hot_slots)
    )
    for row, text in zip(result, texts, strict=True):
        log_probs = [
            math.log(reference.probability(ngram))
            for ngram in extract_ngrams(text, order)
        ]
        expected = (
            pytest.approx(math.exp(-sum(log_probs) / len(log_probs)), 1e-4)
            if log_probs
            else None
        )
        assert (row.n_words, row.perplexity) == (max(len(log_probs) - 1, 0), expected)


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(100, 50, 30, 20) == pytest.approx(
        (0.5, 1.1, 5 / 3)
    )
    assert kneser_ney.estimate_discounts(100, 0, 3, 1) == kneser_ney.FALLBACK_DISCOUNTS


def test_keeps_held_out_text_and_drops_corrupted_text_per_language(spark):
    rng = random.Random(9)
    langs = ["aa", "bb", None] * 120
    texts = [generate_prose(rng, 200, lang or "cc") for lang in langs]
    texts[300:] = [text.upper().replace(" ", "!! ") for text in texts[300:]]
    docs_df = documents(
        spark,
        [*texts, None, "", generate_prose(rng, 50)],
        [*langs, "aa", "aa", "unlabelled"],
    )
    trusted_ids_df = create_literal_table(
        spark, [(doc_id,) for doc_id in [*range(240), 0, None, 10**6]], "doc_id bigint"
    )

    result = collect_by_id(filter_by_perplexity(docs_df, trusted_ids_df))
    assert sum(row.kept for row in result[240:300]) >= 54
    assert not any(row.kept for row in result[300:362])
    assert {row.tier for row in result[300:360]} == {"tail"}
    assert (
        len({(row.lang, row.threshold) for row in result})
        == len({row.threshold for row in result})
        == 4
    )
    assert result[-1].kept


def test_empty_tables(spark):
    empty_ids_df = create_literal_table(spark, [], "doc_id bigint")
    assert filter_by_perplexity(documents(spark, []), empty_ids_df).isEmpty()
    (row,) = filter_by_perplexity(
        documents(spark, ["some text"]), empty_ids_df
    ).collect()
    assert (row.perplexity, row.kept) == (1, True)
