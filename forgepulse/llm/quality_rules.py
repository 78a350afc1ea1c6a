"""Quality filtering by weak supervision: rules vote, and their accuracy is learned without labels.

The label model follows Dawid and Skene, "Maximum likelihood estimation of observer error-rates
using the EM algorithm", 1979. All text processing uses built-in SQL functions.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import let
from forgepulse.llm.corpus import WHITESPACE, WORD_PATTERN, deduplicate_documents
from forgepulse.storage import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
VOTES = (GOOD, ABSTAIN, BAD)

# Prior vote probabilities for good and bad documents, shared by all rules. The prior has a
# pseudo-count of PRIOR_DOCUMENTS, which stabilises the estimates on a small corpus.
PRIOR_RATES = {
    GOOD: {GOOD: 0.90, ABSTAIN: 0.095, BAD: 0.005},
    BAD: {GOOD: 0.60, ABSTAIN: 0.10, BAD: 0.30},
}
PRIOR_DOCUMENTS = 10
# Caps the vote pattern table used to fit the model at 3 ** MAX_RULES rows.
MAX_RULES = 12

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
# Plain words are letters with optional common punctuation. Short words have up to three letters.
PLAIN_WORD_PATTERN = r"""["(“«¿¡]?\p{L}[\p{L}\p{M}'’-]*+[")”»]?[.,;:!?]?"?"""
SHORT_WORD_PATTERN = r"\p{L}{1,3}+[.,]?"


@dataclass(frozen=True)
class Rule:
    """A labelling function on the ratio of two SQL expressions over `text_statistics` columns.

    Votes GOOD inside the `good` range and BAD outside the wider `tolerated` range. Abstains in
    between, or if the denominator is below `evidence`.
    """

    name: str
    numerator: str
    denominator: str
    good: tuple[float, float]
    tolerated: tuple[float, float]
    evidence: int = 1

    def vote(self) -> Column:
        denominator = F.expr(self.denominator)
        ratio = F.try_divide(F.expr(self.numerator), denominator)
        return (
            F.when(denominator < self.evidence, ABSTAIN)
            .when(ratio.between(*self.good), GOOD)
            .when(~ratio.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


# The default rules assume prose in an alphabetic script.
RULES = (
    Rule("symbols", "n_symbols", "n_words", good=(0, 0.03), tolerated=(0, 0.1)),
    Rule("capitals", "n_capitals", "word_chars", good=(0, 0.1), tolerated=(0, 0.3)),
    Rule(
        "exclamations", "n_exclamations", "n_words", good=(0, 0.05), tolerated=(0, 0.2)
    ),
    Rule(
        "non_letters",
        "n_non_letters",
        "word_chars",
        good=(0, 0.08),
        tolerated=(0, 0.12),
    ),
    Rule("plain_words", "n_plain_words", "n_words", good=(0.85, 1), tolerated=(0.7, 1)),
    Rule("word_length", "word_chars", "n_words", good=(3.5, 8), tolerated=(3, 12)),
    Rule(
        "short_words",
        "n_short_words",
        "n_words",
        (0.1, 0.7),
        (0.05, 0.85),
        evidence=MIN_WORDS,
    ),
    Rule(
        "repeated_words", "n_repeat_words", "n_words", good=(0, 0.2), tolerated=(0, 0.4)
    ),
    Rule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3), evidence=4),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's class-conditional vote probabilities."""

    good_share: float
    rates: Sequence[Mapping[int, Mapping[int, float]]]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def weight(self, rule_idx: int, vote: int) -> float:
        """Return the vote's contribution to the log odds that a document is good."""
        return math.log(
            self.rates[rule_idx][GOOD][vote] / self.rates[rule_idx][BAD][vote]
        )

    def accuracy(self, rule_idx: int) -> float:
        """Return the probability that the rule is correct, given that it does not abstain."""
        rates = self.rates[rule_idx]
        priors = {GOOD: self.good_share, BAD: 1 - self.good_share}
        p_correct = sum(prior * rates[label][label] for label, prior in priors.items())
        return p_correct / sum(
            prior * (1 - rates[label][ABSTAIN]) for label, prior in priors.items()
        )

    def posterior(self, votes: Sequence[int]) -> float:
        log_odds = self.prior_log_odds + sum(map(self.weight, range(len(votes)), votes))
        return 1 / (1 + math.exp(-log_odds))

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        log_odds = F.lit(self.prior_log_odds)
        for rule_idx, vote in enumerate(votes):
            log_odds += F.coalesce(
                *(F.when(vote == v, self.weight(rule_idx, v)) for v in VOTES)
            )
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's statistics, rule `votes`, `quality` score and `kept` flag.

    `quality` is the posterior probability that the document is good, so a single failed rule does
    not necessarily reject it. `base_failed` flags documents that are too short or too repetitive
    to keep regardless of votes, including null and empty texts. See `deduplicate_documents` for
    how ids and other columns are handled.
    """
    word_count = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    with_votes = materialize(text_statistics(docs)).withColumns(
        {
            "base_failed": (word_count < MIN_WORDS) | is_repetitive,
            "votes": F.struct(*(rule.vote().alias(rule.name) for rule in rules)),
        }
    )
    model = fit_label_model(with_votes.select("votes.*"))
    quality = model.posterior_column([F.col("votes")[rule.name] for rule in rules])
    passes_filter = ~F.col("base_failed") & (F.col("quality") >= min_probability)
    return with_votes.withColumn("quality", quality).withColumn("kept", passes_filter)


def fit_label_model(votes: DataFrame, tolerance: float = 1e-7) -> LabelModel:
    """Run expectation-maximisation on a DataFrame with one vote column per rule.

    Documents with the same votes are interchangeable, so Spark counts the vote patterns once and
    EM needs no further passes over the data. It converges when every pattern's posterior changes
    by less than `tolerance`.
    """
    num_rules = len(votes.columns)
    if num_rules > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can be combined")
    count_rows = sorted(votes.groupBy(*votes.columns).agg(F.count("*")).collect())
    pattern_counts = {tuple(row[:num_rules]): row[num_rules] for row in count_rows}
    model = LabelModel(0.5, [PRIOR_RATES] * num_rules)
    posteriors = dict.fromkeys(pattern_counts, math.inf)
    while True:
        previous, posteriors = posteriors, {
            pattern: model.posterior(pattern) for pattern in pattern_counts
        }
        if all(
            abs(posteriors[pattern] - previous[pattern]) < tolerance
            for pattern in pattern_counts
        ):
            return model
        model = _maximisation_step(pattern_counts, posteriors, num_rules)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules over each full text. Counting needs no shuffle."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    text_or_empty = F.coalesce(text, F.lit(""))
    tokenized = F.struct(
        text_or_empty.alias("text"),
        F.regexp_extract_all(text_or_empty, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty, "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )

    def count_chars(characters: str) -> Column:
        escaped = "".join(rf"\x{ord(character):02x}" for character in characters)
        return F.length(F.regexp_replace(text, f"[^{escaped}]+", ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_non_letters": count_chars(string.punctuation + string.digits),
        "n_plain_words": _count_words(text, PLAIN_WORD_PATTERN),
        "n_short_words": _count_words(text, SHORT_WORD_PATTERN),
    }
    # Unlike a projection, a generator is never inlined into the lambdas that read its output.
    return (
        deduplicate_documents(docs)
        .select("doc_id", F.inline(F.array(tokenized)))
        .select(
            "doc_id",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def _count_words(text: Column, pattern: str) -> Column:
    return F.regexp_count(
        text, F.lit(f"(?<![^{WHITESPACE}]){pattern}(?![^{WHITESPACE}])")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams. Sorting makes the duplicates adjacent."""

    def make_trigram(start: Column) -> Column:
        text = F.concat_ws(" ", *(F.get(words, start + offset) for offset in range(3)))
        return F.struct(text.alias("text"), start.alias("first"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, idx: Column) -> Column:
            prev_text, next_text = (
                F.get(trigrams, idx + offset).text for offset in (-1, 1)
            )
            return (trigram.text == prev_text) | (trigram.text == next_text)

        spans = F.transform(
            F.filter(trigrams, is_duplicate), lambda t: F.sequence(t.first, t.first + 2)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), make_trigram)
    )
    return F.when(F.size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)


def _maximisation_step(
    pattern_counts: dict[tuple, int], posteriors: dict[tuple, float], num_rules: int
) -> LabelModel:
    """Return the MAP model estimate, given each pattern's posterior probability of being good."""
    class_totals = {}
    rates = [{} for _ in range(num_rules)]
    for label in (GOOD, BAD):
        expected_counts = {
            pattern: count
            * (posteriors[pattern] if label == GOOD else 1 - posteriors[pattern])
            for pattern, count in pattern_counts.items()
        }
        class_totals[label] = sum(expected_counts.values()) + PRIOR_DOCUMENTS
        for rule_idx in range(num_rules):
            vote_counts = {
                vote: PRIOR_DOCUMENTS * rate
                for vote, rate in PRIOR_RATES[label].items()
            }
            for pattern, count in expected_counts.items():
                vote_counts[pattern[rule_idx]] += count
            rates[rule_idx][label] = {
                vote: count / class_totals[label] for vote, count in vote_counts.items()
            }
    return LabelModel(
        class_totals[GOOD] / (class_totals[GOOD] + class_totals[BAD]), rates
    )
