"""Detect exact or edited benchmark items in training text using n-gram seeds and local alignment.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.arrays import (
    Ragged,
    merge_intervals,
    ngrams,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
)
from forgepulse.llm.corpus import checkpoint_to_storage, deduplicate_documents
from forgepulse.llm.key_filter import build_bloom_filter, may_contain
from forgepulse.llm.tasks import map_each_slice
from forgepulse.llm.words import split_lowercase_words, to_word_hashes
from forgepulse.operators.skew import get_shuffle_partitions
from forgepulse.storage import materialize

# Smith-Waterman scores for a word match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

PASSAGE_SCHEMA = """
    doc_id bigint, start bigint, words array<bigint>, grams array<bigint>, places array<int>
"""


@dataclass(frozen=True)
class MatchCriteria:
    """Seed length and alignment score thresholds for a match.

    Every `short_gram`-word n-gram of an item is a seed, regardless of frequency: leakage itself
    makes an n-gram common in the documents, and items can share a whole passage.

    The threshold is the score of an exact match on a fraction `share` of the item's words, clamped
    between `min_words` and `enough_words` and capped at the item's length.
    """

    short_gram: int = 3
    share: float = 0.4
    min_words: int = 8
    enough_words: int = 13

    def needed_score(self, item_length: int) -> float:
        required_words = max(
            self.min_words, min(self.share * item_length, self.enough_words)
        )
        return MATCH * min(required_words, item_length)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return each document's `contaminated` flag, matched item count and best match, if any.

    Ties are broken by the lowest `item_id`.
    """
    docs = deduplicate_documents(docs)
    best_match = F.min(
        F.struct((-F.col("similarity")).alias("rank"), "item_id", "similarity")
    )
    matches = find_benchmark_matches(docs, benchmark, criteria).groupBy("doc_id")
    matches = matches.agg(F.count("*").alias("n_items"), best_match.alias("best"))
    return docs.join(matches, "doc_id", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.similarity").alias("similarity"),
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return each matching (document, benchmark item) pair with its alignment `score`.

    `similarity` is that score divided by the score of an exact match. Items with identical words
    are deduplicated, keeping the lowest `item_id`. Text that is null or shorter than a seed never
    matches. See `deduplicate_documents` for how document ids and other columns are handled.
    """
    docs = deduplicate_documents(docs)
    items = materialize(_prepare_benchmark_items(benchmark))
    seeds = checkpoint_to_storage(_extract_seeds(items, criteria))
    radius = 2 * items.agg(F.zeroifnull(F.max(F.size("item_words")))).first()[0]
    passages = checkpoint_to_storage(
        _extract_candidate_passages(docs, seeds, radius, criteria)
    )

    def align_pairs(batch: pa.RecordBatch) -> tuple:
        passage_words, item_words, positions = (
            Ragged.from_lists(batch[c]) for c in ("words", "item_words", "places")
        )
        min_scores = np.array(list(map(criteria.needed_score, item_words.lengths)))
        scores = np.array(
            list(map(_best_score, passage_words, item_words, positions, min_scores))
        )
        is_match = scores >= min_scores
        similarity = scores / (MATCH * item_words.lengths)
        ids = batch.select(["doc_id", "item", "item_id"]).filter(is_match)
        return *ids.columns, scores[is_match], similarity[is_match]

    candidates = materialize(
        passages.select("doc_id", "start", F.inline(F.arrays_zip("grams", "places")))
        .join(seeds.withColumnRenamed("gram", "grams"), "grams")
        .groupBy("doc_id", "start", "item")
        .agg(F.collect_set("places").alias("places"))
    )
    pairs = (
        candidates.join(items, "item")
        .repartition(get_shuffle_partitions(docs.sparkSession), "doc_id", "start")
        .join(passages.select("doc_id", "start", "words"), ["doc_id", "start"])
    )
    # Other items' seeds can make a passage long, so trim it to the window around this pair's seeds.
    pairs = (
        pairs.withColumn("low", F.greatest(F.array_min("places") - radius, F.lit(0)))
        .withColumn(
            "places", F.transform("places", lambda position: position - F.col("low"))
        )
        .withColumn(
            "words", F.slice("words", F.col("low") + 1, F.array_max("places") + radius)
        )
    )
    schema = (
        "doc_id bigint, item bigint, item_id bigint, score bigint, similarity double"
    )
    aligned = map_each_slice(pairs, align_pairs, schema).groupBy(
        "doc_id", "item", "item_id"
    )
    return aligned.agg(
        *(F.max(name).alias(name) for name in ("score", "similarity"))
    ).drop("item")


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Return the best Smith-Waterman local alignment score of two word sequences.

    Only one matrix row is stored. The gap penalty is linear, so in-row gaps use a running maximum.
    """
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros_like(gap_costs), 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        best = max(best, row.max())
    return int(best)


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score: the best span's score, ignoring word order."""
    vocabulary = np.sort(item)
    in_item = (
        vocabulary.take(np.searchsorted(vocabulary, passage), mode="clip") == passage
    )
    prefix_sums = lengths_to_offsets(np.where(in_item, MATCH, max(MISMATCH, GAP)))
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _best_score(
    passage: np.ndarray, item: np.ndarray, seed_places: np.ndarray, needed: float
) -> int:
    """Return the best score around the seeds, pruning windows that cannot reach `needed`."""
    radius = 2 * len(item)
    intervals = merge_intervals(
        np.maximum(seed_places - radius, 0), seed_places + radius
    )
    windows = (passage[start:end] for start, end in zip(*intervals))
    candidates = (
        words for words in windows if score_upper_bound(item, words) >= needed
    )
    return max((alignment_score(item, words) for words in candidates), default=0)


def _word_hashes(texts: pa.Array) -> Ragged:
    return to_word_hashes(*split_lowercase_words(texts, r"[^\pL\pM\pN]+"))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    tokenized = map_each_slice(
        benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")),
        lambda batch: (batch["item_id"], _word_hashes(batch["text"]).to_lists()),
        "item_id bigint, item_words array<bigint>",
    )
    deduplicated = tokenized.groupBy("item_words").agg(
        F.min("item_id").alias("item_id")
    )
    return deduplicated.withColumn("item", F.xxhash64("item_words"))


def _filter_ngrams(
    words: Ragged, n: int, bloom_filter: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hash, row index and `words.values` position of each n-gram passing the filter."""
    grams = ngrams(words, n)
    hits = np.flatnonzero(may_contain(bloom_filter, grams.values))
    row_indices = np.searchsorted(grams.offsets, hits, side="right") - 1
    return (
        grams.values[hits],
        row_indices,
        hits + (words.offsets - grams.offsets)[row_indices],
    )


def _extract_seeds(items: DataFrame, criteria: MatchCriteria) -> DataFrame:
    def extract_ngrams(batch: pa.RecordBatch) -> tuple:
        words = Ragged.from_lists(batch["item_words"])
        words = words.with_values(words.values.view(np.uint64))
        return batch["item"], ngrams(words, criteria.short_gram).to_lists()

    item_ngrams = map_each_slice(
        items, extract_ngrams, "item bigint, grams array<bigint>"
    )
    return item_ngrams.select(
        F.explode(F.array_distinct("grams")).alias("gram"), "item"
    )


def _extract_candidate_passages(
    docs: DataFrame, seeds: DataFrame, radius: int, criteria: MatchCriteria
) -> DataFrame:
    """Extract passages within `radius` words of possible seeds, with their hashes and positions."""
    bloom_filter = build_bloom_filter(seeds, "gram")

    def extract_passages(batch: pa.RecordBatch) -> tuple:
        words = _word_hashes(batch["text"])
        hashes, row_indices, positions = _filter_ngrams(
            words, criteria.short_gram, bloom_filter.value
        )
        low = np.maximum(positions - radius, words.offsets[row_indices])
        high = np.minimum(positions + radius, words.offsets[row_indices + 1])
        is_start = np.ones(len(positions), bool)
        is_start[1:] = low[1:] >= high[:-1]
        start = low[is_start]
        size = high[np.roll(is_start, -1)] - low[is_start]
        hits = Ragged(hashes, np.append(np.flatnonzero(is_start), len(positions)))
        return (
            to_numpy(batch["doc_id"])[row_indices[is_start]],
            start - words.offsets[row_indices[is_start]],
            Ragged(
                words.values[concat_ranges(start, size)], lengths_to_offsets(size)
            ).to_lists(),
            hits.to_lists(),
            hits.with_values(positions - start[hits.owners]).to_lists(),
        )

    return map_each_slice(docs, extract_passages, PASSAGE_SCHEMA)
