"""An interpolated modified Kneser-Ney language model, trained and applied with Spark joins.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
The model is a table with one additive weight per n-gram: its log probability gain over backing off,
plus its log backoff weight as a context. A text's log probability is then an order-independent sum
over its n-grams, computed with a join and an aggregation.

Words are split on ASCII whitespace and identified by 32-bit hashes. Each text is a single sequence
terminated by an end token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.arrays import Ragged, mix64, ngrams, to_numpy, concat_ranges
from forgepulse.llm.corpus import (
    collect_as_arrow,
    checkpoint_to_storage,
    deduplicate_documents,
)
from forgepulse.llm.key_filter import build_bloom_filter, may_contain
from forgepulse.llm.tasks import Batches, map_each_slice, map_slices
from forgepulse.llm.words import hash_words, split_words
from forgepulse.operators.skew import apply_bloom_filter
from forgepulse.storage import release_snapshots

BEGIN, END = 0, 1
# Weights are quantized to integer multiples of this, so sums do not depend on aggregation order.
NATS_PER_UNIT = 1e-5
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """A trained model. `weights` holds each n-gram's hash (`key`), `weight` and count (`seen`)."""

    order: int
    weights: DataFrame
    unknown_log_probability: float


def train(docs: DataFrame, order: int = 3, min_count: int = 2) -> NgramModel:
    """Train a model from the counts of all n-grams in `docs`.

    Multi-word n-grams seen fewer than `min_count` times contribute to every statistic but are
    pruned, with their probability mass going to the backoff, so the model does not memorise its
    training text. With no training text, every word has probability 1.
    """
    counts = {
        order: checkpoint_to_storage(_count_ngrams(deduplicate_documents(docs), order))
    }
    for n in range(order - 1, 0, -1):
        by_suffix = counts[n + 1].groupBy(*_ngram_columns(n))
        counts[n] = checkpoint_to_storage(
            by_suffix.agg(F.count("*").alias("count"), F.sum("seen").alias("seen"))
        )

    discounted = _discounted_count(counts[1])
    vocab_size, total, discounted_total = (
        counts[1].agg(F.count("*"), F.sum("count"), F.sum(discounted)).first()
    )
    unknown_prob = (
        (1 - discounted_total / total) / (vocab_size + 1) if vocab_size else 1.0
    )
    probs = counts[1].withColumns(
        {"own": discounted / (total or 1), "backed_off": F.lit(unknown_prob)}
    )
    weight_tables = [
        _build_weight_table(
            probs, _ngram_columns(1), _log_gain_over_backoff(), F.col("seen")
        )
    ]
    snapshots = [counts[1]]
    for n in range(2, order + 1):
        contexts, probs = _interpolate(counts[n], probs, n, min_count)
        release_snapshots(counts[n])
        weight_tables.append(
            _build_weight_table(
                probs, _ngram_columns(n), _log_gain_over_backoff(), F.col("seen")
            )
        )
        weight_tables.append(
            _build_weight_table(
                contexts, _ngram_columns(n)[:-1], F.log("backoff"), F.col("total")
            )
        )
        snapshots += [contexts, probs]
    weight = F.round(F.sum("weight") / NATS_PER_UNIT).cast("int").alias("weight")
    weights = (
        reduce(DataFrame.union, weight_tables)
        .groupBy("key")
        .agg(weight, F.max("seen").alias("seen"))
    )
    weights = checkpoint_to_storage(weights)
    release_snapshots(*snapshots)
    return NgramModel(order, weights, math.log(unknown_prob))


def perplexities(
    docs: DataFrame, model: NgramModel, hot_slots: int = 2**22
) -> DataFrame:
    """Return each document's `n_words` and its `perplexity` over those words and the end token.

    The model stays partitioned and each document's n-grams are joined to it. Hot keys, which would
    skew the join, are instead looked up in a broadcast table of at most `hot_slots` entries. A null
    or blank text has no words and a null perplexity. See `deduplicate_documents` for how ids and
    other columns are handled.
    """
    order = model.order
    hot_table = _broadcast_hot_ngrams(model.weights, hot_slots)
    bloom_filter = build_bloom_filter(model.weights, "key")

    def look_up_ngrams(batches: Batches) -> Iterator[tuple]:
        hot_keys, hot_weights = hot_table.value
        for batch in batches:
            doc_ids = to_numpy(batch["doc_id"])
            words = _word_ids(batch["text"])
            hot_sums = np.zeros(len(words), np.int64)
            for n in range(1, order + 1):
                grams = ngrams(_pad_sequences(words, min(n, order - 1)), n)
                keys = grams.values.view(np.int64)
                slots = keys & (len(hot_keys) - 1)
                is_hot = hot_keys[slots] == keys
                hot_sums += grams.with_values(
                    hot_weights[slots] * is_hot.astype(np.int64)
                ).sums()
                cold_grams = grams.where(
                    ~is_hot & may_contain(bloom_filter.value, keys)
                )
                yield doc_ids[cold_grams.owners], cold_grams.values, *[
                    pa.nulls(len(cold_grams.values))
                ] * 2
            # Per-document summary rows need no weight. The key only spreads them across partitions.
            yield doc_ids, mix64(doc_ids.view(np.uint64)), hot_sums, words.lengths

    schema = "doc_id bigint, key bigint, hot_sum bigint, n_words bigint"
    grams = map_slices(deduplicate_documents(docs), look_up_ngrams, schema).join(
        model.weights, "key", "left"
    )
    doc_totals = grams.groupBy("doc_id").agg(
        F.sum(F.coalesce("hot_sum", "weight")).alias("units"),
        F.max("n_words").alias("n_words"),
    )
    mean_gain = F.col("units") * NATS_PER_UNIT / (F.col("n_words") + 1)
    perplexity = F.when(
        F.col("n_words") > 0, F.exp(-mean_gain - model.unknown_log_probability)
    )
    return doc_totals.select("doc_id", "n_words", perplexity.alias("perplexity"))


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    count_of_counts = (n1, n2, n3, n4)
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = tuple(
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _ngram_columns(n: int) -> list[str]:
    """Return an n-gram's column names in word order, numbered by distance to the predicted word."""
    return [f"word_{distance}" for distance in reversed(range(n))]


def _word_ids(texts: pa.Array) -> Ragged:
    words, vocabulary = split_words(texts)
    ids = np.maximum(hash_words(vocabulary).astype(np.uint32), END + 1)
    return words.with_values(ids[words.values])


def _pad_sequences(words: Ragged, left_padding: int) -> Ragged:
    offsets = words.offsets + (left_padding + 1) * np.arange(len(words) + 1)
    values = np.full(offsets[-1], BEGIN, np.uint32)
    values[concat_ranges(offsets[:-1] + left_padding, words.lengths)] = words.values
    values[offsets[1:] - 1] = END
    return Ragged(values, offsets)


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    def extract_ngrams(batch: pa.RecordBatch) -> list:
        words = _word_ids(batch["text"])
        padded = _pad_sequences(words, order - 1)
        starts = concat_ranges(
            padded.offsets[:-1], np.where(words.lengths, words.lengths + 1, 0)
        )
        return [
            padded.values[starts + offset].view(np.int32) for offset in range(order)
        ]

    columns = _ngram_columns(order)
    grams = map_each_slice(
        docs.select("text"),
        extract_ngrams,
        ", ".join(f"{name} int" for name in columns),
    )
    return grams.groupBy(*columns).count().withColumn("seen", F.col("count"))


def _discounted_count(counts: DataFrame) -> Column:
    count = F.col("count")
    count_of_counts = counts.agg(
        *(F.count_if(count == k) for k in (1, 2, 3, 4))
    ).first()
    d1, d2, d3_plus = estimate_discounts(*count_of_counts)
    return count - F.when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)


def _interpolate(
    counts: DataFrame, lower_order: DataFrame, n: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Compute each context's `backoff` and each n-gram's `own` and `backed_off` probabilities."""
    context_cols = _ngram_columns(n)[:-1]
    is_stored = F.col("seen") >= min_count
    discounted = _discounted_count(counts)
    backoff = 1 - F.sum(F.when(is_stored, discounted)) / F.sum("count")
    # Most contexts have no stored n-gram and back off entirely, so drop them before the shuffle.
    filtered_counts = apply_bloom_filter(counts, counts.where(is_stored), context_cols)
    contexts = filtered_counts.groupBy(*context_cols).agg(
        F.sum("count").alias("total"), backoff.alias("backoff")
    )
    contexts = checkpoint_to_storage(contexts.where("backoff IS NOT NULL"))
    lower_probs = lower_order.select(
        *_ngram_columns(n - 1), F.expr("own + backed_off AS lower")
    )
    stored_grams = (
        counts.where(is_stored)
        .join(contexts, context_cols)
        .join(lower_probs, _ngram_columns(n - 1))
    )
    discounted_prob = (discounted / F.col("total")).alias("own")
    backoff_prob = F.expr("backoff * lower AS backed_off")
    return contexts, checkpoint_to_storage(
        stored_grams.select(*_ngram_columns(n), "seen", discounted_prob, backoff_prob)
    )


def _log_gain_over_backoff() -> Column:
    return F.log1p(F.col("own") / F.col("backed_off"))


def _build_weight_table(
    df: DataFrame, word_cols: list[str], weight: Column, count: Column
) -> DataFrame:
    def compute_keys(batch: pa.RecordBatch) -> tuple:
        ids = Ragged.from_lists(batch["words"])
        keys = ngrams(ids.with_values(ids.values.view(np.uint32)), len(word_cols))
        return keys.values, batch["weight"], batch["seen"]

    df = df.select(F.array(*word_cols), weight, count).toDF("words", "weight", "seen")
    return map_each_slice(df, compute_keys, "key bigint, weight double, seen bigint")


def _broadcast_hot_ngrams(weights: DataFrame, max_slots: int) -> Broadcast:
    """Broadcast a hash table of keys and weights, indexed by each key's low bits.

    On a collision, the most frequent n-gram is kept.
    """
    n_slots = 2 ** min(weights.count().bit_length(), max_slots.bit_length() - 1)
    by_slot = weights.groupBy(F.col("key").bitwiseAND(n_slots - 1))
    hot_grams = by_slot.agg(F.max_by(F.struct("key", "weight"), "seen").alias("winner"))
    keys, values = (
        column.to_numpy()
        for column in collect_as_arrow(hot_grams.select("winner.*")).columns
    )
    table = np.zeros(n_slots, np.int64), np.zeros(n_slots, np.int32)
    table[0][keys & (n_slots - 1)], table[1][keys & (n_slots - 1)] = keys, values
    return weights.sparkSession.sparkContext.broadcast(table)
