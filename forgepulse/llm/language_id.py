"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

See Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification", 2016.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.arrays import (
    Ragged,
    ngrams,
    to_numpy,
    lengths_to_offsets,
    run_start_mask,
)
from forgepulse.llm.corpus import checkpoint_to_storage, deduplicate_documents
from forgepulse.llm.tasks import Batches, map_each_slice, map_slices
from forgepulse.llm.words import split_lowercase_words, hash_words
from forgepulse.storage import release_snapshots

UNDETERMINED = "und"
# Relative frequency assumed for a word or n-gram missing from a language's model.
UNSEEN_FREQUENCY = 1e-7
# Limits the size of the broadcast model, at 16 bytes per entry.
MAX_MODEL_ENTRIES = 10_000_000
MAX_LANGUAGES = 1000
# Sentinel n-gram length for whole-word features.
WHOLE_WORD = 0
# Unknown n-grams only penalise a language if recurring n-grams cover this fraction of its text.
MIN_NGRAM_COVERAGE = 0.9


@dataclass(frozen=True)
class LanguageModel:
    """Per-language feature gains, log(frequency / UNSEEN_FREQUENCY), sorted by feature hash.

    `telling_grams` holds each language's longest n-gram length that reaches MIN_NGRAM_COVERAGE. It
    is short for large character sets or little training text, where most long n-grams are unseen.
    """

    languages: list[str]
    longest_gram: int
    telling_grams: np.ndarray
    features: np.ndarray
    language_numbers: np.ndarray
    gains: np.ndarray


def train(
    docs: DataFrame, longest_gram: int = 5, min_frequency: float = 1e-6
) -> LanguageModel:
    """Train a model from the word and n-gram counts of all documents with a `lang` and a `text`.

    Each language keeps features with a relative frequency of at least `min_frequency` among its
    words, or among its n-grams of the same length. This bounds the model size regardless of corpus
    size; rarer words are handled by the backoff.
    """
    labelled = deduplicate_documents(docs, "lang").where(F.col("lang").isNotNull())
    word_counts = map_each_slice(
        labelled, _count_words, "lang string, word string, n bigint"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = map_slices(
        word_counts,
        lambda batches: _count_features(batches, longest_gram),
        "lang string, length int, feature bigint, n bigint",
    )
    counts = checkpoint_to_storage(
        counts.groupBy("lang", "length", "feature").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    langs_by_size = totals.where(F.col("length") == WHOLE_WORD).orderBy(
        F.desc("total"), "lang"
    )
    languages = [row.lang for row in langs_by_size.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    frequency = F.col("n") / F.col("total")
    gain = (F.log(frequency) - math.log(UNSEEN_FREQUENCY)).cast("float").alias("gain")
    entries = counts.join(F.broadcast(totals), ["lang", "length"]).where(
        frequency >= min_frequency
    )
    if (n_entries := entries.count()) > MAX_MODEL_ENTRIES:
        raise ValueError(
            f"a model of {n_entries} entries is too large; raise min_frequency"
        )

    table = entries.select("feature", "lang", gain).toArrow().sort_by("feature")
    coverage = (
        entries.where("n > 1")
        .groupBy("lang", "length")
        .agg(F.sum(frequency).alias("share"))
    )
    covered = coverage.where(
        (F.col("share") >= MIN_NGRAM_COVERAGE) & (F.col("length") != WHOLE_WORD)
    )
    max_length_by_lang = dict(covered.groupBy("lang").max("length").collect())
    coverage_lengths = np.array([max_length_by_lang.get(lang, 1) for lang in languages])
    release_snapshots(counts)
    lang_indices = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    columns = (table["feature"], lang_indices, table["gain"])
    arrays = (column.to_numpy() for column in columns)
    return LanguageModel(languages, longest_gram, coverage_lengths, *arrays)


def identify(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Predict each document's most likely language as `lang_pred`, using only its full text.

    `score` is that language's probability times the fraction of known words. A word is known if the
    model contains it whole, or at least half of its n-grams of that language's `telling_grams`
    length. Random letters and languages with different orthography therefore score low. Ties go to
    the language with the most training text.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    has no languages. Columns in `keep` are passed through to avoid joining them back. See
    `deduplicate_documents` for how ids and other columns are handled.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Batches) -> Iterator[tuple]:
        scorer = _LanguageScorer(LanguageModel(**broadcast_model.value))
        for batch in batches:
            yield *batch.select(["doc_id", *keep]).columns, *scorer.predict(
                batch["text"]
            )

    docs = deduplicate_documents(docs, *(name for name in keep if name != "text"))
    passthrough_schema = docs.select("doc_id", *keep).schema.toNullable().toDDL()
    return map_slices(
        docs, predict, f"{passthrough_schema}, lang_pred string, score double"
    )


class _LanguageScorer:
    def __init__(self, model: LanguageModel):
        self.model = model
        n_entries = len(model.features)
        run_starts = np.flatnonzero(run_start_mask(model.features))
        self.index = pd.Index(model.features[run_starts])
        self.entries = Ragged(np.arange(n_entries), np.append(run_starts, n_entries))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.model.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words, vocabulary = _extract_words(texts)
        gains, has_word_entry = self._word_gains(vocabulary)
        totals = np.stack(
            [words.with_values(column[words.values]).sums() for column in gains.T]
        )
        probability = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        lang_indices = totals.argmax(axis=0)
        coverage_lengths = self.model.telling_grams[lang_indices]
        known_fraction = np.zeros(len(texts))
        for n in np.unique(coverage_lengths).tolist():
            is_known = has_word_entry.copy()
            is_known[~has_word_entry] = self._half_known(
                vocabulary.filter(~has_word_entry), n
            )
            known_fraction[coverage_lengths == n] = words.where(
                is_known[words.values]
            ).lengths[coverage_lengths == n]
        known_fraction /= np.maximum(words.lengths, 1)
        predictions = np.array(self.model.languages, object)[lang_indices]
        return (
            np.where(words.lengths > 0, predictions, UNDETERMINED),
            probability * known_fraction,
        )

    def _half_known(self, words: pa.Array, n: int) -> np.ndarray:
        """Return a mask of words that have n-grams, at least half of which are in the model."""
        grams = _char_ngrams(_padded_code_points(words), n)
        known_grams = grams.where(
            self.index.get_indexer(grams.values.view(np.int64)) >= 0
        )
        return 2 * known_grams.lengths >= np.maximum(grams.lengths, 1)

    def _word_gains(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score each word whole if any language has it, else back off to its longest known n-grams.

        Return the gains and a mask of the words that were scored whole.
        """
        word_features = Ragged(hash_words(vocabulary), np.arange(len(vocabulary) + 1))
        gains, has_word_entry = self._mean_gains(word_features)
        is_known = has_word_entry.copy()
        for n in range(self.model.longest_gram, 0, -1):
            unseen = np.flatnonzero(~is_known)
            grams = ngrams(_padded_code_points(vocabulary.take(unseen)), n)
            gains[unseen], is_known[unseen] = self._mean_gains(grams)
        return gains, has_word_entry

    def _mean_gains(self, features: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's per-language mean gain over known features, and whether it has any."""
        n_langs = len(self.model.languages)
        feature_indices = self.index.get_indexer(features.values.view(np.int64))
        features = features.with_values(feature_indices).where(feature_indices >= 0)
        entries = features.substitute(self.entries)
        flat_indices = (
            entries.owners * n_langs + self.model.language_numbers[entries.values]
        )
        sums = np.bincount(
            flat_indices, self.model.gains[entries.values], len(features) * n_langs
        )
        counts = features.lengths
        return sums.reshape(-1, n_langs) / np.maximum(counts, 1)[:, None], counts > 0


def _extract_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Extract lowercased runs of letters and combining marks that contain at least one letter."""
    words, vocabulary = split_lowercase_words(texts, r"[^\pL\pM]+")
    has_letter = to_numpy(pc.match_substring_regex(vocabulary, r"\pL"))
    return words.where(has_letter[words.values]), vocabulary


def _padded_code_points(words: pa.Array) -> Ragged:
    """Return each word's code points, padded with a space on each side to mark word boundaries."""
    padded = "".join(f" {word} " for word in to_numpy(words)).encode("utf-32-le")
    return Ragged(
        np.frombuffer(padded, "<u4"),
        lengths_to_offsets(to_numpy(pc.utf8_length(words)) + 2),
    )


def _char_ngrams(characters: Ragged, n: int) -> Ragged:
    """Return each word's character n-grams, excluding the space unigram."""
    return ngrams(
        characters.where(characters.values != ord(" ")) if n == 1 else characters, n
    )


def _count_words(batch: pa.RecordBatch) -> tuple:
    words, vocabulary = _extract_words(batch["text"])
    langs = batch["lang"].dictionary_encode()
    n_langs = len(langs.dictionary)
    flat_indices = (
        words.values.astype(np.int64) * n_langs + to_numpy(langs.indices)[words.owners]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return (
        langs.dictionary.take(flat_indices % n_langs),
        vocabulary.take(flat_indices // n_langs),
        counts,
    )


def _count_features(batches: Batches, longest_gram: int) -> Iterator[tuple]:
    for batch in batches:
        characters = _padded_code_points(batch["word"])
        features = {
            WHOLE_WORD: Ragged(hash_words(batch["word"]), np.arange(len(batch) + 1)),
            **{n: _char_ngrams(characters, n) for n in range(1, longest_gram + 1)},
        }
        for length, hashes in features.items():
            rows = batch.select(["lang", "n"]).take(hashes.owners)
            yield rows["lang"], np.full(len(rows), length), hashes.values, rows["n"]
