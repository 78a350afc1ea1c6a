"""Splitting texts into dictionary-encoded words, so later steps run once per distinct word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forgepulse.llm.arrays import Ragged, to_numpy, lengths_to_offsets


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and return each text's word indices and the vocabulary.

    A null text has no words.
    """
    return _dictionary_encode(pc.ascii_split_whitespace(texts.fill_null("")))


def split_lowercase_words(texts: pa.Array, pattern: str) -> tuple[Ragged, pa.Array]:
    """Like `split_words`, but lowercase the words and also split them on the regex `pattern`."""
    tokens, distinct = split_words(texts)
    parts, vocabulary = _dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(distinct), pattern)
    )
    return tokens.substitute(parts), vocabulary


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    words = to_numpy(vocabulary.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def to_word_hashes(words: Ragged, vocabulary: pa.Array) -> Ragged:
    """Replace batch-local word indices with 64-bit hashes, which are stable across batches."""
    return words.with_values(hash_words(vocabulary)[words.values])


def _dictionary_encode(lists: pa.ListArray) -> tuple[Ragged, pa.Array]:
    encoded = lists.flatten().dictionary_encode()
    words = Ragged(
        to_numpy(encoded.indices), lengths_to_offsets(to_numpy(lists.value_lengths()))
    )
    non_empty = to_numpy(pc.binary_length(encoded.dictionary)) > 0
    return (
        words if non_empty.all() else words.where(non_empty[words.values])
    ), encoded.dictionary
