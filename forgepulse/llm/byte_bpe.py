"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus only once."""

import base64
import heapq
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.arrays import Ragged, to_numpy, lengths_to_offsets
from forgepulse.llm.corpus import checkpoint_to_storage, deduplicate_documents
from forgepulse.llm.tasks import (
    Batches,
    map_each_slice,
    map_slices,
    with_derived_column,
)
from forgepulse.llm.words import hash_words
from forgepulse.operators.skew import rows_per_key
from forgepulse.session import session_settings
from forgepulse.storage import release_snapshots

# Pre-tokenization pattern of the public 50k vocabularies. This module calls pre-tokens "words".
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Thresholds for treating a word as a hot key. The length limit bounds the broadcast size.
HOT_WORD_MIN_COUNT = 16
HOT_WORD_MAX_BYTES = 64
COLD_WORD_INDEX = -1

Ranks = dict[bytes, int]


def load_ranks(path: str) -> Ranks:
    """Load a vocabulary file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Ranks, hot_words: int = 2**18) -> DataFrame:
    """Encode each document as token `ids`, with no special tokens. Null or empty text has no ids.

    Words are exploded with their positions, joined to the encodings of the distinct words and
    reassembled by position. Word frequencies are highly skewed, so the join is split: at most
    `hot_words` frequent (hot) words are broadcast, and the remaining (cold) words, each of which
    then accounts for less than one row in `hot_words`, are shuffled. See `deduplicate_documents`
    for how document ids and other columns are handled.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    docs = deduplicate_documents(docs)
    lexicon = checkpoint_to_storage(
        _encode_distinct_words(docs, ranks), grouped_by="word"
    )
    hot_lexicon = (
        lexicon.where(
            (F.col("n") >= HOT_WORD_MIN_COUNT)
            & (F.octet_length("word") <= HOT_WORD_MAX_BYTES)
        )
        .orderBy(F.desc("n"), "word")
        .limit(hot_words)
        .toArrow()
    )
    sc = docs.sparkSession.sparkContext
    words_bc, ids_bc = (
        sc.broadcast(hot_lexicon[name].combine_chunks()) for name in ("word", "ids")
    )

    cold_words = map_slices(
        docs,
        partial(_extract_cold_words, words_bc),
        "doc_id bigint, position int, word string",
    )
    # Spark only splits a skewed join when both sides are shuffled, so disable bucketing on skew.
    skew_conf = {"spark.sql.sources.bucketing.enabled": "false"}
    with session_settings(
        docs.sparkSession,
        skew_conf if _has_skewed_cold_word(lexicon, hot_lexicon) else {},
    ):
        cold_words = checkpoint_to_storage(
            cold_words.join(lexicon, "word")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("position", "ids")).alias("cold")),
            grouped_by="doc_id",
        )
    release_snapshots(lexicon)
    layouts = map_slices(
        docs, partial(_compress_layouts, words_bc), "doc_id bigint, layout binary"
    )
    joined = layouts.join(cold_words, "doc_id", "left")
    return map_slices(
        joined, partial(_reassemble, ids_bc), "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's token `ids` into a binary `decoded` column.

    The id-to-bytes lookup table is no larger than the vocabulary, so every task gets a copy and
    probes it in batches, which avoids both an explode and a shuffle. A null list is treated as
    empty. If any id is null or missing from the table, `decoded` is null.
    """
    table = pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )

    def decode_chunk(ids: pa.Array) -> pa.Array:
        tokens = table["bytes"].take(pc.index_in(ids.flatten(), table["id"]))
        offsets = lengths_to_offsets(to_numpy(ids.value_lengths().fill_null(0))).astype(
            np.int32
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def decode_in_chunks(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_chunk(ids.slice(start, 256))
                for start in range(0, len(ids) + 1, 256)
            ]
        )

    return with_derived_column(
        encoded, "decoded binary", decode_in_chunks, "ids array<int>"
    )


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

    A heap keeps this O(n log n) in the word length.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Segments are indexed by start offset. An end of 0 marks one merged into its left neighbour.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    heap = []

    def push_candidate(start: int, end: int) -> None:
        if (rank := ranks.get(word[start:end])) is not None:
            heapq.heappush(heap, (rank, start, end))

    for start in range(size - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if start < middle < end and ends[middle] == end:
            ends[start], ends[middle] = end, 0
            if start:
                push_candidate(prev_starts[start], end)
            if end < size:
                prev_starts[end] = start
                push_candidate(start, ends[end])
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _pretokenize(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts into dictionary-encoded words, returning per-text indices and the dictionary.

    There is always a word boundary between a visible character and a following space, and between
    a letter and a following full stop or comma. Texts are split there first, so the regex runs
    once per distinct chunk and can skip chunks that are just a space followed by letters.
    """
    raw = Ragged.from_binary(texts)
    data = np.append(raw.values, np.uint8(0))
    prev = np.roll(data, 1)
    is_boundary = (data == ord(" ")) & (prev >= ord("!")) & (prev <= ord("~"))
    is_boundary |= (
        ((data == ord(".")) | (data == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    is_boundary[raw.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = Ragged(data, offsets).to_binary().view(pa.string()).dictionary_encode()
    distinct = chunks.dictionary
    has_alpha_tail = pc.utf8_is_alpha(pc.utf8_slice_codeunits(distinct, 1))
    is_word = to_numpy(pc.and_(pc.starts_with(distinct, " "), has_alpha_tail))

    findall = regex.compile(SPLIT_PATTERN).findall
    matches = [
        findall(chunk, concurrent=False)
        for chunk in to_numpy(distinct.filter(~is_word))
    ]
    matches = pa.array(matches, pa.list_(pa.string()))
    words = pa.concat_arrays(
        [matches.flatten(), distinct.filter(is_word)]
    ).dictionary_encode()
    lengths = np.append(
        to_numpy(matches.value_lengths()), np.ones(is_word.sum(), np.int32)
    )
    row_indices = (
        np.where(is_word, len(matches) + np.cumsum(is_word), np.cumsum(~is_word)) - 1
    )
    chunk_words = Ragged(to_numpy(words.indices), lengths_to_offsets(lengths)).take(
        row_indices
    )
    text_chunks = Ragged(
        to_numpy(chunks.indices), np.searchsorted(offsets, raw.offsets)
    )
    return text_chunks.substitute(chunk_words), words.dictionary


def _encode_distinct_words(docs: DataFrame, ranks: Ranks) -> DataFrame:
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)

    def count_words(batch: pa.RecordBatch) -> tuple:
        words, distinct = _pretokenize(batch["text"])
        return distinct, np.bincount(words.values, minlength=len(distinct))

    def encode_words(batch: pa.RecordBatch) -> tuple:
        ids = [
            merge_bytes(word.encode(), ranks_bc.value)
            for word in to_numpy(batch["word"])
        ]
        return batch["word"], batch["n"], ids

    counts = map_each_slice(docs.select("text"), count_words, "word string, n bigint")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"))
    return map_each_slice(counts, encode_words, "word string, n bigint, ids array<int>")


def _has_skewed_cold_word(lexicon: DataFrame, hot_lexicon: pa.Table) -> bool:
    """Check if a non-broadcast word, such as a long run of dashes, is too frequent for one task."""
    limit = rows_per_key(lexicon.sparkSession)
    return lexicon.where(F.col("n") > limit).count() > np.count_nonzero(
        hot_lexicon["n"].to_numpy() > limit
    )


def _match_hot_words(hot_words: Broadcast, batches: Batches) -> Iterator[tuple]:
    """Yield each slice's document ids, layout (each word's index in `hot_words`) and cold words."""
    # The empty-string sentinel matches no word and keeps the lookup in bounds if no word is hot.
    lookup = pa.concat_arrays([hot_words.value, pa.array([""], hot_words.value.type)])
    hashes = hash_words(lookup)
    sort_order = np.argsort(hashes).astype(np.int32)
    hashes = np.sort(hashes)
    for batch in batches:
        words, distinct = _pretokenize(batch["text"])
        hot_indices = sort_order[np.searchsorted(hashes[:-1], hash_words(distinct))]
        hot_indices[to_numpy(pc.not_equal(lookup.take(hot_indices), distinct))] = (
            COLD_WORD_INDEX
        )
        layout = words.with_values(hot_indices[words.values])
        yield batch["doc_id"], layout, distinct.take(
            words.values[layout.values == COLD_WORD_INDEX]
        )


def _extract_cold_words(hot_words: Broadcast, batches: Batches) -> Iterator[tuple]:
    for doc_ids, layout, cold_words in _match_hot_words(hot_words, batches):
        flat_indices = np.flatnonzero(layout.values == COLD_WORD_INDEX)
        row_indices = layout.owners[flat_indices]
        yield doc_ids.take(row_indices), flat_indices - layout.offsets[
            row_indices
        ], cold_words


def _compress_layouts(hot_words: Broadcast, batches: Batches) -> Iterator[tuple]:
    """Yield each document's compressed word indices, which are smaller to shuffle than text."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for doc_ids, layout, _ in _match_hot_words(hot_words, batches):
        yield doc_ids, [compress(row.tobytes()) for row in layout]


def _reassemble(hot_ids: Broadcast, batches: Batches) -> Iterator[tuple]:
    decompress = zstandard.ZstdDecompressor().decompress
    hot = hot_ids.value
    for batch in batches:
        compressed = batch["layout"].to_pylist()
        layout = Ragged.of(
            [np.frombuffer(decompress(row), np.int32) for row in compressed]
        )
        cold = batch["cold"].flatten()
        cold_counts = to_numpy(batch["cold"].value_lengths().fill_null(0))
        flat_indices = np.repeat(layout.offsets[:-1], cold_counts) + to_numpy(
            cold.field("position")
        )
        layout.values[flat_indices] = len(hot) + np.arange(len(cold))
        encodings = Ragged.from_lists(
            pa.concat_arrays([hot, cold.field("ids").cast(hot.type)])
        )
        yield batch["doc_id"], layout.substitute(encodings).to_lists()
