"""Exact substring deduplication using a distributed sparse suffix array.

Suffixes that start at anchors (see `suffix_sort`) are bucketed by their leading bytes. A suffix in
a singleton bucket cannot be a duplicate. The rest are first sorted map-side. Those with a window
not seen earlier locally are shuffled with their context and sorted again within their bucket.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.arrays import (
    Ragged,
    merge_intervals,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from forgepulse.llm.corpus import checkpoint_to_storage, deduplicate_documents
from forgepulse.llm.suffix_sort import Anchors, find_anchors, repeated_windows
from forgepulse.llm.tasks import Batches, map_each_slice, map_slices
from forgepulse.operators.skew import HotKeys, get_shuffle_partitions
from forgepulse.storage import release_snapshots

# Long texts are split into overlapping chunks of this many windows.
PIECE_WINDOWS = 2**19
# A bucket larger than this many bytes is sorted in parts.
BUCKET_BYTES = 2**21
MAX_WINDOW = 2**20

# Each row is either a duplicate span from `start` to `end`, or a suffix still to be sorted, whose
# `context` begins at `start` and has its anchor at byte offset `before`.
MATCH_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, bucket bigint, before int, context binary"
)
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also starts earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same document.
    Occurrences may overlap and are matched against the original input. The result is exact. It
    contains each text's UTF-8 length `n_bytes`, the maximal removed `spans` as byte offsets with an
    exclusive `end`, and the `kept` bytes, which may begin or end mid-character. A null text is
    treated as empty. See `deduplicate_documents` for how ids and other columns are handled.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW}")
    data = F.coalesce("text", F.lit("")).cast("binary").alias("data")
    docs = deduplicate_documents(docs).select("doc_id", data)
    chunks = _chunk_documents(docs, min_bytes)
    singletons = checkpoint_to_storage(_singleton_anchor_bitmaps(chunks, min_bytes))
    with_bitmaps = chunks.join(singletons, ["doc_id", "base"], "left")
    passes = [
        checkpoint_to_storage(
            map_slices(
                with_bitmaps, partial(_sort_local_suffixes, min_bytes), MATCH_SCHEMA
            )
        )
    ]
    release_snapshots(singletons)

    # Hot buckets are salted. Suffixes still unmatched within their part are rebucketed by window.
    suffixes = passes[0].where("context IS NOT NULL").drop("end")
    hot_keys = HotKeys(passes[0].where("bucket IS NOT NULL"), ["bucket"])
    suffixes = hot_keys.scatter(
        hot_keys.flag(suffixes, "in_parts"), by=["doc_id", "start"]
    )
    suffixes = suffixes.withColumn("bucket", F.xxhash64(*hot_keys.salted_keys))
    while True:
        passes.append(checkpoint_to_storage(_sort_buckets(suffixes, min_bytes)))
        unresolved = passes[-1].where("context IS NOT NULL")
        if unresolved.isEmpty():
            break
        suffixes = _explode_windows(unresolved, min_bytes)

    matches = reduce(DataFrame.union, passes).where("end IS NOT NULL")
    spans = checkpoint_to_storage(
        matches.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
    )
    release_snapshots(*passes)
    return map_each_slice(
        docs.join(spans, "doc_id", "left"), _remove_spans, RESULT_SCHEMA
    )


def _chunk_documents(docs: DataFrame, window: int) -> DataFrame:
    last_start = F.length("data") - window
    chunk_offsets = F.explode(F.sequence(F.lit(0), last_start, F.lit(PIECE_WINDOWS)))
    chunk = F.substring("data", F.col("base") + 1, PIECE_WINDOWS + window - 1)
    return (
        docs.where(last_start >= 0)
        .withColumn("base", chunk_offsets)
        .withColumn("data", chunk)
    )


def _singleton_anchor_bitmaps(chunks: DataFrame, window: int) -> DataFrame:
    """Build a bitmap per chunk that marks the anchors in singleton buckets.

    Finding singletons, rather than anchors that share a bucket, needs only aggregations, so no
    bucket is ever collected or used as a join key.
    """

    def list_anchors(batch: pa.RecordBatch) -> tuple:
        anchors, row_idx = find_anchors(Ragged.from_binary(batch["data"]), window)
        anchor_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        return (
            anchors.bucket,
            batch["doc_id"].take(row_idx),
            to_numpy(batch["base"])[row_idx] + anchor_idx,
        )

    anchors = map_each_slice(
        chunks, list_anchors, "bucket bigint, doc_id bigint, slot int"
    )
    return (
        anchors.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("slot").alias("slot"),
        )
        .where("n = 1")
        .withColumn("number", F.col("slot") % PIECE_WINDOWS)
        .select("doc_id", F.expr("slot - number AS base"), "number")
        .repartition("doc_id", "base")
        .groupBy("doc_id", "base", F.shiftright("number", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, number % 64)) AS bits"))
        .groupBy("doc_id", "base")
        .agg(F.collect_list(F.struct("word", "bits")).alias("alone"))
    )


def _sort_local_suffixes(window: int, batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        # The first occurrence of a window in the slice is kept, so rows must be in document order.
        batch = batch.sort_by([("doc_id", "ascending"), ("base", "ascending")])
        texts = Ragged.from_binary(batch["data"])
        anchors, row_idx = find_anchors(texts, window)
        bitmap_entries = batch["alone"].flatten()
        first_anchor = np.searchsorted(row_idx, _list_parent_indices(batch["alone"]))
        bits = np.unpackbits(
            to_numpy(bitmap_entries.field("bits")).view(np.uint8), bitorder="little"
        )
        entry_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
        shares_bucket = np.ones(len(row_idx), bool)
        shares_bucket[
            (first_anchor + 64 * to_numpy(bitmap_entries.field("word")))[entry_idx]
            + bit_idx
        ] = False
        anchors = anchors[shares_bucket]
        row_idx = row_idx[shares_bucket]
        shift = (to_numpy(batch["base"]) - texts.offsets[:-1])[row_idx]
        doc_ids = to_numpy(batch["doc_id"])[row_idx]
        yield from _find_matches(texts.values, anchors, doc_ids, shift, True, window)


def _sort_buckets(suffixes: DataFrame, window: int) -> DataFrame:
    def sort_partition(batches: Batches) -> Iterator[tuple]:
        for batch, is_split in _align_batches_to_buckets(batches):
            contexts = Ragged.from_binary(batch["context"])
            bucket = to_numpy(batch["bucket"])
            before = to_numpy(batch["before"]).astype(np.int64)
            starts = contexts.offsets[:-1]
            anchors = Anchors(
                bucket, starts + before, before, contexts.lengths - before
            )
            doc_ids = to_numpy(batch["doc_id"])
            shift = to_numpy(batch["start"]) - starts
            yield from _find_matches(
                contexts.values, anchors, doc_ids, shift, is_split, window
            )

    partitioned = suffixes.repartition(
        get_shuffle_partitions(suffixes.sparkSession), "bucket"
    )
    return map_slices(
        partitioned.sortWithinPartitions("bucket", "doc_id", "start"),
        sort_partition,
        MATCH_SCHEMA,
    )


def _align_batches_to_buckets(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch on bucket boundaries, splitting oversized buckets, and flag rows of split buckets."""
    buffered, split_buckets = [], []

    def with_split_mask(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return batch, to_numpy(batch["in_parts"]) | np.isin(
            to_numpy(batch["bucket"]), split_buckets[-2:]
        )

    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        buckets = to_numpy(batch["bucket"])
        num_ready = int(np.searchsorted(buckets, buckets[-1]))
        if batch.slice(num_ready).nbytes > BUCKET_BYTES:
            num_ready = len(batch)
            split_buckets.append(buckets[-1])
        if num_ready:
            yield with_split_mask(batch.slice(0, num_ready))
        buffered = [batch.slice(num_ready)]
    yield from map(with_split_mask, filter(len, buffered))


def _find_matches(
    data: np.ndarray,
    anchors: Anchors,
    doc_ids: np.ndarray,
    shift: np.ndarray,
    needs_next_pass: np.ndarray | bool,
    window: int,
) -> Iterator[tuple]:
    """Sort suffixes and yield MATCH_SCHEMA rows. `shift` maps `data` offsets to document offsets."""
    start, end, is_new = repeated_windows(data, anchors, window)
    has_match = start < end
    ids = doc_ids[has_match]
    start = (start + shift)[has_match]
    end = (end + shift)[has_match]
    is_span_start = run_start_mask(ids)
    is_span_start[1:] |= (
        (start[1:] > end[:-1]) | (start[1:] < start[:-1]) | (end[1:] < end[:-1])
    )
    yield ids[is_span_start], start[is_span_start], end[np.roll(is_span_start, -1)], *[
        pa.nulls(is_span_start.sum())
    ] * 3

    is_unresolved = is_new & needs_next_pass
    unresolved = anchors[is_unresolved]
    context_starts = unresolved.place - unresolved.before
    lengths = unresolved.before + unresolved.after
    contexts = Ragged(
        data[concat_ranges(context_starts, lengths)], lengths_to_offsets(lengths)
    ).to_binary()
    start = context_starts + shift[is_unresolved]
    end = pa.nulls(len(lengths))
    yield doc_ids[
        is_unresolved
    ], start, end, unresolved.bucket, unresolved.before, contexts


def _explode_windows(suffixes: DataFrame, window: int) -> DataFrame:
    offsets = F.explode(F.sequence(F.lit(0), F.length("context") - window))
    context = F.substring("context", F.col("step") + 1, window)
    return suffixes.withColumn("step", offsets).select(
        "doc_id",
        (F.col("start") + F.col("step")).alias("start"),
        F.xxhash64(context).alias("bucket"),
        F.lit(0).alias("before"),
        context.alias("context"),
        F.lit(False).alias("in_parts"),
    )


def _remove_spans(batch: pa.RecordBatch) -> tuple:
    texts = Ragged.from_binary(batch["data"])
    matches = batch["spans"].flatten()
    # Leave a one-byte gap between documents so spans do not merge across document boundaries.
    doc_starts = texts.offsets[:-1] + np.arange(len(texts))
    shift = doc_starts[_list_parent_indices(batch["spans"])]
    start, end = merge_intervals(
        *(to_numpy(matches.field(name)) + shift for name in ("start", "end"))
    )
    row_idx = np.searchsorted(doc_starts, start, side="right") - 1
    span_structs = pa.StructArray.from_arrays(
        [start - doc_starts[row_idx], end - doc_starts[row_idx]], ["start", "end"]
    )
    offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    boundaries = np.column_stack([start - row_idx, end - row_idx]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduplicated = Ragged(
        texts.values[keep_mask],
        texts.offsets - lengths_to_offsets(end - start)[offsets],
    )
    spans = pa.ListArray.from_arrays(offsets.astype(np.int32), span_structs)
    return batch["doc_id"], texts.lengths, spans, deduplicated.to_binary()


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), to_numpy(pc.list_value_length(lists).fill_null(0))
    )
