"""Exact Jaccard similarity self-join on documents' word n-gram sets, using prefix trees.

All sets are sorted in one global order, rare n-grams first, so two similar sets must share a token
in their short prefixes. Sets that share a token are grouped under the first document containing it,
so a set is shuffled once per candidate group rather than once per token. Each group is joined using
tries of bounded size. Documents with identical sets are deduplicated to one representative.

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one n-gram yields a
single shingle; a null or blank text yields an empty set, which matches nothing. See
`deduplicate_documents` for how ids and other columns are handled.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.graph.components import connected_components, relabel
from forgepulse.llm.arrays import (
    Ragged,
    hash_ngrams,
    mix64,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from forgepulse.llm.corpus import checkpoint_to_storage, deduplicate_documents
from forgepulse.llm.prefix_tree import similar_sets
from forgepulse.llm.tasks import (
    Batches,
    map_each_slice,
    map_slices,
    group_consecutive_rows,
)
from forgepulse.llm.tiles import (
    split_into_tiles,
    exact_threshold,
    build_outlier_tiles,
    flag_outliers,
)
from forgepulse.llm.words import hash_words, split_words
from forgepulse.operators.skew import (
    lookup_join,
    apply_bloom_filter,
    get_shuffle_partitions,
)
from forgepulse.storage import materialize, release_snapshots

# Tokens sort by their high bits: 4 for the n-gram's frequency level, then 5 for how short it is.
LEVEL_SHIFT, BREVITY_SHIFT = 60, 55
# Corpus n-grams are counted in a hashed sketch with this many cells, aggregated by stripe.
COUNT_CELLS, STRIPES = 2**22, 256
# Approximate number of tokens per side of a tile. Each set counts as at least MIN_SET_TOKENS.
TILE_TOKENS, MIN_SET_TOKENS = 2**18, 2**10
# Identical sets are detected by their size and two 64-bit digests.
DIGEST_COLUMNS = ["n_shingles", "digest", "check"]

SET_SCHEMA = "doc_id bigint, n_shingles bigint, digest bigint, check bigint, prefix array<bigint>"
EDGE_SCHEMA = "node bigint, neighbour bigint"


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's set size `n_shingles` and the minimum `doc_id` in its component."""
    join = _JaccardJoin(docs, words, threshold)
    first_pass = materialize(
        split_into_tiles(join.members, TILE_TOKENS).withColumn("component", F.col("id"))
    )
    edges = checkpoint_to_storage(join.run(first_pass, _spanning_links, EDGE_SCHEMA))
    labels = connected_components(edges)
    split_groups = first_pass.where("tiles > 1")
    if not split_groups.isEmpty():
        unresolved = flag_outliers(
            split_groups.select(join.members.columns).distinct(), labels
        )
        new_edges = join.run(
            build_outlier_tiles(unresolved, TILE_TOKENS), _spanning_links, EDGE_SCHEMA
        )
        labels = connected_components(new_edges.union(labels))

    n_labels = labels.count()
    min_ids = materialize(
        labels.groupBy("label").agg(F.min("node")).toDF("node", "label")
    )
    groups = join.membership.withColumnRenamed("representative", "component_id")
    return relabel(
        relabel(groups, "component_id", labels, n_labels),
        "component_id",
        min_ids,
        n_labels,
    )


def similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct similar pairs of representatives and each document's `representative`.

    The pair count is quadratic in near-duplicate group size; `near_duplicate_groups` avoids that.
    """
    join = _JaccardJoin(docs, words, threshold)
    members = join.members.withColumns(
        {"is_stray": F.lit(True), "component": F.col("id")}
    )
    schema = "doc_id bigint, other_id bigint, similarity double"
    pairs = join.run(build_outlier_tiles(members, TILE_TOKENS), _all_links, schema)
    return pairs.distinct(), join.membership


class _JaccardJoin:
    """Builds a corpus's sorted n-gram sets and joins them within candidate groups."""

    def __init__(self, docs: DataFrame, words: int, threshold: float):
        docs = deduplicate_documents(docs)
        self.threshold = exact_threshold(threshold)
        levels = docs.sparkSession.sparkContext.broadcast(
            _frequency_levels(docs, words)
        )
        self.sets_of = partial(_ordered_sets, words, levels)
        compute_signatures = partial(
            _compute_set_signatures, self.sets_of, self.threshold
        )
        sets = checkpoint_to_storage(
            map_each_slice(docs, compute_signatures, SET_SCHEMA)
        )
        self.membership = materialize(_assign_representatives(sets))
        duplicate_ids = self.membership.where("doc_id != representative").select(
            "doc_id"
        )
        distinct_sets = lookup_join(sets, duplicate_ids, ["doc_id"], "anti")
        self.members = checkpoint_to_storage(
            _candidate_groups(distinct_sets, self.threshold)
        )
        release_snapshots(sets)
        texts = docs.withColumnRenamed("doc_id", "id")
        self.texts = apply_bloom_filter(texts, self.members, ["id"])

    def run(self, tiles: DataFrame, report: Callable, schema: str) -> DataFrame:
        """Join each tile and convert its matches to output rows with `report`."""
        rows = (
            tiles.join(self.texts, "id")
            .select("group", "tile", "component", "probe", "target", "text")
            .repartition(get_shuffle_partitions(tiles.sparkSession), "group", "tile")
            .sortWithinPartitions("group", "tile")
        )
        return map_slices(
            rows, partial(_join_tiles, self.sets_of, self.threshold, report), schema
        )


def _shingles(texts: pa.Array, n: int) -> Ragged:
    """Encode each text's n-grams as tokens, without the frequency level bits.

    Longer n-grams sort first because they tend to be rare.
    """
    words, vocabulary = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.lengths - n + 1, np.minimum(words.lengths, 1))
    padded = np.insert(
        words.values, np.repeat(words.offsets[1:], n - 1), len(vocabulary)
    )
    starts = concat_ranges(words.offsets[:-1] + (n - 1) * np.arange(len(words)), counts)
    hashes = hash_ngrams(
        np.append(hash_words(vocabulary), np.uint64(0))[padded], starts, n
    )
    offsets = lengths_to_offsets(
        np.append(to_numpy(pc.binary_length(vocabulary)), 0)[padded]
    )
    brevity = np.maximum(
        31 - 2 * (offsets[n:][starts] - offsets[starts]) // n, 0
    ).astype(np.uint64)
    return Ragged(
        brevity << BREVITY_SHIFT | hashes >> (64 - BREVITY_SHIFT),
        lengths_to_offsets(counts),
    )


def _sketch_cells(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (COUNT_CELLS - 1)


def _frequency_levels(docs: DataFrame, n: int) -> np.ndarray:
    """Return how far each sketch cell's corpus-wide count exceeds the noise floor, on a log scale.

    Any n-gram ordering gives the same edges. This one keeps boilerplate out of the prefixes.
    """

    def count_ngrams(batches: Batches) -> Iterator[tuple]:
        counts = np.zeros(COUNT_CELLS, np.uint32)
        for batch in batches:
            np.add.at(
                counts, _sketch_cells(_shingles(batch["text"], n).values), np.uint32(1)
            )
        stripes = counts.reshape(STRIPES, -1)
        nonempty = np.flatnonzero(stripes.any(axis=1))
        yield nonempty, [
            zstandard.compress(stripes[stripe].tobytes(), 1) for stripe in nonempty
        ]

    def sum_stripes(batches: Batches) -> Iterator[tuple]:
        for chunks in group_consecutive_rows(batches, ["stripe"]):
            total = np.zeros(COUNT_CELLS // STRIPES)
            for chunk in chunks:
                for counts in chunk["counts"].to_pylist():
                    total += np.frombuffer(zstandard.decompress(counts), np.uint32)
            yield chunk["stripe"][:1], [total.astype(np.float32).tobytes()]

    schema = "stripe int, counts binary"
    stripes = map_slices(docs.select("text"), count_ngrams, schema).repartition(
        "stripe"
    )
    counts = np.zeros((STRIPES, COUNT_CELLS // STRIPES), np.float32)
    totals = map_slices(stripes.sortWithinPartitions("stripe"), sum_stripes, schema)
    for stripe, total in totals.collect():
        counts[stripe] = np.frombuffer(total, np.float32)
    median_count = np.median(counts)
    excess = (counts.ravel() - median_count) / max(4 * np.sqrt(median_count), 1)
    return np.minimum(np.ceil(np.log2(np.maximum(excess, 1))), 15).astype(np.uint8)


def _ordered_sets(n: int, levels: Broadcast, texts: pa.Array) -> Ragged:
    sets = _shingles(texts, n)
    sets.values[:] |= (
        levels.value[_sketch_cells(sets.values)].astype(np.uint64) << LEVEL_SHIFT
    )
    for tokens in sets:
        tokens.sort()
    return sets.where(run_start_mask(sets.values, sets.owners))


def _required_prefix_overlap(slack: np.ndarray | Column) -> np.ndarray | Column:
    """Return how far a prefix extends beyond the `slack` tokens that a similar set may lack.

    That many of its tokens must also appear in the other set's prefix. An overlap of one would
    find every pair, but in a large corpus each text shares a token by chance. Requiring a fixed
    fraction filters out those chance matches.
    """
    return (slack - slack % 4) / 4 + 2


def _compute_set_signatures(
    sets_of: Callable, threshold: Fraction, batch: pa.RecordBatch
) -> tuple:
    sets = sets_of(batch["text"])
    numerator, denominator = threshold.as_integer_ratio()
    sizes = sets.lengths
    slack = sizes * (denominator - numerator) // denominator
    lengths = np.minimum(slack + _required_prefix_overlap(slack), sizes).astype(
        np.int64
    )
    prefixes = Ragged(
        sets.values[concat_ranges(sets.offsets[:-1], lengths)],
        lengths_to_offsets(lengths),
    )
    digest, checksum = (
        sets.with_values(mix64(values)).sums() for values in (sets.values, ~sets.values)
    )
    return batch["doc_id"], sizes, digest, checksum, prefixes.to_lists()


def _assign_representatives(sets: DataFrame) -> DataFrame:
    duplicates = materialize(
        sets.where("n_shingles > 0")
        .groupBy(*DIGEST_COLUMNS)
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup_join(sets.drop("prefix"), duplicates, DIGEST_COLUMNS, "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("representative")
    )


def _shared_prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return tokens that could be a pair's first common token, for sets with enough overlap."""
    tokens = sets.select(
        F.col("doc_id").alias("id"),
        "n_shingles",
        F.posexplode("prefix").alias("place", "token"),
    )
    shared = checkpoint_to_storage(
        tokens.groupBy("token").count().where("count > 1").drop("count")
    )
    numerator, denominator = threshold.as_integer_ratio()

    def compute_slack(size: Column) -> Column:
        return F.call_function(
            "div", size * (denominator - numerator), F.lit(denominator)
        )

    size = F.col("n_shingles")
    min_match_size = size - compute_slack(size)
    min_overlap = F.least(
        _required_prefix_overlap(compute_slack(min_match_size)), min_match_size
    )
    return (
        apply_bloom_filter(tokens, shared, ["token"])
        .join(shared, "token")
        .withColumn("shared", F.count("*").over(Window.partitionBy("id")))
        .where(
            (F.col("shared") >= min_overlap) & (F.col("place") <= compute_slack(size))
        )
    )


def _candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build candidate groups such that every similar pair shares at least one group.

    A similar pair's first common token occurs early in the smaller set's prefix, and the larger
    set is in the same size class or the next. Without these position and length filters, a long
    text would be shuffled to the group of every short text that shares a phrase with it.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size = F.col("n_shingles")
    size_class = F.floor(F.log(size) / (math.log(1 / threshold) + 1e-6))
    is_early = F.col("place") * F.lit(numerator + denominator).cast(
        "bigint"
    ) <= size * (denominator - numerator)
    postings = checkpoint_to_storage(_shared_prefix_tokens(sets, threshold))
    postings = postings.withColumn(
        "class", F.explode(F.array(size_class, size_class - 1))
    )
    is_anchor = is_early & (F.col("class") == size_class)
    token_groups = materialize(
        postings.groupBy("token", "class")
        .agg(
            F.min(F.when(is_anchor, F.col("id"))).alias("group"),
            F.max(F.when(is_anchor, size)).alias("largest"),
            F.count("*").alias("holders"),
        )
        .where("holders > 1 AND group IS NOT NULL")
    )
    members = materialize(
        postings.join(token_groups, ["token", "class"])
        .where(size * numerator <= F.col("largest") * denominator)
        .select("group", "id", F.greatest(size, F.lit(MIN_SET_TOKENS)).alias("weight"))
        .distinct()
    )
    groups_with_candidates = materialize(
        members.where("id != group").select("group").distinct()
    )
    return members.join(groups_with_candidates, "group", "semi")


def _join_tiles(
    sets_of: Callable, threshold: Fraction, report: Callable, batches: Batches
) -> Iterator[list]:
    def with_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "set", sets_of(batch["text"]).to_binary()
        )

    def join_tile(chunks: Batches) -> Iterator[tuple]:
        tile = pa.concat_batches(chunks)
        sets = Ragged.from_binary(tile["set"], np.uint64)
        matches = similar_sets(
            sets, to_numpy(tile["probe"]), to_numpy(tile["target"]), threshold
        )
        return report(to_numpy(tile["component"]), sets.lengths, matches)

    tiles = group_consecutive_rows(map(with_sets, batches), ["group", "tile"])
    for rows in itertools.batched(
        itertools.chain.from_iterable(map(join_tile, tiles)), 10_000
    ):
        yield list(zip(*rows))


def _spanning_links(
    components: np.ndarray, _: np.ndarray, matches: Iterator
) -> Iterator[tuple]:
    """Yield only edges that merge two components, so a tile emits fewer edges than members."""
    components = components.copy()
    for target, probes, _ in matches:
        target_component = int(components[target])
        for probe_component in set(components[probes].tolist()) - {target_component}:
            components[components == probe_component] = target_component
            yield target_component, probe_component


def _all_links(
    ids: np.ndarray, sizes: np.ndarray, matches: Iterator
) -> Iterator[tuple]:
    for target, probes, overlaps in matches:
        endpoints = np.minimum(ids[probes], ids[target]), np.maximum(
            ids[probes], ids[target]
        )
        yield from zip(
            *endpoints, overlaps / (sizes[target] + sizes[probes] - overlaps)
        )
