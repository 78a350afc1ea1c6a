"""Exact and near-duplicate line removal, using only built-in SQL functions.

Lines that share a MinHash band are candidate pairs, verified by exact Jaccard similarity. A
distributed union-find over the verified edges finds the connected components, and one line is kept
per component. A line's `id` is a 64-bit hash of its text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.graph.components import connected_components, relabel
from forgepulse.llm.columns import let
from forgepulse.llm.corpus import (
    WHITESPACE,
    checkpoint_to_storage,
    deduplicate_documents,
)
from forgepulse.llm.line_similarity import LineSimilarity
from forgepulse.llm.tiles import build_outlier_tiles, flag_outliers
from forgepulse.operators.skew import (
    lookup_join,
    apply_bloom_filter,
    get_shuffle_partitions,
)
from forgepulse.storage import materialize, release_snapshots

# Approximate number of lines per side of a tile.
TILE_LINES = 1024
# If any outlier's bucket exceeds half a tile, first compare outliers with a sample about this size.
INITIAL_SAMPLE_LINES = 8
# Per-round multiplier for both the sample size and the bucket size that triggers sampling.
SAMPLE_GROWTH_FACTOR = 8


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each document's deduplicated `text`, original `n_lines` and `n_removed`.

    In each connected component of similar lines, the first by `doc_id` and position is kept. Lines
    are trimmed before comparison, and a line shorter than a shingle only matches exact duplicates.
    Blank lines are always kept. A null text stays null and has no lines. See
    `deduplicate_documents` for how ids and other columns are handled.
    """
    docs = deduplicate_documents(docs)
    occurrences = _line_occurrences(docs)
    signatures = checkpoint_to_storage(similarity.band_keys(occurrences))
    duplicate_counts = materialize(
        signatures.where("copies > 1").select("id", "copies")
    )
    buckets = checkpoint_to_storage(_shared_buckets(signatures))
    release_snapshots(signatures)

    candidate_ids = buckets.select("id").union(duplicate_counts.select("id"))
    candidates = materialize(apply_bloom_filter(occurrences, candidate_ids, ["id"]))
    texts = materialize(
        apply_bloom_filter(candidates, buckets, ["id"]).select("id", "line").distinct()
    )
    labels = _cluster_lines(buckets, duplicate_counts, texts, similarity)
    removals = checkpoint_to_storage(
        _duplicate_line_numbers(candidates.drop("line"), labels)
    )
    release_snapshots(buckets, duplicate_counts, candidates, texts, labels)
    return _remove_lines(docs, removals)


def _line_occurrences(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    # Trimming decodes the whole line, so skip it when the first and last bytes are both above 0x20.
    boundary_bytes = (
        F.substring(F.col("line").cast("binary"), pos, 1) for pos in (1, -1)
    )
    already_trimmed = F.when(F.least(*boundary_bytes) > b" ", F.col("line"))
    trimmed = already_trimmed.otherwise(F.btrim("line", F.lit(WHITESPACE)))
    lines = lines.withColumn("line", trimmed).where("line != ''")
    return lines.withColumn("id", F.xxhash64("line"))


def _shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket with multiple lines, and its size as `count`."""
    band_keys = signatures.select(F.explode("keys").alias("group"), "id")
    shared_keys = checkpoint_to_storage(
        band_keys.groupBy("group").count().where("count > 1")
    )
    return apply_bloom_filter(band_keys, shared_keys, ["group"]).join(
        shared_keys, "group"
    )


def _cluster_lines(
    buckets: DataFrame,
    duplicate_counts: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Assign each matched line the `label` an all-pairs comparison within buckets would give.

    Each line is first compared with its pivot. In buckets that still span multiple components,
    outliers are then compared with the rest of the bucket. If any such bucket is large, rounds
    against progressively larger samples run first. These connect the outliers that match many
    members, so the number of edges left to find per outlier does not grow with the bucket size.
    """
    sketches = checkpoint_to_storage(similarity.outlines(texts))
    singletons = sketches.withColumn("component", F.col("id"))
    non_pivots = materialize(
        _select_pivots(buckets, duplicate_counts)
        .where("id != pivot")
        .join(singletons, "id")
    )
    pivot_pairs = non_pivots.alias("a").join(
        singletons.alias("b"), F.expr("a.pivot = b.id")
    )
    labels = connected_components(
        _cluster_verified_pairs(pivot_pairs, texts, similarity)
    )

    columns = ("group", "id", "count", F.lit(1).alias("weight"))
    unresolved = flag_outliers(buckets.select(*columns), labels)
    scale = 1
    while True:
        (max_bucket_size,) = unresolved.agg(F.zeroifnull(F.max("count"))).first()
        should_sample = 2 * max_bucket_size > scale * TILE_LINES
        tiles = (
            _sample_tiles(unresolved, scale * INITIAL_SAMPLE_LINES)
            if should_sample
            else _exhaustive_tiles(unresolved)
        )
        edges = _cluster_verified_pairs(
            _candidate_pairs(tiles.join(sketches, "id")), texts, similarity
        )
        labels = _merge_labels(labels, connected_components(edges))
        if not should_sample:
            release_snapshots(unresolved)
            return labels
        previous = unresolved
        unresolved = flag_outliers(unresolved.select(*columns), labels)
        release_snapshots(previous)
        scale *= SAMPLE_GROWTH_FACTOR


def _select_pivots(buckets: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Select each line's pivot: the likely original among the members of its buckets.

    Members are ranked by the total size of their buckets plus their duplicate count.
    """
    score = F.sum("count").over(Window.partitionBy("id")) + F.zeroifnull("copies")
    tie_break = F.pmod("id", F.lit(2**20)) / 2**20
    ranked = buckets.join(duplicate_counts, "id", "left").withColumn(
        "rank", score + tie_break
    )
    bucket_pivots = ranked.groupBy("group").agg(F.max_by("id", "rank"), F.max("rank"))
    candidates = buckets.join(
        materialize(bucket_pivots.toDF("group", "best", "rank")), "group"
    )
    return candidates.groupBy("id").agg(F.max_by("best", "rank").alias("pivot"))


def _sample_tiles(members: DataFrame, sample_size: int) -> DataFrame:
    """Partition the outliers of each group larger than `sample_size` across tiles.

    The same sample of about `sample_size` members is replicated to every tile in the group.
    """
    members = members.where(F.col("count") > sample_size).withColumn(
        "groups", F.array("group")
    )
    is_sampled = (
        F.pmod(F.xxhash64("group", "id", F.lit(sample_size)), "count") < sample_size
    )
    n_tiles = F.ceil(F.col("count") / TILE_LINES)
    probe_tile = F.pmod("id", n_tiles)
    tile_ids = F.when(is_sampled, F.sequence(F.lit(0), n_tiles - 1)).otherwise(
        F.array(probe_tile)
    )
    tiles = members.where(is_sampled | F.col("is_stray")).withColumn(
        "tile", F.explode(tile_ids)
    )
    is_probe = F.col("is_stray") & (F.col("tile") == probe_tile)
    return tiles.withColumns({"probe": is_probe, "target": is_sampled})


def _exhaustive_tiles(members: DataFrame) -> DataFrame:
    groups = F.collect_list("group").over(Window.partitionBy("id"))
    return build_outlier_tiles(members.withColumn("groups", groups), TILE_LINES)


def _candidate_pairs(tiles: DataFrame) -> DataFrame:
    """Join probes to targets within each tile, pairing lines only in their lowest shared group.

    The partition count is explicit, or Spark would coalesce partitions based on the small input.
    """
    n_partitions = get_shuffle_partitions(tiles.sparkSession)
    a, b = (
        tiles.where(side).repartition(n_partitions, "group", "tile")
        for side in ("probe", "target")
    )
    join_condition = F.expr("""
        a.group = b.group AND a.tile = b.tile
        AND a.component != b.component AND (NOT b.is_stray OR a.id < b.id)
        AND a.group = array_min(array_intersect(a.groups, b.groups))
    """)
    return a.alias("a").join(b.alias("b").hint("merge"), join_condition)


def _cluster_verified_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return component edges for line pairs (`a`, `b`) that pass the exact similarity check."""
    pairs = pairs.where(similarity.may_hold("a", "b")).selectExpr(
        "a.id AS one",
        "b.id AS other",
        "a.component AS node",
        "b.component AS neighbour",
        "a.size + b.size AS total",
    )
    pairs = materialize(pairs).distinct()
    for side in ("other", "one"):
        pairs = pairs.join(texts.toDF(side, f"{side}_line"), side)
    pairs = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "one", "other"
    )
    sets = F.struct(
        *(similarity.shingles(f"{side}_line").alias(side) for side in ("one", "other"))
    )
    # The generator stops Spark from collapsing the intersection into the interpreted lambdas.
    shingled = pairs.select("node", "neighbour", "total", F.inline(F.array(sets)))
    is_similar = similarity.holds(
        F.size(F.array_intersect("one", "other")), F.col("total")
    )
    return shingled.where(is_similar).select("node", "neighbour")


def _merge_labels(labels: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply `updates` to `labels`, relabelling merged components and adding newly matched lines."""
    relabelled = relabel(labels, "label", updates, updates.count())
    merged = materialize(relabelled.union(updates.join(labels, "node", "anti")))
    release_snapshots(labels, updates)
    return merged


def _duplicate_line_numbers(occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's line numbers that are not the first occurrence in their component."""
    occurrences = relabel(occurrences, "id", labels, labels.count())
    first_occurrences = occurrences.groupBy("id").agg(
        F.min(F.struct("doc_id", "number")).alias("first")
    )
    first_occurrences = first_occurrences.select(
        "first.doc_id", F.col("first.number").alias("kept")
    )
    removed = F.array_except(F.collect_list("number"), F.collect_list("kept")).alias(
        "removed"
    )
    combined = occurrences.unionByName(first_occurrences, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(removed).where(F.size("removed") > 0)


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda number: lines[number]), "\n"
        )

    # Estimate the lookup size in rows, counting eight line numbers as one narrow row.
    (estimated_rows,) = removals.agg(
        F.zeroifnull(F.sum(1 + F.size("removed") / 8))
    ).first()
    lines = F.split("text", "\n")
    n_removed = F.zeroifnull(F.array_size("removed"))
    return lookup_join(
        docs, removals, ["doc_id"], "left", at_most=estimated_rows
    ).select(
        "doc_id",
        F.when(n_removed > 0, let(lines, rebuild_text))
        .otherwise(F.col("text"))
        .alias("text"),
        F.zeroifnull(F.array_size(lines)).cast("bigint").alias("n_lines"),
        n_removed.cast("bigint").alias("n_removed"),
    )
