"""Exact nearest-neighbour search for repositories by shared stargazers, with no users excluded.

A self-join on user is quadratic for accounts that have starred a large share of all repositories.
The highest-degree users are therefore left out of the self-join and encoded in a bitmask on each
repository. Their contribution to a pair's count is the popcount of the AND of its two masks.
Pairs that share only high-degree users are evaluated only if they could still enter the top k.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.links import (
    TILE_ROWS,
    explode_both_directions,
    degrees,
    tiled_join,
    user_repo_links,
)
from forgepulse.operators.rows import create_literal_table, top_k
from forgepulse.operators.skew import lookup_join, skew_join
from forgepulse.schemas import STAR
from forgepulse.storage import materialize

# Maximum 64-bit words per bitmask. Any user that does not fit has under 0.1% of all stars.
MASK_WORDS = 16
# Repositories with more higher-degree stargazers than this share a bucket in candidate pruning.
MAX_LEVEL = 63
# For a given high-degree user (bit index `place`), repositories are equivalent if they have the
# same mask of higher-degree stargazers (`busier`).
MASK_PATTERN_COLUMNS = ["place", "busier"]


def related_repos(activity: DataFrame, k: int = 5) -> DataFrame:
    """Return each repository's top `k` neighbours by shared stargazers, with at least two shared."""
    return nearest_repos(user_repo_links(activity, STAR), k)


def nearest_repos(links: DataFrame, k: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Rank each repository's top `k` neighbours by `shared_users` and add Jaccard `similarity`."""
    link_count = links.count()
    users = materialize(degrees(links, "user_name", "reach", at_least=2))
    high_degree_users = users.where(F.col("reach") > tile_rows).orderBy(
        F.desc("reach"), "user_name"
    )
    mask_users = [
        user.user_name for user in high_degree_users.limit(64 * MASK_WORDS).collect()
    ]
    bit_indexes = create_literal_table(
        links.sparkSession, enumerate(mask_users), "place int, user_name string"
    )
    words = range(max(len(mask_users) - 1, 0) // 64 + 1)
    mask = F.array(
        *(
            F.expr(f"bit_or(if(place div 64 = {w}, shiftleft(1L, place), 0))")
            for w in words
        )
    )
    links = links.join(F.broadcast(bit_indexes), "user_name", "left")
    repos = links.groupBy("repo_id").agg(F.count("*").alias("fans"), mask.alias("mask"))
    links = lookup_join(links, repos.where("fans > 1"), ["repo_id"], at_most=link_count)
    links = materialize(lookup_join(links, users, ["user_name"], at_most=link_count))

    def select_top_neighbours(pairs: DataFrame) -> DataFrame:
        return top_k(pairs, k, ["repo_id"], [F.desc("shared_users"), "related_repo_id"])

    def merge_candidates(nearest: DataFrame, candidates: DataFrame) -> DataFrame:
        # If both methods find a pair, keep the larger count: the low-degree join has the full one.
        return select_top_neighbours(
            nearest.drop("rank")
            .unionByName(_count_pairs_via_masks(candidates, words))
            .groupBy("repo_id", "related_repo_id", "all_fans")
            .agg(F.max("shared_users").alias("shared_users"))
        )

    nearest = select_top_neighbours(
        _count_pairs_via_low_degree_users(
            links.where("place IS NULL"), words, tile_rows
        )
    )
    if len(mask_users) > 1:
        stars = _with_higher_degree_mask(links.where("place IS NOT NULL"), words)
        nearest = materialize(
            merge_candidates(nearest, _initial_candidates(stars, tile_rows))
        )
        lower_bounds = nearest.where(F.col("rank") == k).selectExpr(
            "repo_id", "shared_users AS floor"
        )
        nearest = merge_candidates(
            nearest, _remaining_candidates(stars, lower_bounds, words, k, tile_rows)
        )
    similarity = F.col("shared_users") / (F.col("all_fans") - F.col("shared_users"))
    return nearest.select(
        "repo_id",
        "rank",
        "related_repo_id",
        "shared_users",
        similarity.alias("similarity"),
    )


def _count_common_bits(left_col: str, right_col: str, words: range) -> Column:
    return F.expr(
        " + ".join(
            f"bit_count({left_col}[{word}] & {right_col}[{word}])" for word in words
        )
    )


def _count_pairs_via_low_degree_users(
    links: DataFrame, words: range, tile_rows: int
) -> DataFrame:
    """Count all shared users for pairs that share at least two, including a low-degree user."""
    return (
        tiled_join(links, links, "user_name", "reach", tile_rows)
        .where(F.col("a.repo_id") < F.col("b.repo_id"))
        .groupBy(
            "a.repo_id",
            F.col("b.repo_id").alias("related_repo_id"),
            (F.col("a.fans") + F.col("b.fans")).alias("all_fans"),
            _count_common_bits("a.mask", "b.mask", words).alias("prolific"),
        )
        .agg(F.count("*").alias("ordinary"))
        .withColumn("shared_users", F.col("ordinary") + F.col("prolific"))
        .where("shared_users > 1")
        .select(
            explode_both_directions("repo_id", "related_repo_id"),
            "all_fans",
            "shared_users",
        )
    )


def _with_higher_degree_mask(stars: DataFrame, words: range) -> DataFrame:
    """Add the mask (`busier`) and count (`level`) of the repository's higher-degree stargazers.

    Rows with no stargazer ranked above their own user are dropped.
    """

    def keep_lower_bits(word: int) -> Column:
        partial_mask = f"if(place div 64 = {word}, ~shiftleft(-1L, place), 0)"
        return F.expr(f"mask[{word}] & if(place div 64 > {word}, -1, {partial_mask})")

    stars = stars.withColumn("busier", F.array(*map(keep_lower_bits, words)))
    return stars.withColumn(
        "level", _count_common_bits("busier", "busier", words)
    ).where("level > 0")


def _initial_candidates(stars: DataFrame, limit: int) -> DataFrame:
    """Pair each repository with the top repositories, by `level`, of its lowest-degree mask user."""
    top_repos = top_k(stars, limit, ["place"], [F.desc("level"), "repo_id"])
    top_repos = top_repos.select(
        "place", F.struct("repo_id", "fans", "mask").alias("other")
    )
    lowest_degree_stars = top_k(stars, 1, ["repo_id"], [F.desc("place")])
    return lookup_join(
        lowest_degree_stars, top_repos, ["place"], at_most=64 * MASK_WORDS * limit
    )


def _remaining_candidates(
    stars: DataFrame, lower_bounds: DataFrame, words: range, k: int, tile_rows: int
) -> DataFrame:
    """Find candidates that could reach a repository's `floor` through high-degree users alone.

    A pair is matched on its lowest-degree shared user, where both sides need enough higher-degree
    stargazers. Repositories with the same mask pattern are interchangeable for that user, so the
    join compares patterns instead. Ties go to the `k + 1` lowest IDs per pattern; the extra one
    allows for a self-match.
    """
    min_overlap = (F.coalesce("floor", F.lit(2)) - 1).alias("needed")
    eligible_stars = (
        stars.join(lower_bounds, "repo_id", "left")
        .select("*", min_overlap)
        .where("level >= needed")
    )
    eligible_stars = materialize(eligible_stars)

    def bucket_id(level: Column) -> Column:
        return F.col("place") * (MAX_LEVEL + 1) + F.least(level, F.lit(MAX_LEVEL)).cast(
            "int"
        )

    representatives = top_k(stars, k + 1, MASK_PATTERN_COLUMNS, ["repo_id"]).withColumn(
        "shelf", bucket_id(F.col("level"))
    )
    representatives = materialize(representatives)
    probes = eligible_stars.groupBy(*MASK_PATTERN_COLUMNS).agg(
        F.min("needed").alias("needed")
    )
    probe_buckets = F.sequence(bucket_id(F.col("needed")), bucket_id(F.col("place")))
    probes = probes.withColumn("shelf", F.explode(probe_buckets))
    bucket_sizes = degrees(representatives, "shelf", "size")
    max_buckets = 64 * MASK_WORDS * (MAX_LEVEL + 1)
    probes, representatives = (
        lookup_join(df, bucket_sizes, ["shelf"], at_most=max_buckets)
        for df in (probes, representatives)
    )
    matches = (
        tiled_join(probes, representatives, "shelf", "size", tile_rows)
        .withColumn("common", _count_common_bits("a.busier", "b.busier", words))
        .where("common >= needed")
        .select(
            "a.place",
            "a.busier",
            "common",
            F.struct("b.repo_id", "b.fans", "b.mask").alias("other"),
        )
    )
    top_matches = top_k(
        matches, k + 1, MASK_PATTERN_COLUMNS, [F.desc("common"), "other.repo_id"]
    )
    return skew_join(
        eligible_stars,
        top_matches.select(*MASK_PATTERN_COLUMNS, "other"),
        MASK_PATTERN_COLUMNS,
    )


def _count_pairs_via_masks(candidates: DataFrame, words: range) -> DataFrame:
    pairs = candidates.where(F.col("repo_id") != F.col("other.repo_id")).select(
        "repo_id",
        F.col("other.repo_id").alias("related_repo_id"),
        (F.col("fans") + F.col("other.fans")).alias("all_fans"),
        _count_common_bits("mask", "other.mask", words).alias("shared_users"),
    )
    return pairs.where("shared_users > 1")
