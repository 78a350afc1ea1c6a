"""Set similarity join that finds repositories with nearly the same contributors.

Uses prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008), which has no false negatives. A pair is matched only on its lowest-degree shared
contributor, and only if enough higher-degree ones remain on both sides to reach the threshold. An
account that contributes everywhere sorts last and so generates no candidates, whereas it would
skew the buckets of a MinHash scheme.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.graph.links import TILE_ROWS, degrees, tiled_join, user_repo_links
from forgepulse.operators.rows import with_position
from forgepulse.operators.skew import HotKeys, lookup_join, repartition_by_size
from forgepulse.schemas import CONTRIBUTION_TYPES
from forgepulse.storage import materialize

# Teams up to this size are collected into an array. Members of larger teams are matched by a join.
MAX_SMALL_TEAM_SIZE = 32
PAIR_COLUMNS = ("repo_id", "other_repo_id")


def similar_repos(
    activity: DataFrame, threshold: float = 0.5, min_users: int = 3
) -> DataFrame:
    """Find repository pairs whose contributor sets have a Jaccard similarity of at least `threshold`.

    Repositories with fewer than `min_users` contributors are excluded.
    """
    links = user_repo_links(activity, *CONTRIBUTION_TYPES)
    link_count = links.count()
    team_sizes = degrees(links, "repo_id", "team", at_least=min_users)
    links = materialize(lookup_join(links, team_sizes, ["repo_id"], at_most=link_count))
    users = degrees(links, "user_name", "reach", at_least=2)
    users = with_position(users, ["reach", "user_name"]).withColumnRenamed(
        "position", "user"
    )
    links = materialize(
        lookup_join(links, users, ["user_name"], at_most=link_count).drop("user_name")
    )

    prefixes = _prefixes(links, link_count, threshold)
    return (
        _small_team_pairs(links, prefixes, link_count, threshold)
        .unionByName(_large_team_pairs(links, prefixes, link_count, threshold))
        .withColumn("similarity", _jaccard(F.col("shared_users"), F.col("both_teams")))
        .where(F.col("similarity") >= threshold)
        .withColumns(
            {
                "repo_id": F.least(*PAIR_COLUMNS),
                "other_repo_id": F.greatest(*PAIR_COLUMNS),
            }
        )
        .drop("both_teams")
    )


def _prefixes(links: DataFrame, link_count: int, threshold: float) -> DataFrame:
    """Return the links with enough contributors `remaining` in degree order to reach the threshold.

    Contributors of equal degree are ranked together, which keeps a large team's window small.
    """
    degree_desc_window = Window.partitionBy("repo_id").orderBy(F.desc("reach"))
    remaining = F.col("remaining")
    team_size = F.col("team")
    prefix_degrees = (
        links.groupBy("repo_id", "team", "reach")
        .agg(F.sum(F.count("*")).over(degree_desc_window).alias("remaining"))
        .where(_jaccard(remaining, team_size + remaining) >= threshold)
    )
    prefixes = lookup_join(
        links, prefix_degrees, ["repo_id", "team", "reach"], at_most=link_count
    )
    return materialize(prefixes.drop("reach"))


def _small_team_pairs(
    links: DataFrame, prefixes: DataFrame, link_count: int, threshold: float
) -> DataFrame:
    """Count `shared_users` for candidate pairs of small teams by intersecting member arrays.

    A few bots can make thousands of small teams similar, so pairs can far outnumber the links.
    Each pair is kept only on its lowest-degree shared contributor, which deduplicates the pairs
    without shuffling or materializing them.
    """
    is_small_team = F.col("team") <= MAX_SMALL_TEAM_SIZE
    member_lists = (
        links.where(is_small_team)
        .groupBy("repo_id")
        .agg(F.collect_list("user").alias("members"))
    )
    small_prefixes = materialize(
        prefixes.where(is_small_team).join(member_lists, "repo_id")
    )
    # Wrap the intersection in a generator so it is evaluated once rather than per reference.
    intersection = F.explode(F.array(F.array_intersect("a.members", "b.members")))
    return (
        _join_prefixes(small_prefixes, small_prefixes, link_count, threshold)
        .select(
            "a.repo_id",
            "other_repo_id",
            "both_teams",
            "user",
            intersection.alias("common"),
        )
        .where(F.array_min("common") == F.col("user"))
        .select(
            *PAIR_COLUMNS,
            "both_teams",
            F.size("common").cast("bigint").alias("shared_users")
        )
    )


def _large_team_pairs(
    links: DataFrame, prefixes: DataFrame, link_count: int, threshold: float
) -> DataFrame:
    """Count `shared_users` for candidate pairs that include a large team.

    The smaller team's members are semi-joined against those of the larger team.
    """
    team_size = F.col("team")
    smaller, larger = (
        prefixes.where(team_size > factor * MAX_SMALL_TEAM_SIZE)
        for factor in (threshold, 1)
    )
    matches = _join_prefixes(smaller, larger, link_count, threshold)
    matches = materialize(
        matches.select("a.repo_id", "other_repo_id", "both_teams", "a.team")
    )
    candidates = materialize(
        repartition_by_size(matches, matches.count(), *PAIR_COLUMNS).distinct()
    )
    (probe_count,) = candidates.agg(F.zeroifnull(F.sum("team"))).first()

    members = links.select("repo_id", "user")
    join_keys = ["other_repo_id", "user"]
    probe_members = members.where(team_size > threshold * MAX_SMALL_TEAM_SIZE)
    hot_keys = HotKeys(probe_members, ["repo_id"])
    candidates = repartition_by_size(
        hot_keys.replicate(candidates), probe_count, *hot_keys.salted_keys
    )
    probes = repartition_by_size(
        hot_keys.scatter(probe_members).join(candidates, hot_keys.salted_keys),
        probe_count,
        *join_keys
    )
    shared_members = probes.join(
        members.where(team_size > MAX_SMALL_TEAM_SIZE).toDF(*join_keys),
        join_keys,
        "semi",
    )
    shared_users = F.count("*").alias("shared_users")
    return (
        repartition_by_size(shared_members, probe_count, *PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS, "both_teams")
        .agg(shared_users)
    )


def _join_prefixes(
    smaller: DataFrame, larger: DataFrame, link_count: int, threshold: float
) -> DataFrame:
    """Join prefixes on `user`, keeping pairs that could reach the threshold.

    The smaller team is aliased as `a` and the larger as `b`.
    """
    repo_counts = materialize(degrees(larger, "user", "rivals"))
    smaller = smaller.where(
        _jaccard(F.col("remaining"), 2 * F.col("team")) >= threshold
    )
    smaller, larger = (
        lookup_join(df, repo_counts, ["user"]) for df in (smaller, larger)
    )
    (replicated_rows,) = smaller.agg(
        F.zeroifnull(F.sum(F.ceil(F.col("rivals") / TILE_ROWS)))
    ).first()
    size_sum = F.col("a.team") + F.col("b.team")
    return (
        tiled_join(
            smaller,
            larger,
            "user",
            "rivals",
            TILE_ROWS,
            tiled_rows=replicated_rows + link_count,
        )
        .withColumns({"other_repo_id": F.col("b.repo_id"), "both_teams": size_sum})
        .where(F.array("a.team", "a.repo_id") < F.array("b.team", "b.repo_id"))
        .where(_jaccard(F.least("a.remaining", "b.remaining"), size_sum) >= threshold)
    )


def _jaccard(intersection_size: Column, size_sum: Column) -> Column:
    return intersection_size / (size_sum - intersection_size)
