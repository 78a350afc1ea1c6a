"""Tests for graph algorithms on difficult inputs: chains, cycles, hubs and ties."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from forgepulse import schemas
from forgepulse.graph import communities, queries, related
from forgepulse.graph.communities import repo_communities
from forgepulse.graph.components import collaboration_components
from forgepulse.graph.forks import fork_lineage
from forgepulse.graph.influence import repo_influence_rank
from forgepulse.graph.links import human_contributions, links_from
from forgepulse.graph.related import nearest_repos
from forgepulse.graph.similar import similar_repos
from forgepulse.operators.skew import BROADCAST_ROWS_SETTING
from forgepulse.session import session_settings
from forgepulse.sources.extracts import activity_history
from forgepulse.storage import materialize
from tests.builders import make_activity, events, collect_sorted
from tests.compare import shared_data_dir


def make_push_activity(spark, edges):
    rows = ({"user_name": user, "repo_id": repo} for user, repo in edges)
    return make_activity(spark, *rows, type=schemas.PUSH)


def random_edges(
    seed: int, user_degrees: list[int], repos: int
) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    return [
        (f"user{n}", repo)
        for n, degree in enumerate(user_degrees)
        for repo in rng.sample(range(repos), degree)
    ]


def compute_expected_overlaps(edges) -> list[tuple]:
    users = defaultdict(set)
    for user, repo in edges:
        users[repo].add(user)
    return [
        (
            a,
            b,
            len(users[a] & users[b]),
            len(users[a] & users[b]) / len(users[a] | users[b]),
        )
        for a, b in itertools.permutations(sorted(users), 2)
    ]


def test_long_chain_forms_single_connected_component(spark):
    chain = [(f"user{n}", repo) for n in range(150) for repo in (n, n + 1)]
    edges = [*chain, ("loner", 999), ("tie[bot]", 999), ("tie[bot]", 0), (None, 998)]
    expected = [(repo, 0, 151, 150) for repo in range(151)] + [(999, 999, 1, 1)]
    assert (
        collect_sorted(collaboration_components(make_push_activity(spark, edges)))
        == expected
    )


def test_fork_lineage_resolves_deep_chains_but_not_cycles(spark):
    parents = {n + 1: n for n in range(70)} | {100: 101, 101: 102, 102: 100, 103: 100}
    rows = (
        {"repo": {"id": parent}, "payload": {"forkee": f'{{"id": {fork}}}'}}
        for fork, parent in [*parents.items(), (5, 60), (0, 0)]
    )
    expected = [
        (fork, parent, *((0, fork) if fork < 100 else (None, None)))
        for fork, parent in parents.items()
    ]
    assert (
        collect_sorted(fork_lineage(events(spark, *rows, type=schemas.FORK)))
        == expected
    )


@pytest.mark.parametrize("steps", [0, 3])
def test_influence_rank_matches_synchronous_pagerank(spark, steps):
    edges = random_edges(0, [9, 3, 2, 1, 1], repos=12)
    bidirectional_edges = edges + [(repo, user) for user, repo in edges]
    degree = Counter(src for src, _ in bidirectional_edges)
    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(steps):
        contributions = Counter()
        for src, dst in bidirectional_edges:
            contributions[dst] += scores[src] / degree[src]
        scores = {
            node: 0.15 / len(degree) + 0.85 * contributions[node] for node in degree
        }
    actual = dict(
        collect_sorted(
            repo_influence_rank(make_push_activity(spark, edges * 2), steps),
            "repo_id",
            "score",
        )
    )
    assert actual == pytest.approx({repo: scores[repo] for _, repo in edges})


@pytest.mark.parametrize(
    "reaches",
    [
        pytest.param([58] + [3] * 30, id="one prolific user"),
        pytest.param([55, 50, 40, 20, 9, 9, 8, 7] + [2] * 25, id="a few"),
        pytest.param([50, 50] + [6] * 80 + [1] * 5, id="two mask words"),
        pytest.param(
            [18] * 140, id="more than the mask has bits, all with different stars"
        ),
    ],
)
def test_nearest_repos_are_exact_with_high_degree_users(spark, monkeypatch, reaches):
    monkeypatch.setattr(related, "MASK_WORDS", 2)
    edges = random_edges(1, reaches, repos=60)
    expected = []
    for repo, pairs in itertools.groupby(
        compute_expected_overlaps(edges), key=lambda pair: pair[0]
    ):
        top_pairs = sorted(
            (pair for pair in pairs if pair[2] >= 2), key=lambda pair: -pair[2]
        )[:5]
        expected += [(repo, rank, *pair[1:]) for rank, pair in enumerate(top_pairs, 1)]
    edges_df = make_push_activity(spark, edges).select("user_name", "repo_id")
    assert collect_sorted(nearest_repos(edges_df, k=5, tile_rows=4)) == expected


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_repos_matches_brute_force(spark, threshold):
    edges = random_edges(2, [80, 60, 30, 30] + [8] * 12 + [1] * 20, repos=80)
    contributor_counts = Counter(repo for _, repo in edges)
    expected = [
        (a, b, shared_count, similarity)
        for a, b, shared_count, similarity in compute_expected_overlaps(edges)
        if a < b
        and similarity >= threshold
        and min(contributor_counts[a], contributor_counts[b]) >= 3
    ]
    assert expected
    assert (
        collect_sorted(similar_repos(make_push_activity(spark, edges), threshold))
        == expected
    )


def test_detects_planted_communities_connected_by_hub(spark):
    rng, hub = random.Random(4), 999
    edges = [("stranger", None), (None, 0)]
    for group, member in itertools.product(range(4), range(15)):
        repos = rng.sample(range(100 * group, 100 * group + 8), 5)
        edges += [(f"{group}-{member}", repo) for repo in [*repos, hub]]
    actual = dict(
        collect_sorted(
            repo_communities(make_push_activity(spark, edges)),
            "repo_id",
            "community_id",
        )
    )
    del actual[hub]
    assert actual == {
        100 * group + n: 100 * group for group in range(4) for n in range(8)
    }


def test_communities_have_high_modularity_on_shared_dataset(spark):
    data_dir = shared_data_dir("sf0.01")
    community_by_repo = dict(
        collect_sorted(
            queries.repo_communities(spark, data_dir), "repo_id", "community_id"
        )
    )
    edges = collect_sorted(human_contributions(activity_history(spark, data_dir)))
    volume = Counter(community_by_repo[repo] for _, repo in edges)
    modularity_sum = 0
    for _, user_edges in itertools.groupby(edges, key=lambda edge: edge[0]):
        edge_counts = Counter(community_by_repo[repo] for _, repo in user_edges)
        modularity_sum += max(
            n - edge_counts.total() * volume[c] / len(edges)
            for c, n in edge_counts.items()
        )
    assert modularity_sum / len(edges) > 0.85
    assert (
        max(Counter(community_by_repo.values()).values()) < len(community_by_repo) / 10
    )


def test_community_detection_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="still changing"):
        repo_communities(
            make_push_activity(spark, random_edges(5, [3] * 30, repos=30)), max_sweeps=1
        )


def test_empty_graph_has_no_communities(spark):
    assert repo_communities(make_push_activity(spark, [])).isEmpty()


def test_community_sweeps_avoid_broadcast_when_edges_exceed_threshold(
    spark, monkeypatch, capsys
):
    plans = []

    def capture_plan_and_materialize(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(communities, "materialize", capture_plan_and_materialize)
    edges = [("a", 1), ("a", 2), ("b", 3), ("b", 4)]
    with session_settings(spark, {BROADCAST_ROWS_SETTING: "3"}):
        actual = collect_sorted(
            repo_communities(make_push_activity(spark, edges)),
            "repo_id",
            "community_id",
        )
    assert actual == [(1, 1), (2, 1), (3, 3), (4, 3)]
    sweep_plans = [plan for plan in plans if "community" in plan]
    assert sweep_plans and not any("BroadcastExchange" in plan for plan in sweep_plans)


def test_edge_traversal_avoids_broadcast_join(spark, capsys):
    edges_df = human_contributions(make_push_activity(spark, [("a", 1), ("b", 1)]))
    with links_from(edges_df, "repo_id") as join_edges:
        join_edges(edges_df.select("repo_id").distinct()).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
