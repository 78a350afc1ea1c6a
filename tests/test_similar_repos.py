"""Tests for repository similarity when pairs far outnumber user-repo edges, and across team sizes."""

import itertools
import random

from forgepulse.graph.similar import similar_repos
from tests.builders import collect_sorted
from tests.shuffles import collect_shuffle_metrics
from tests.test_graph import compute_expected_overlaps, make_push_activity


def test_pairs_of_small_teams_sharing_bots_are_not_shuffled(spark):
    repos = range(300)
    edges = [
        (user, repo) for repo in repos for user in ("a[bot]", "b[bot]", f"owner{repo}")
    ]
    pairs_df = similar_repos(make_push_activity(spark, edges))
    assert collect_sorted(pairs_df) == [
        (*pair, 2, 0.5) for pair in itertools.combinations(repos, 2)
    ]
    assert max(shuffle.rows for shuffle in collect_shuffle_metrics(pairs_df)) < 2 * len(
        edges
    )


def test_each_pair_is_returned_once_regardless_of_team_size(spark, salted):
    rng = random.Random(6)
    team_sizes = [3, 4, 16, 17, 20, 31, 32, 32, 33, 33, 34, 50, 64, 66, 90]
    edges = [
        (f"user{user}", repo)
        for repo, size in enumerate(rng.sample(team_sizes, len(team_sizes)))
        for user in rng.sample(range(size + size // 20), size)
    ]
    expected = [
        pair
        for pair in compute_expected_overlaps(edges)
        if pair[0] < pair[1] and pair[3] >= 0.5
    ]
    assert collect_sorted(similar_repos(make_push_activity(spark, edges))) == expected
