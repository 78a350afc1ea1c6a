"""Tests for the ML models: accuracy on held-out data, data leakage and degenerate input."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.learning import queries
from forgepulse.learning.bots import detect_bot_accounts
from forgepulse.learning.churn import predict_user_churn
from forgepulse.learning.forecast import forecast_hourly_events
from forgepulse.learning.recommendations import recommend_repos
from forgepulse.learning.segments import SHARE_EVENT_TYPES, segment_users
from forgepulse.sources.extracts import activity_history
from tests.builders import JAN_3, make_activity, utc_timestamp, collect_sorted
from tests.compare import discover_queries, run_sql, shared_data_dir


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_churn_model_matches_reference_labels_and_meets_auc_threshold(spark):
    sql = """
        SELECT
            user_name,
            NOT bool_or(CAST(created_at AS DATE) BETWEEN '2015-03-23' AND '2015-04-05') AS churned
        FROM activity_history
        WHERE user_name IS NOT NULL
        GROUP BY user_name
        HAVING bool_or(CAST(created_at AS DATE) BETWEEN '2015-02-23' AND '2015-03-22')
    """
    users = queries.predict_user_churn(spark, shared_data_dir("sf0.1")).toPandas()
    expected = run_sql(sql, shared_data_dir("sf0.1")).to_pandas()
    assert sorted(users[expected.columns].values.tolist()) == sorted(
        expected.values.tolist()
    )
    assert area_under_roc(users.churned, users.churn_probability) >= 0.70


def test_churn_predictions_ignore_data_after_cutoff(spark):
    history_df = activity_history(spark, shared_data_dir("sf0.01"))
    probabilities = [
        dict(
            collect_sorted(predict_user_churn(df, dt.date(2015, 3, 23)).drop("churned"))
        )
        for df in (
            history_df,
            history_df.where(F.col("created_at") < utc_timestamp("03-23")),
        )
    ]
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-9)


def test_bot_detection_meets_auc_threshold_on_held_out_accounts(spark):
    users = queries.detect_bot_accounts(spark, shared_data_dir("sf0.1")).toPandas()
    assert users.events.min() == 10 and users.bot_score.between(0, 1).all()
    assert area_under_roc(users.declared_bot, users.bot_score) >= 0.80


def test_bot_score_is_independent_of_name_suffix(spark):
    history_df = activity_history(spark, shared_data_dir("sf0.01"))
    bot = (
        detect_bot_accounts(history_df)
        .where("declared_bot")
        .orderBy("bot_score")
        .first()
    )
    rescored_df = detect_bot_accounts(
        history_df.replace(bot.user_name, "someone", "user_name")
    )
    score = rescored_df.where("user_name = 'someone'").first().bot_score
    assert score == pytest.approx(bot.bot_score, abs=1e-9)


def test_recommendations_beat_popularity_baseline_on_held_out_stars(spark):
    sql = """
        SELECT user_name, repo_id, min(created_at) < '2015-03-16' AS early
        FROM activity_history
        WHERE type = 'WatchEvent' AND COLUMNS(['user_name', 'repo_id', 'created_at']) IS NOT NULL
        GROUP BY ALL
    """
    train_stars = defaultdict(set)
    test_stars = defaultdict(set)
    recommended = defaultdict(set)
    for star in run_sql(sql, shared_data_dir("sf0.1")).to_pylist():
        (train_stars if star["early"] else test_stars)[star["user_name"]].add(
            star["repo_id"]
        )
    for user, _, repo, _ in collect_sorted(
        queries.recommend_repos(spark, shared_data_dir("sf0.1"))
    ):
        recommended[user].add(repo)
    assert recommended.keys() == train_stars.keys()
    assert all(len(recommended[user] - train_stars[user]) == 10 for user in train_stars)

    star_counts = Counter(repo for repos in train_stars.values() for repo in repos)
    popular_repos = sorted(star_counts, key=lambda repo: (-star_counts[repo], repo))
    hits = baseline_hits = 0
    for user, starred in train_stars.items():
        baseline = [
            repo for repo in popular_repos[: 10 + len(starred)] if repo not in starred
        ][:10]
        hits += bool(test_stars[user] & recommended[user])
        baseline_hits += bool(test_stars[user] & set(baseline))
    assert hits > 1.25 * baseline_hits


def test_recommends_remaining_repos_when_user_starred_almost_all(spark, salted):
    stars = [("keen", repo) for repo in range(37)] + [
        ("other", repo) for repo in (0, 37, 38, 39)
    ]
    rows = ({"user_name": user, "repo_id": repo} for user, repo in [*stars, (None, 40)])
    history_df = make_activity(
        spark, *rows, type=schemas.STAR, created_at=utc_timestamp("01-02")
    )
    recommendations = (
        recommend_repos(history_df, JAN_3)
        .toPandas()
        .sort_values("rank")
        .groupby("user_name")
    )
    assert list(recommendations.get_group("keen").repo_id) == [37, 38, 39]
    assert list(recommendations.get_group("other")["rank"]) == list(range(1, 11))
    assert recommendations.score.is_monotonic_decreasing.all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, scale):
    users = queries.segment_users(spark, shared_data_dir(scale)).toPandas()
    shares = users[list(SHARE_EVENT_TYPES)]
    centroids = shares.groupby(users.segment).mean()
    sq_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_users_with_identical_features_form_one_segment(spark):
    rows = [
        {"user_name": name, "type": event_type}
        for name in "ab"
        for event_type in (schemas.FORK, None)
    ]
    expected = [(name, 0, 0, 0, 0.5, 0) for name in "ab"]
    assert collect_sorted(segment_users(make_activity(spark, *rows, {}))) == expected


def test_forecast_beats_mean_baseline(spark):
    sql = """
        SELECT count(*) / (12 * 168) AS mean
        FROM activity_history
        WHERE CAST(created_at AS DATE) BETWEEN '2015-01-05' AND '2015-03-29'
    """
    result = queries.forecast_hourly_events(spark, shared_data_dir("sf0.1")).toPandas()
    (mean,) = run_sql(sql, shared_data_dir("sf0.1"))["mean"].to_pylist()
    assert len(result) == 168
    assert (result.actual - result.forecast).abs().mean() <= 0.6 * (
        result.actual - mean
    ).abs().mean()


def test_forecast_ignores_gaps_duplicate_loads_and_future_data(spark):
    start = utc_timestamp("01-05 12:00")
    daily_counts = dict.fromkeys(range(35), 4) | {3: 0, 30: 8, 35: 100}
    rows = [
        {"created_at": start + dt.timedelta(day)}
        for day in Counter(daily_counts).elements()
    ]
    forecast_df = forecast_hourly_events(
        make_activity(spark, *rows, {}), start.date(), dt.date(2015, 2, 9), 1
    )
    assert collect_sorted(forecast_df.where("forecast > 0")) == [
        (utc_timestamp("02-09 12:00"), 100, pytest.approx(4))
    ]


@pytest.mark.parametrize("folder", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(
    "query", discover_queries(queries), ids=lambda query: query.__name__
)
def test_edge_case_and_empty_inputs_produce_finite_results(
    spark, request, query, folder
):
    result = query(spark, request.getfixturevalue(folder)).toPandas()
    assert result.notna().all(axis=None)
    assert np.isfinite(result.select_dtypes("float").to_numpy()).all()
