"""Entry points that run the reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.reports import (
    development,
    rankings,
    repos,
    slices,
    summary,
    tickets,
    trends,
    users,
)
from forgepulse.sources.extracts import activity_history, lake_events


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, commits, active users and active repositories per day and event type."""
    return summary.activity_summary(activity_history(spark, data_dir))


def activity_summary_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures for ten combinations of dimensions."""
    return slices.activity_summary_slices(activity_history(spark, data_dir))


def event_day_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its day and weekday."""
    return summary.with_event_day_labels(activity_history(spark, data_dir))


def top_repos_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten repositories by event count."""
    return rankings.top_repos_by_week(activity_history(spark, data_dir))


def top_committers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top twenty human users and top twenty bots by commit count."""
    return rankings.top_committers_by_month(activity_history(spark, data_dir))


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten repositories with the sharpest rise in stars."""
    return rankings.trending_repos(activity_history(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise activity by weekday and hour."""
    return trends.weekday_hour_profile(activity_history(spark, data_dir))


def weekly_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's weekly volume, share and growth."""
    return trends.weekly_type_trends(activity_history(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users for each day."""
    return trends.rolling_active_users(activity_history(spark, data_dir))


def push_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of pushes and commits by push size."""
    return trends.push_size_histogram(activity_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention for each weekly cohort."""
    return users.cohort_retention(activity_history(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's activity into sessions."""
    return users.user_sessions(activity_history(spark, data_dir))


def contribution_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest streak of consecutive days with commits."""
    return users.contribution_streaks(activity_history(spark, data_dir))


def peak_user_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's busiest 60-minute window."""
    return users.peak_user_rates(activity_history(spark, data_dir))


def repo_growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's running totals of commits, stars and users."""
    return repos.repo_growth_curves(activity_history(spark, data_dir))


def repo_lifecycle_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, revived and lapsed repositories per week."""
    return repos.repo_lifecycle_by_week(activity_history(spark, data_dir))


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each repository depends on a few committers."""
    return repos.contributor_concentration(activity_history(spark, data_dir))


def star_fork_pull_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of a repository's star, fork and pull request funnel."""
    return repos.star_fork_pull_funnel(activity_history(spark, data_dir))


def pull_request_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's outcome and cycle time."""
    return tickets.pull_request_cycle_times(lake_events(spark, data_dir))


def issue_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first response for each new issue."""
    return tickets.issue_first_response(lake_events(spark, data_dir))


def open_issue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open issues per repository and day."""
    return tickets.open_issue_backlog(lake_events(spark, data_dir))


def language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pull requests opened per week and language."""
    return tickets.language_trends(lake_events(spark, data_dir))


def commit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the commits listed in push payloads."""
    return development.commit_facts(lake_events(spark, data_dir))


def commits_per_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the pushes that went into each release."""
    return development.commits_per_release(lake_events(spark, data_dir))


def branch_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from creation to deletion for each branch."""
    return development.branch_lifetimes(lake_events(spark, data_dir))


def organisation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise activity per organisation."""
    return development.organisation_summary(lake_events(spark, data_dir))
