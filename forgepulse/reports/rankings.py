"""Repository and user leaderboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.events import is_bot
from forgepulse.functions.times import utc_date, utc_month, utc_week
from forgepulse.operators import measures
from forgepulse.operators.rows import filter_not_null, top_k
from forgepulse.operators.skew import lookup_join
from forgepulse.schemas import STAR
from forgepulse.storage import materialize


def top_repos_by_week(activity: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top `k` repositories by event count, with their latest name that week.

    Ranking needs only counts. Distinct users and names are far more expensive to shuffle, so
    they are computed afterwards for the top `k` only.
    """
    keys = ["week", "repo_id"]
    events_df = filter_not_null(activity, "created_at", "repo_id").withColumn(
        "week", utc_week("created_at")
    )
    totals_df = events_df.groupBy(*keys).agg(measures.events(), measures.commits())
    top_repos_df = materialize(
        top_k(totals_df, k, ["week"], [F.desc("events"), "repo_id"])
    )
    top_repo_events_df = lookup_join(
        events_df.select(*keys, "user_name", "repo_name", "created_at"),
        top_repos_df,
        keys,
        "semi",
    )
    timestamped_name = F.when(
        F.col("repo_name").isNotNull(), F.struct("last_at", "repo_name")
    )
    details_df = (
        top_repo_events_df.groupBy(*keys, "user_name", "repo_name")
        .agg(F.max("created_at").alias("last_at"))
        .groupBy(*keys)
        .agg(measures.users(), F.max(timestamped_name)["repo_name"].alias("repo_name"))
    )
    return top_repos_df.join(details_df, keys).select(
        "week", "rank", "repo_id", "repo_name", "events", "commits", "users"
    )


def top_committers_by_month(activity: DataFrame, k: int = 20) -> DataFrame:
    """Return each month's top `k` humans and `k` declared bots by commits, with commit shares."""
    commit_events_df = (
        filter_not_null(activity, "created_at", "user_name")
        .where(F.col("count_commits") > 0)
        .withColumn("month", utc_month("created_at"))
    )
    committers_df = (
        commit_events_df.groupBy("month", "user_name")
        .agg(measures.commits(), measures.repos())
        .withColumn("is_bot", is_bot(F.col("user_name")))
    )
    monthly_df = commit_events_df.groupBy("month").agg(
        F.sum("count_commits").alias("month_commits")
    )
    top_committers_df = top_k(
        committers_df, k, ["month", "is_bot"], [F.desc("commits"), "user_name"]
    )
    share = F.col("commits") / F.col("month_commits")
    return top_committers_df.join(monthly_df, "month").select(
        "month", "is_bot", "rank", "user_name", "commits", "repos", share.alias("share")
    )


def trending_repos(
    activity: DataFrame, k: int = 10, lookback_days: int = 7
) -> DataFrame:
    """Return each day's top `k` repositories by increase in stars over their trailing average.

    The score is the day's stars multiplied by `lookback_days`, minus the stars received in the
    lookback window. Stars are deduplicated per user and day, so repeats cannot inflate a rank.
    """
    daily_stars_df = (
        filter_not_null(activity, "created_at", "repo_id", "user_name")
        .where(F.col("type") == STAR)
        .groupBy("repo_id", utc_date("created_at").alias("day"))
        .agg(F.count_distinct("user_name").alias("stars"))
    )
    repo_window = Window.partitionBy("repo_id").orderBy(F.unix_date("day"))
    prior_stars = F.sum("stars").over(repo_window.rangeBetween(-lookback_days, -1))
    trending_df = (
        daily_stars_df.withColumn("prior_stars", F.zeroifnull(prior_stars))
        .withColumn("score", lookback_days * F.col("stars") - F.col("prior_stars"))
        .where(F.col("score") > 0)
    )
    return top_k(trending_df, k, ["day"], [F.desc("score"), "repo_id"]).select(
        "day", "rank", "repo_id", "stars", "prior_stars", "score"
    )
