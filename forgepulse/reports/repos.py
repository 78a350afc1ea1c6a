"""Repository growth, lifecycle, contributor concentration and conversion funnel reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import DAY, add_seconds, utc_date, utc_week
from forgepulse.operators import measures
from forgepulse.operators.calendar import days_spanned
from forgepulse.operators.rows import filter_not_null
from forgepulse.operators.timeline import add_first_follow_up
from forgepulse.schemas import FORK, PULL_REQUEST, STAR


def repo_growth_curves(activity: DataFrame) -> DataFrame:
    """Return cumulative commits, stars and distinct users for each day a repository was active."""
    events_df = filter_not_null(activity, "repo_id", "created_at").withColumn(
        "day", utc_date("created_at")
    )
    event_measures_df = events_df.select(
        "repo_id",
        "day",
        F.lit(1).alias("events"),
        F.col("count_commits").alias("commits"),
        (F.col("type") == STAR).cast("int").alias("stars"),
    )
    new_users_df = (
        filter_not_null(events_df, "user_name")
        .groupBy("repo_id", "user_name")
        .agg(F.min("day").alias("day"))
        .select("repo_id", "day", F.lit(1).alias("users"))
    )
    cumulative_columns = ("commits", "stars", "users")
    daily_df = (
        event_measures_df.unionByName(new_users_df, allowMissingColumns=True)
        .groupBy("repo_id", "day")
        .agg(*measures.sums("events", *cumulative_columns))
        .fillna(0, cumulative_columns)
    )
    running_window = Window.partitionBy("repo_id").orderBy("day")
    totals = (
        F.sum(name).over(running_window).alias(f"total_{name}")
        for name in cumulative_columns
    )
    return daily_df.select("repo_id", "day", "events", *totals)


def repo_lifecycle_by_week(activity: DataFrame) -> DataFrame:
    """Count active (new, continuing or revived) and lapsed repositories per loaded week."""
    previous_active_week = F.lag("week").over(
        Window.partitionBy("repo_id").orderBy("week")
    )
    days_since_active = F.col("days_since_active")
    weekly_df = (
        filter_not_null(activity, "repo_id", "created_at")
        .select("repo_id", utc_week("created_at").alias("week"))
        .distinct()
        .withColumn("days_since_active", F.datediff("week", previous_active_week))
        .groupBy("week")
        .agg(
            F.count("*").alias("active"),
            F.count_if(days_since_active.isNull()).alias("new_repos"),
            F.count_if(days_since_active == 7).alias("continuing"),
            F.count_if(days_since_active > 7).alias("revived"),
        )
    )
    # Copy each row to the following week, which needs the prior active count to derive `lapsed`.
    is_same_week = F.col("days_later") == 0
    count_columns = ("active", "new_repos", "continuing", "revived")
    week_over_week_df = (
        weekly_df.withColumn("days_later", F.explode(F.lit([0, 7])))
        .groupBy(F.date_add("week", "days_later").alias("week"))
        .agg(
            *(
                F.sum(F.when(is_same_week, F.col(name))).alias(name)
                for name in count_columns
            ),
            F.sum(F.when(~is_same_week, F.col("active"))).alias("active_before"),
        )
    )
    weeks_df = days_spanned(activity, "source_date").select(
        F.trunc("day", "week").alias("week")
    )
    lapsed = F.col("active_before") - F.col("continuing")
    return (
        weeks_df.distinct()
        .join(week_over_week_df, "week", "left")
        .fillna(0)
        .select("week", *count_columns, lapsed.alias("lapsed"))
    )


def contributor_concentration(activity: DataFrame) -> DataFrame:
    """Return each repository's top committer share and fewest committers covering half its commits.

    Committers with equal totals are grouped together. A repository with n commits has fewer
    than sqrt(2n) distinct totals, so even the largest has only a small window partition to sort.
    """
    histogram_df = (
        filter_not_null(activity, "repo_id", "user_name")
        .where(F.col("count_commits") > 0)
        .groupBy("repo_id", "user_name")
        .agg(F.sum("count_commits").alias("each"))
        .groupBy("repo_id", "each")
        .agg(F.count("*").alias("people"), F.min("user_name").alias("first_name"))
        .withColumn("together", F.col("each") * F.col("people"))
    )
    running_window = Window.partitionBy("repo_id").orderBy(F.desc("each"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = histogram_df.withColumns(
        {
            "total": F.sum("together").over(full_window),
            "above": F.sum("together").over(running_window) - F.col("together"),
        }
    )
    commits_needed = F.col("total") - F.shiftright("total", 1) - F.col("above")
    committers_needed = F.call_function("div", commits_needed - 1, F.col("each")) + 1
    core_committers = F.when(commits_needed > 0, F.least(committers_needed, "people"))
    return histogram_df.groupBy("repo_id").agg(
        F.sum("people").alias("committers"),
        F.sum("together").alias("commits"),
        F.max_by("first_name", "each").alias("top_user"),
        (F.max("each") / F.sum("together")).alias("top_share"),
        F.sum(core_committers).alias("core_committers"),
    )


def star_fork_pull_funnel(
    activity: DataFrame, within_seconds: int = 14 * DAY
) -> DataFrame:
    """Count the users who starred each repository, then forked it, then sent a pull request.

    Both later steps must occur within `within_seconds` of the user's first star.
    """
    join_keys = ["repo_id", "user_name"]
    events_df = filter_not_null(activity, *join_keys, "created_at")

    def filter_by_type(event_type: str) -> DataFrame:
        return events_df.where(F.col("type") == event_type).select(
            *join_keys, "created_at"
        )

    def add_funnel_step(
        funnel_df: DataFrame, event_type: str, after: str, name: str
    ) -> DataFrame:
        in_time_range = F.col("created_at").between(
            F.col(after), add_seconds("starred", within_seconds)
        )
        return add_first_follow_up(
            funnel_df, filter_by_type(event_type), join_keys, in_time_range, name
        )

    starred_df = (
        filter_by_type(STAR)
        .groupBy(*join_keys)
        .agg(F.min("created_at").alias("starred"))
    )
    with_fork_df = add_funnel_step(starred_df, FORK, after="starred", name="forked")
    with_pr_df = add_funnel_step(
        with_fork_df, PULL_REQUEST, after="forked", name="pulled"
    )
    return with_pr_df.groupBy("repo_id").agg(
        *(F.count(step).alias(step) for step in ("starred", "forked", "pulled"))
    )
