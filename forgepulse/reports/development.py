"""Commit, release, branch and organisation reports, which require the nested events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import count_commits, payload_value, repo_id, user_name
from forgepulse.functions.json_text import with_parsed_json, with_payload_path
from forgepulse.functions.times import seconds_between
from forgepulse.operators import measures
from forgepulse.operators.flatten import events_of_type
from forgepulse.operators.rows import filter_not_null
from forgepulse.operators.timeline import greatest_before, min_following, scan_timeline
from forgepulse.schemas import CREATE, DELETE, PUSH, RELEASE
from forgepulse.storage import materialize

COMMIT_SCHEMA = (
    "struct<sha string, author struct<email string>, message string, distinct boolean>"
)


def commit_facts(events: DataFrame) -> DataFrame:
    """Explode each push's commit list into one row per entry, with a 1-based `position`."""
    payload = F.col("payload")
    pushes_df = with_payload_path(
        events_of_type(events, PUSH), "list", "commits", f"array<{COMMIT_SCHEMA}>"
    )
    # A single non-object entry fails the whole array, so fall back to parsing each entry.
    unparsed_json = F.when(F.isnull("list"), payload_value(payload, "commits"))
    pushes_df = with_parsed_json(pushes_df, "entries", unparsed_json, "array<string>")
    commits = F.coalesce(
        "list", F.transform("entries", lambda entry: F.from_json(entry, COMMIT_SCHEMA))
    )
    exploded_df = pushes_df.select(
        F.col("id").alias("event_id"),
        "repo_id",
        user_name(F.col("actor")).alias("pusher"),
        F.col("created_at").alias("pushed_at"),
        F.regexp_replace(payload_value(payload, "ref"), "^refs/heads/", "").alias(
            "branch"
        ),
        F.posexplode(commits).alias("position", "commit"),
    )
    return exploded_df.withColumns(
        {
            "position": F.col("position") + 1,
            "sha": F.col("commit.sha"),
            "author_email": F.col("commit.author.email"),
            "message": F.col("commit.message"),
            "is_distinct": F.col("commit.distinct"),
        }
    ).drop("commit")


def commits_per_release(events: DataFrame) -> DataFrame:
    """For each release, aggregate the pushes to its repository since the previous release.

    Pushes and releases share one timeline per repository, which is scanned to match each push
    to the next release. Joining the two instead would pair every push with every release.
    """
    filtered_df = filter_not_null(
        events_of_type(events, PUSH, RELEASE), "repo_id", "created_at"
    )
    is_push = F.col("type") == PUSH
    timeline_df = materialize(
        with_payload_path(filtered_df, "tag_name", "release.tag_name", "string")
        .groupBy(
            "repo_id",
            "created_at",
            F.when(is_push, F.col("actor_id")).alias("pusher"),
            F.when(~is_push, F.col("created_at")).alias("release"),
            F.when(~is_push, F.col("tag_name")).alias("tag_name"),
        )
        .agg(
            F.count_if(is_push).alias("pushes"),
            F.sum(F.when(is_push, count_commits(F.col("payload"))).otherwise(0)).alias(
                "commits"
            ),
        )
    )
    with_release_df = scan_timeline(
        timeline_df,
        ["repo_id"],
        "created_at",
        released_at=min_following("release", inclusive=True),
        previous_at=greatest_before("release"),
    )
    return (
        filter_not_null(with_release_df, "released_at")
        .groupBy("repo_id", "released_at")
        .agg(
            F.max("tag_name").alias("tag_name"),
            F.max("previous_at").alias("previous_at"),
            *measures.sums("pushes", "commits"),
            F.count_distinct("pusher").alias("pushers"),
        )
    )


def branch_lifetimes(events: DataFrame) -> DataFrame:
    """Return each branch creation with its next deletion, if any, and its lifetime in seconds.

    Branch names can be reused, so each creation is matched to the next deletion of that branch.
    """
    payload = F.col("payload")
    branch_keys = ["repo_id", "branch"]
    branch_events_df = (
        events_of_type(events, CREATE, DELETE)
        .where(payload_value(payload, "ref_type") == "branch")
        .select(
            "repo_id",
            payload_value(payload, "ref").alias("branch"),
            "created_at",
            "type",
        )
    )
    timeline_df = materialize(
        filter_not_null(branch_events_df, *branch_keys, "created_at").distinct()
    )
    next_deletion = min_following(
        F.when(F.col("type") == DELETE, F.col("created_at")), inclusive=True
    )
    return (
        scan_timeline(timeline_df, branch_keys, "created_at", deleted_at=next_deletion)
        .where(F.col("type") == CREATE)
        .select(*branch_keys, "created_at", "deleted_at")
        .withColumn("lifetime_seconds", seconds_between("created_at", "deleted_at"))
    )


def organisation_summary(events: DataFrame) -> DataFrame:
    """Return each organisation's latest login name, totals and number of users with no pushes.

    Grouping sets aggregate each organisation by login, repository and user in a single scan. In
    each set the other two columns are null, so one further aggregation can roll them all up.
    """
    org_events_df = events.select(
        F.col("org.id").alias("org_id"),
        F.col("org.login").alias("login"),
        repo_id(F.col("repo")).alias("repo_id"),
        F.col("actor.id").alias("actor_id"),
        count_commits(F.col("payload")).alias("count_commits"),
        "type",
        "created_at",
    )
    dimensions = ("login", "repo_id", "actor_id")
    grouped_df = (
        filter_not_null(org_events_df, "org_id")
        .groupingSets(
            [["org_id", dimension] for dimension in dimensions], "org_id", *dimensions
        )
        .agg(
            (F.grouping("login") == 0).alias("by_login"),
            measures.events(),
            measures.commits(),
            F.max("created_at").alias("last_at"),
            F.count_if(F.col("type") == PUSH).alias("pushes"),
        )
    )

    def sum_measure(measure: str) -> Column:
        return F.sum(F.when(F.col("by_login"), F.col(measure))).alias(measure)

    timestamped_login = F.when(
        F.isnotnull("login") & F.isnotnull("last_at"), F.struct("last_at", "login")
    )
    return grouped_df.groupBy("org_id").agg(
        F.max(timestamped_login)["login"].alias("org_login"),
        sum_measure("events"),
        sum_measure("commits"),
        F.count("repo_id").alias("repos"),
        F.count("actor_id").alias("users"),
        F.count(F.when(F.col("pushes") == 0, F.col("actor_id"))).alias("outside_users"),
    )
