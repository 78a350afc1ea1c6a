"""Pull request and issue lifecycle reports, derived from nested event payloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.events import payload_value
from forgepulse.functions.json_text import with_payload_path
from forgepulse.functions.times import seconds_between, utc_date, utc_week
from forgepulse.operators.flatten import events_of_type
from forgepulse.operators.rows import filter_not_null
from forgepulse.operators.timeline import add_first_follow_up
from forgepulse.schemas import ISSUE, ISSUE_COMMENT, PULL_REQUEST
from forgepulse.storage import materialize

# Pull requests and issues are numbered per repository.
TICKET_KEYS = ["repo_id", "number"]


def pull_request_cycle_times(events: DataFrame) -> DataFrame:
    """Return the state (`merged`, `closed` or `open`) and cycle time of each pull request.

    Only pull requests with an `opened` event are included, and earlier events are ignored.
    A merge is final. A close without a merge applies unless the pull request was later reopened.
    """
    pr_events = with_payload_path(
        _extract_pull_request_events(events), "merged", "pull_request.merged", "boolean"
    )
    pr_events = materialize(
        pr_events.select(*TICKET_KEYS, "created_at", "action", "merged")
    )
    action_times = pr_events.groupBy(*TICKET_KEYS).agg(
        F.min(_action_timestamp("opened")).alias("opened_at"),
        F.max(_action_timestamp("closed")).alias("closed_at"),
        F.max(_action_timestamp("reopened")).alias("reopened_at"),
    )
    merge_events = pr_events.where((F.col("action") == "closed") & F.col("merged"))
    pull_requests = add_first_follow_up(
        filter_not_null(action_times, "opened_at"),
        merge_events.select(*TICKET_KEYS, "created_at"),
        TICKET_KEYS,
        F.col("created_at") >= F.col("opened_at"),
        "merged_at",
    )
    is_merged = F.col("merged_at").isNotNull()
    is_closed = F.col("closed_at") >= F.greatest("opened_at", "reopened_at")
    return pull_requests.select(
        *TICKET_KEYS,
        "opened_at",
        F.when(is_merged, "merged")
        .when(is_closed, "closed")
        .otherwise("open")
        .alias("state"),
        F.when(is_merged, F.col("merged_at"))
        .when(is_closed, F.col("closed_at"))
        .alias("ended_at"),
    ).withColumn("cycle_seconds", seconds_between("opened_at", "ended_at"))


def issue_first_response(events: DataFrame) -> DataFrame:
    """Return the time from each issue's `opened` event to its first comment by a non-author."""
    issue_events = filter_not_null(
        _extract_issue_events(events, ISSUE, ISSUE_COMMENT), "actor_id"
    )
    issue_events = materialize(
        issue_events.select(*TICKET_KEYS, "type", "action", "actor_id", "created_at")
    )
    first_open_event = F.min(F.struct("created_at", "actor_id"))
    issues = (
        issue_events.where((F.col("type") == ISSUE) & (F.col("action") == "opened"))
        .groupBy(*TICKET_KEYS)
        .agg(
            first_open_event["actor_id"].alias("author_id"),
            first_open_event["created_at"].alias("opened_at"),
        )
    )
    comments = issue_events.where(F.col("type") == ISSUE_COMMENT).select(
        *TICKET_KEYS, "actor_id", "created_at"
    )
    is_non_author = F.col("actor_id") != F.col("author_id")
    is_response = is_non_author & (F.col("created_at") >= F.col("opened_at"))
    with_response = add_first_follow_up(
        issues, comments, TICKET_KEYS, is_response, "responded_at"
    )
    return with_response.withColumn(
        "wait_seconds", seconds_between("opened_at", "responded_at")
    )


def open_issue_backlog(events: DataFrame) -> DataFrame:
    """Count opened, closed and end-of-day open issues per repository and day with issue events.

    The backlog is a running sum of state changes rather than events, so it is unaffected by
    duplicate events or by the closing of an issue that was never observed as open.
    """
    issue_days = (
        _extract_issue_events(events, ISSUE)
        .where(F.col("action").isin("opened", "reopened", "closed"))
        .groupBy(*TICKET_KEYS, utc_date("created_at").alias("day"))
        .agg(
            F.max(_action_timestamp("opened", "reopened")).alias("opened_at"),
            F.max(_action_timestamp("closed")).alias("closed_at"),
        )
    )
    is_open_at_day_end = F.col("closed_at").isNull() | (
        F.col("opened_at") > F.col("closed_at")
    )
    state = F.when(is_open_at_day_end, 1).otherwise(0)
    previous_state = F.lag(state, 1, 0).over(
        Window.partitionBy(*TICKET_KEYS).orderBy("day")
    )
    repo_days = (
        issue_days.withColumn("change", state - previous_state)
        .groupBy("repo_id", "day")
        .agg(
            F.count("opened_at").alias("opened"),
            F.count("closed_at").alias("closed"),
            F.sum("change").alias("change"),
        )
    )
    backlog = F.sum("change").over(Window.partitionBy("repo_id").orderBy("day"))
    return repo_days.withColumn("open_issues", backlog).drop("change")


def language_trends(events: DataFrame) -> DataFrame:
    """Rank base repository languages by the number of pull requests opened each week."""
    opened_prs = _extract_pull_request_events(events).where(F.col("action") == "opened")
    opened_prs = with_payload_path(
        opened_prs, "language", "pull_request.base.repo.language", "string"
    )
    language_counts = (
        filter_not_null(opened_prs, "language")
        .groupBy(utc_week("created_at").alias("week"), "language")
        .agg(
            F.count_distinct(*TICKET_KEYS).alias("pull_requests"),
            F.count_distinct("actor_id").alias("authors"),
        )
    )
    week_window = Window.partitionBy("week")
    return language_counts.withColumns(
        {
            "share": F.col("pull_requests") / F.sum("pull_requests").over(week_window),
            "rank": F.rank().over(week_window.orderBy(F.desc("pull_requests"))),
        }
    )


def _extract_pull_request_events(events: DataFrame) -> DataFrame:
    pr_number = payload_value(F.col("payload"), "number").try_cast("bigint")
    pr_events = events_of_type(events, PULL_REQUEST).withColumn("number", pr_number)
    return filter_not_null(pr_events, *TICKET_KEYS, "created_at")


def _extract_issue_events(events: DataFrame, *event_types: str) -> DataFrame:
    issue_events = with_payload_path(
        events_of_type(events, *event_types), "number", "issue.number", "bigint"
    )
    return filter_not_null(issue_events, *TICKET_KEYS, "created_at")


def _action_timestamp(*actions: str) -> Column:
    return F.when(F.col("action").isin(*actions), F.col("created_at"))
