"""Event schemas for each stage from source to warehouse, as Spark DDL.

Schemas are always declared, never inferred: inference costs a pass over the input and lets one
malformed file change the column types of a load.
"""

# A raw event as stored in the hourly files. Only the payload's keys vary between events.
EVENT = """
    id string,
    type string,
    actor struct<id bigint, login string, display_login string, gravatar_id string,
                 url string, avatar_url string>,
    repo struct<id bigint, name string, url string>,
    payload map<string, string>,
    public boolean,
    created_at timestamp,
    org struct<id bigint, login string, gravatar_id string, url string, avatar_url string>
"""

# The subset of EVENT needed to build an activity row. It lets the JSON parser skip URLs and
# commit lists, which make up most of a line's bytes, instead of copying them.
EVENT_CORE = """
    id string,
    type string,
    actor struct<login string>,
    repo struct<id bigint, name string>,
    payload struct<size string>,
    public boolean,
    created_at timestamp,
    org struct<id bigint>
"""

# A flattened event as stored in the warehouse.
ACTIVITY = """
    id string,
    type string,
    public boolean,
    created_at timestamp,
    user_name string,
    repo_id bigint,
    repo_name string,
    org_exists boolean,
    count_commits bigint
"""
ACTIVITY_COLUMNS = tuple(field.split()[0] for field in ACTIVITY.split(","))

EVENT_LINES = "line_id bigint, source_date date, source_hour int, line string"
LAKE_EVENTS = f"{EVENT}, source_date date, source_hour int"
LAKE_FILES = "file_path string, size_bytes bigint, modified_at timestamp"
ACTIVITY_HISTORY = f"{ACTIVITY}, source_date date"

# Event `type` values used by reports.
PUSH = "PushEvent"
PULL_REQUEST = "PullRequestEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
RELEASE = "ReleaseEvent"
CREATE = "CreateEvent"
DELETE = "DeleteEvent"
CONTRIBUTION_TYPES = (PUSH, PULL_REQUEST)
