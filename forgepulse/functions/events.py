"""Column expressions that extract activity fields from a nested event."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOT_SUFFIX = "[bot]"


def user_name(actor: Column) -> Column:
    """Return the actor's login. The display login is not used because it omits the bot suffix."""
    return actor["login"]


def repo_id(repo: Column) -> Column:
    """Return the repository id, the only identifier that is stable across renames."""
    return repo["id"]


def repo_name(repo: Column) -> Column:
    """Return the second segment of `owner/name`: `b` for `a/b/c`, '' for `a/`, null if no slash."""
    return F.get(F.split(repo["name"], "/", 3), 1)


def org_exists(org: Column) -> Column:
    """Return whether the event has an organisation, even one with no fields set."""
    return org.isNotNull()


def payload_value(payload: Column, key: str) -> Column:
    """Return a payload value as a string: JSON for a nested value, null for a missing key."""
    return payload[key]


def payload_keys(payload: Column) -> Column:
    """Return the sorted, distinct payload keys, or null if the payload is null."""
    return F.sort_array(F.array_distinct(F.map_keys(payload)))


def count_commits(payload: Column) -> Column:
    """Return the payload's `size` if it is a positive 64-bit integer, otherwise 0.

    The commit list is truncated for large pushes, so its length is never used.
    """
    return F.greatest(payload_value(payload, "size").try_cast("bigint"), F.lit(0))


def is_bot(name: Column) -> Column:
    """Return whether a user name ends with the bot suffix."""
    return name.endswith(BOT_SUFFIX)
