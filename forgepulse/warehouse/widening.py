"""Schema migration that backfills the activity table with raw fields dropped during flattening."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.flatten import flatten_events
from forgepulse.operators.rows import filter_not_null
from forgepulse.operators.skew import skew_join
from forgepulse.schemas import ACTIVITY_COLUMNS
from forgepulse.storage import materialize, release_snapshots
from forgepulse.warehouse.activity import list_partitions_for_days
from forgepulse.warehouse.table import Table

ADDED_COLUMNS = {"actor_id": "bigint", "repo_owner": "string", "org_id": "bigint"}


def widen_activity_table(table: Table, events: DataFrame) -> set[dt.date]:
    """Add and backfill the `actor_id`, `repo_owner` and `org_id` columns.

    An existing row with a non-null id matches the raw `events` from the same source date that
    flatten to exactly that row. Each new column takes their single distinct value, or null if
    values are missing or conflict. Source dates without raw events are not rewritten. The
    migration is safe to interrupt and rerun; dates loaded later have nulls until it is run on
    them. Returns the source dates covered.
    """
    repo_name = F.col("repo.name")
    new_columns = {
        "actor_id": F.col("actor.id"),
        "repo_owner": F.when(
            repo_name.contains("/"), F.substring_index(repo_name, "/", 1)
        ),
        "org_id": F.col("org.id"),
    }
    flattened_df = flatten_events(
        filter_not_null(events, "id").withColumns(new_columns),
        "source_date",
        *new_columns,
    )
    # Struct equality treats null fields as equal, so this join key is null-safe.
    join_key = F.struct(*ACTIVITY_COLUMNS, "source_date")
    backfill_df = materialize(
        flattened_df.groupBy(join_key.alias("row")).agg(
            *map(_unique_value_or_null, new_columns)
        )
    )
    source_dates = {
        date for (date,) in backfill_df.select("row.source_date").distinct().collect()
    }

    table.add_columns(ADDED_COLUMNS)
    if partitions := list_partitions_for_days(table, source_dates):
        existing_df = (
            table.read(partitions).drop(*new_columns).withColumn("row", join_key)
        )
        table.replace_partitions(skew_join(existing_df, backfill_df, ["row"], "left"))
    release_snapshots(backfill_df)
    return source_dates


def _unique_value_or_null(column: str) -> Column:
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)
