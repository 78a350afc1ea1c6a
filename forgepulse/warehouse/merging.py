"""Upserts and deduplication by event id for the append-only activity table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.rows import filter_not_null, top_k
from forgepulse.operators.skew import lookup_join
from forgepulse.schemas import ACTIVITY_COLUMNS
from forgepulse.storage import materialize
from forgepulse.warehouse.activity import with_event_date
from forgepulse.warehouse.catalog import save_table
from forgepulse.warehouse.table import Table

# Keep the earliest loaded duplicate, breaking ties on the other columns in ascending order.
DEDUPLICATION_ORDER = (
    "source_date",
    "created_at",
    "type",
    "user_name",
    "repo_id",
    "repo_name",
    "public",
    "org_exists",
    "count_commits",
)


def merge_activity(
    table: Table,
    incoming_df: DataFrame,
    arrival_order: Sequence[str],
    rejects_table: str,
) -> set[str]:
    """Upsert activity rows by id, so that repeated deliveries and re-runs add no duplicates.

    The latest incoming row per id, ordered by `arrival_order`, replaces every existing row with
    that id. Rows with a null id go to `rejects_table`. Matches are found by scanning only the ids,
    and only partitions that lose or gain a row are rewritten. Returns those partitions' names.
    """
    incoming_df = materialize(incoming_df)
    rejects = Table.for_rows(incoming_df, rejects_table, "source_date")
    rejects.append_missing(incoming_df.where(F.col("id").isNull()))

    latest_df = top_k(
        filter_not_null(incoming_df, "id"),
        1,
        ["id"],
        [F.desc(column) for column in arrival_order],
    )
    updates_df = materialize(with_event_date(latest_df).select(*table.schema.names))
    ids_df = updates_df.select("id")
    lookup_columns = ["id", *table.partition_by]
    matched_df = lookup_join(
        table.read().select(*lookup_columns), ids_df, ["id"], "semi"
    )
    affected_partitions = table.partitions_of(
        matched_df.unionByName(updates_df.select(*lookup_columns))
    )
    unchanged_df = lookup_join(table.read(affected_partitions), ids_df, ["id"], "anti")
    table.replace_partitions(
        unchanged_df.unionByName(updates_df), replacing=affected_partitions
    )
    return affected_partitions


def get_first_row_per_id(activity: DataFrame) -> DataFrame:
    """Return the earliest loaded row for each non-null id, with the id's row count as `copies`.

    A single aggregation computes both, so duplicates are combined before the shuffle. Each
    ordering column is preceded by its null flag to sort nulls last.
    """
    sort_fields = []
    for column in DEDUPLICATION_ORDER:
        sort_fields += [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]
    return (
        filter_not_null(activity, "id")
        .groupBy("id")
        .agg(F.min(F.struct(*sort_fields)).alias("first"), F.count("*").alias("copies"))
        .select("id", "first.*", "copies")
        .select(*ACTIVITY_COLUMNS, "source_date", "copies")
    )


def deduplicate_activity(
    activity: DataFrame, target_table: str, rejects_table: str
) -> DataFrame:
    """Write one row per id to `target_table`, and rows with a null id to `rejects_table`."""
    save_table(activity.where(F.col("id").isNull()).hint("rebalance"), rejects_table)
    return save_table(get_first_row_per_id(activity), target_table, ["source_date"])
