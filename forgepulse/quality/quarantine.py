"""Quarantine invalid lines, which a plain load would store as rows of nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.flatten import flatten_lines
from forgepulse.storage import materialize
from forgepulse.warehouse.activity import with_event_date
from forgepulse.warehouse.table import Table

# Rejection reason for each activity column that must not be null, in order of precedence.
REQUIRED_COLUMN_REASONS = {
    "id": "no_id",
    "type": "no_type",
    "created_at": "no_time",
    "user_name": "no_user",
    "repo_id": "no_repo",
}


def rejection_reason() -> Column:
    """Return the first rejection reason for a flattened line, or null if it is valid."""
    reason = F.when(~F.col("readable"), "unreadable")
    for column, reason_code in REQUIRED_COLUMN_REASONS.items():
        reason = reason.when(F.col(column).isNull(), reason_code)
    return reason


def load_with_quarantine(
    lines_df: DataFrame, table: Table, quarantine_table: str
) -> DataFrame:
    """Append valid lines to the activity table and invalid lines to `quarantine_table`.

    Returns the contents of the quarantine table. Rejected lines keep all their columns, including
    the raw text, and gain a `reason`. Lines are parsed once, and raw text is materialized only
    for rejected lines.
    """
    is_rejected = F.col("reason").isNotNull()
    checked_df = materialize(
        flatten_lines(lines_df, *lines_df.columns, "readable")
        .withColumn("reason", rejection_reason())
        .withColumn("line", F.when(is_rejected, F.col("line")))
    )
    rejected_df = checked_df.where(is_rejected).select(*lines_df.columns, "reason")
    quarantine = Table.for_rows(rejected_df, quarantine_table, "source_date")
    quarantine.append(rejected_df)
    table.append(with_event_date(checked_df.where(~is_rejected)))
    return quarantine.read().select(*rejected_df.columns)
