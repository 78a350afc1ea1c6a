"""The dashboard summary, computed for ten combinations of dimensions at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import WEEKDAYS, utc_date
from forgepulse.operators import measures
from forgepulse.operators.skew import repartition_by_size
from forgepulse.reports.summary import DIMENSIONS, with_day_labels

ENTITY_COLUMNS = ("user_name", "repo_id")
ADDITIVE_MEASURES = ("events", "commits", "org_events")

# Low-cardinality slices, where each group contains many users and repositories.
COARSE_SLICES = {
    "total": (),
    "day": ("day",),
    "weekday": ("weekday",),
    "type": ("type",),
    "org": ("org_exists",),
    "day_org": ("day", "org_exists"),
    "weekday_type": ("weekday", "type"),
}
# Slices grouped by user, repository or both.
ENTITY_SLICES = {
    "user": ("user_name",),
    "repo": ("repo_id",),
    "user_repo": ("user_name", "repo_id"),
}


def activity_summary_slices(activity: DataFrame) -> DataFrame:
    """Summarise activity for ten combinations of dimensions, identified by the `slice` column.

    Ten grouping sets with two distinct counts would shuffle each event thirty times. Instead,
    events are pre-aggregated into three small DataFrames, which are then expanded into slices.
    """
    dated_df = activity.withColumn("date", utc_date("created_at"))
    daily_df = with_day_labels(
        dated_df.groupBy("date", "type", "org_exists").agg(*_additive_measures())
    )
    coarse_df = (
        daily_df.select(_explode_slices(COARSE_SLICES), *ADDITIVE_MEASURES)
        .unionByName(
            _count_distinct_by_coarse_slice(dated_df), allowMissingColumns=True
        )
        .groupBy("slice", "day", "weekday", "type", "org_exists")
        .agg(*measures.sums(*measures.MEASURE_NAMES))
    )
    slices_df = coarse_df.unionByName(
        _build_entity_slices(activity), allowMissingColumns=True
    )
    return slices_df.select("slice", *DIMENSIONS, *measures.MEASURE_NAMES)


def _count_distinct_by_coarse_slice(dated_df: DataFrame) -> DataFrame:
    """Return partial user and repository counts that sum to each group's distinct counts.

    Each entity (user or repository) is aggregated at three grains: per day, per type and overall.
    A bitmask records its weekday and organisation flag combinations, and entities with equal
    bitmasks are counted together. These aggregates have nearly as many rows as the input, so the
    partition count scales with the event count. Partitioning by entity and date first limits
    skew, as a hot key's remaining row count is then bounded by the date range.
    """

    def nullify_except(keep_column: str | None, *columns: str) -> list[Column]:
        return [
            F.when(F.lit(name == keep_column), F.col(name)).alias(name)
            for name in columns
        ]

    bit_index = 2 * F.ifnull(F.weekday("date"), F.lit(len(WEEKDAYS))) + F.col(
        "org_exists"
    ).cast("int")
    bitmask = F.call_function("shiftleft", F.lit(1), bit_index).alias("bits")
    entity_structs = [
        F.struct(*nullify_except(entity, *ENTITY_COLUMNS)) for entity in ENTITY_COLUMNS
    ]
    grain_structs = [
        F.struct(
            F.lit(grain).cast("string").alias("per"),
            *nullify_except(column, "date", "type"),
        )
        for grain, column in (("day", "date"), ("type", "type"), (None, None))
    ]
    event_count = dated_df.count()
    bitmask_agg = F.bit_or("bits").alias("bits")
    entities_df = dated_df.select(
        F.inline(F.array(*entity_structs)), "date", "type", bitmask
    )
    daily_df = (
        repartition_by_size(entities_df, event_count, *ENTITY_COLUMNS, "date")
        .groupBy(*ENTITY_COLUMNS, "date", "type")
        .agg(bitmask_agg)
    )
    bitmask_counts_df = (
        repartition_by_size(daily_df, event_count, *ENTITY_COLUMNS)
        .select(*ENTITY_COLUMNS, "bits", F.inline(F.array(*grain_structs)))
        .groupBy(*ENTITY_COLUMNS, "per", "date", "type")
        .agg(bitmask_agg)
        .groupBy("per", "date", "type", "bits")
        .agg(F.count("user_name").alias("users"), F.count("repo_id").alias("repos"))
    )
    unpacked_df = (
        bitmask_counts_df.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(2 * len(WEEKDAYS) + 1)))
        )
        .where(F.getbit("bits", "place") == 1)
        .withColumns(
            {
                "day": F.col("date").cast("string"),
                "weekday": F.get(F.lit(list(WEEKDAYS)), F.shiftright("place", 1)),
                "org_exists": F.getbit("place", F.lit(0)) == 1,
            }
        )
    )

    def has_dimension(dimension: str) -> Column:
        return F.col("slice").isin(
            [name for name, columns in COARSE_SLICES.items() if dimension in columns]
        )

    required_grain = F.when(has_dimension("day"), "day").when(
        has_dimension("type"), "type"
    )
    exploded_df = unpacked_df.select(
        _explode_slices(COARSE_SLICES), "per", "bits", "users", "repos"
    )
    return exploded_df.where(F.col("per").eqNullSafe(required_grain)).distinct()


def _build_entity_slices(activity: DataFrame) -> DataFrame:
    user_repo_df = activity.groupBy("user_name", "repo_id").agg(*_additive_measures())

    def count_distinct_entities(flag_column: str, sum_in_slice: str) -> Column:
        return F.when(F.col("slice") == sum_in_slice, F.sum(flag_column)).otherwise(
            F.max(flag_column)
        )

    return (
        user_repo_df.select(
            _explode_slices(ENTITY_SLICES),
            F.isnotnull("user_name").cast("bigint").alias("has_user"),
            F.isnotnull("repo_id").cast("bigint").alias("has_repo"),
            *ADDITIVE_MEASURES,
        )
        .groupBy("slice", "user_name", "repo_id")
        .agg(
            *measures.sums(*ADDITIVE_MEASURES),
            count_distinct_entities("has_user", sum_in_slice="repo").alias("users"),
            count_distinct_entities("has_repo", sum_in_slice="user").alias("repos"),
        )
    )


def _additive_measures() -> list[Column]:
    return [measures.events(), measures.commits(), measures.org_events()]


def _explode_slices(slices: Mapping[str, Sequence[str]]) -> Column:
    """Explode a row into one row per slice, setting dimensions outside that slice to null."""
    used_dimensions = [
        name
        for name in DIMENSIONS
        if any(name in columns for columns in slices.values())
    ]

    def build_slice_struct(label: str, columns: Sequence[str]) -> Column:
        values = (
            F.when(F.lit(name in columns), F.col(name)).alias(name)
            for name in used_dimensions
        )
        return F.struct(F.lit(label).alias("slice"), *values)

    return F.inline(
        F.array(
            *(build_slice_struct(label, columns) for label, columns in slices.items())
        )
    )
