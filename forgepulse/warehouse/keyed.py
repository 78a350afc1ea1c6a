"""Merge-on-read tables with one current row per key, where upserts write only changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.skew import lookup_join
from forgepulse.warehouse.table import Table

# After this many versions, the partitions they wrote to are compacted.
VERSIONS_PER_GENERATION = 16


class KeyedTable:
    """A versioned change log, `<name>_log`, with a view, `name`, of the latest row per key.

    The columns come from `template_df`. A row is identified by its nullable `keys` plus its
    `partition_by` columns, so filtering on the partition columns prunes the log.
    """

    def __init__(
        self,
        template_df: DataFrame,
        name: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.name = name
        self.columns = template_df.columns
        self.is_dated = bool(partition_by)
        partition_columns = partition_by or ["_generation"]
        self.log = Table.for_rows(
            self._stamped(template_df, 0), f"{name}_log", *partition_columns
        )
        keys_sql = ", ".join([*keys, *partition_by])
        self._age = f"row_number() OVER (PARTITION BY {keys_sql} ORDER BY _version DESC, _deleted)"
        template_df.sparkSession.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(self.columns)} "
            f"FROM (SELECT *, {self._age} AS _age FROM {self.log.name}) "
            "WHERE _age = 1 AND NOT _deleted"
        )

    def read(self) -> DataFrame:
        return self._current(self.log.read()).select(*self.columns)

    def matching(
        self, keys_df: DataFrame, partition_filter: Column | None = None
    ) -> DataFrame:
        """Return the current rows that match `keys_df`, which must contain only key columns.

        `partition_filter` is a predicate on the partition columns. Only matching rows are shuffled.
        """
        log_df = (
            self.log.read()
            if partition_filter is None
            else self.log.read().where(partition_filter)
        )
        return self._current(
            lookup_join(log_df, keys_df, keys_df.columns, "semi")
        ).select(*self.columns)

    def has_version(self, version: int) -> bool:
        return self.log.has_receipt(f"_versions/{version}")

    def next_version(self) -> int:
        self.log.finish_pending()
        return 1 + max(map(int, (self.log.location / "_versions").names()), default=0)

    def upsert(
        self, updates_df: DataFrame, version: int, deleted: DataFrame | None = None
    ) -> None:
        """Atomically remove the `deleted` rows and upsert `updates_df`. Idempotent per version."""
        if self.has_version(version):
            return
        changes_df = self._stamped(updates_df, version)
        if deleted is not None:
            changes_df = changes_df.union(
                self._stamped(deleted, version).withColumn("_deleted", F.lit(True))
            )
        self.log.append_whole(changes_df, {f"_versions/{version}": ""})
        if (version + 1) % VERSIONS_PER_GENERATION == 0:
            self._tidy(version // VERSIONS_PER_GENERATION)

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.select(
            *self.columns,
            F.lit(version).cast("bigint").alias("_version"),
            F.lit(False).alias("_deleted"),
            F.lit(version // VERSIONS_PER_GENERATION)
            .cast("bigint")
            .alias("_generation"),
        )

    def _current(self, log_df: DataFrame) -> DataFrame:
        return log_df.withColumn("_age", F.expr(self._age)).where(
            "_age = 1 AND NOT _deleted"
        )

    def _tidy(self, generation: int) -> None:
        """Compact partitions that are at least half obsolete, and a generation's small files.

        Neither kind of compaction writes more rows than the original changes did.
        """
        log_df = self.log.read()
        if self.is_dated:
            written_partitions = self.log.partitions_of(
                log_df.where(F.col("_generation") == generation)
            )
            log_df = self.log.read(written_partitions)
        # Without date partitions, keep tombstones: the deleted row may be in an older partition.
        is_retained = F.expr(f"{self._age} = 1") & ~(
            F.col("_deleted") & F.lit(self.is_dated)
        )
        log_df = log_df.withColumns(
            {"_needed": is_retained, "_name": self.log.partition_name}
        )
        retained_ratios_df = log_df.groupBy("_name").agg(
            F.expr("avg(int(_needed)) AS share")
        )
        to_compact_df = retained_ratios_df.where(
            f"share <= 0.5 OR _name = '_generation={generation}'"
        )
        if partitions := [name for name, _ in to_compact_df.collect()]:
            retained_df = log_df.where(
                F.col("_needed") & F.col("_name").isin(partitions)
            )
            self.log.replace_partitions(retained_df, replacing=partitions)
