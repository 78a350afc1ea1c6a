"""Skew-resistant joins and partition sizing helpers.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing downstream reuses the partitioning. Joining a DataFrame to its own aggregate meets
neither condition, so hot keys are salted explicitly here.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.rows import create_literal_table
from forgepulse.session import session_settings

ROWS_PER_KEY_SETTING = "spark.forgepulse.rowsPerKey"
ROWS_PER_TASK_SETTING = "spark.forgepulse.rowsPerTask"
BYTES_PER_TASK_SETTING = "spark.forgepulse.bytesPerTask"
BROADCAST_ROWS_SETTING = "spark.forgepulse.broadcastRows"

# Caps the broadcast list of hot keys. Any key past the cap is joined unsalted, and cannot
# account for more than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Maximum size, in 64-bit words, of the Bloom filter broadcast before a semi-join.
BLOOM_FILTER_WORDS = 2**21


def rows_per_key(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task should process for one key."""
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count: at least one per core, capped at the shuffle partition count."""
    num_partitions = max(
        rows // rows_per_key(spark), spark.sparkContext.defaultParallelism
    )
    return min(num_partitions, get_shuffle_partitions(spark))


def scale_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, scaled up if needed to limit the rows per task."""
    return max(
        rows // int(spark.conf.get(ROWS_PER_TASK_SETTING, "250000")),
        get_shuffle_partitions(spark),
    )


def repartition_by_size(
    rows: DataFrame, estimated_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `estimated_rows` to limit task size.

    A later aggregation or window on those keys needs no further shuffle. There is no map-side
    aggregation, so the keys should not be heavily skewed.
    """
    return rows.repartition(
        scale_shuffle_partitions(rows.sparkSession, estimated_rows), *keys
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Limit the input size per task for jobs in this context that read the file scan `rows`.

    Spark sizes tasks by compressed bytes, but the hash table for a distinct count is tens of times
    larger. This shrinks both scan and shuffle partitions, with a shuffle partition per scan task.
    Unlike `repartition_by_size`, it preserves map-side aggregation and needs no row count.
    """
    spark = rows.sparkSession
    task_bytes = int(spark.conf.get(BYTES_PER_TASK_SETTING, str(4 * 1024 * 1024)))
    size_settings = {
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        # Keep Spark's default ratio so that small files are still packed into one task.
        "spark.sql.files.openCostInBytes": str(task_bytes // 32),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
    }
    with session_settings(spark, size_settings):
        # Use a new DataFrame, because `rows` keeps the partitioning from its original plan.
        num_partitions = max(
            rows.select("*").rdd.getNumPartitions(), get_shuffle_partitions(spark)
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            yield


class HotKeys:
    """Detects keys with too many rows for one task and salts them.

    Detection scans the key columns, so `rows` should be cheap to re-read.
    Salting is a no-op if there are no hot keys.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
    ):
        spark = rows.sparkSession
        self._hash = F.xxhash64(*keys)
        max_splits = 4 * get_shuffle_partitions(spark)
        hot_keys = (
            rows.groupBy(self._hash.alias("hash"))
            .agg(
                F.ceil(F.count("*") / (rows_per_task or rows_per_key(spark))).alias(
                    "splits"
                )
            )
            .where(F.col("splits") > 1)
            .orderBy(F.desc("splits"), "hash")
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        splits = [(key.hash, min(key.splits, max_splits)) for key in hot_keys]
        self._splits = (
            create_literal_table(spark, splits, "_hash bigint, _splits int")
            if hot_keys
            else None
        )
        self.salted_keys = [*keys, "_salt"] if hot_keys else list(keys)

    def only_hot(self, rows: DataFrame) -> DataFrame:
        if self._splits is None:
            return rows.limit(0)
        return rows.join(
            F.broadcast(self._splits), self._hash == F.col("_hash"), "semi"
        )

    def flag(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether the row has a hot key."""
        if self._splits is None:
            return rows.withColumn(output_col, F.lit(False))
        joined_df = rows.join(
            F.broadcast(self._splits), self._hash == F.col("_hash"), "left"
        )
        return joined_df.select(
            *rows.columns, F.col("_splits").isNotNull().alias(output_col)
        )

    def scatter(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Salt each hot key's rows, assigning the same salt to rows with equal `by` values.

        Without `by`, the salt depends on row content and input partition but not on row order,
        so duplicate rows are distributed too, and task retries assign the same salts.
        """
        if self._splits is None:
            return rows
        salt_hash = (
            F.xxhash64(*by) if by else F.xxhash64(F.spark_partition_id(), *rows.columns)
        )
        return self._salted(
            rows.withColumn("_salt", salt_hash), F.pmod("_salt", "_splits").cast("int")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value."""
        if self._splits is None:
            return rows
        return self._salted(rows, F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(F.broadcast(self._splits), self._hash == F.col("_hash"), "left")
            .fillna({"_splits": 1})
            .withColumn("_salt", salt)
            .drop("_hash", "_splits")
        )


def skew_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the equivalent of `rows.join(other_df, keys, how)`, salting hot keys in `rows`."""
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a {how} join would return the repeated rows of the other side"
        )
    hot_keys = HotKeys(rows, keys)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(other_df), hot_keys.salted_keys, how)
        .drop("_salt")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join to a narrow lookup table, broadcasting it if small enough and salting otherwise.

    `lookup_df` is counted, so it should be materialized, unless `at_most` bounds its row count.
    """
    broadcast_threshold = int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, "500000")
    )
    if (lookup_df.count() if at_most is None else at_most) <= broadcast_threshold:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    if how == "semi":
        rows = apply_bloom_filter(rows, lookup_df, keys)
    return skew_join(rows, lookup_df, keys, how)


def apply_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter out most rows whose keys are not in `lookup_df`, without shuffling `rows`.

    Uses a single-hash Bloom filter, so there are no false negatives (nulls compare equal). The
    filter has a fixed size: more lookup keys only increase the false positive rate.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_index = key_hash.bitwiseAND(63)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(bloom_filter_df), might_contain, "semi")
