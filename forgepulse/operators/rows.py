"""Common helpers for filtering, ranking and creating small tables."""

import itertools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.storage import materialize

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
ROW_BITS = 33


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike dropna, this is pushed down to the scan."""
    for column in columns:
        df = df.where(F.col(column).isNotNull())
    return df


def top_k(
    df: DataFrame, k: int, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column.

    Spark also applies the row number limit before the shuffle, so each task emits at most `k`
    rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 0-based global row index, `position`, without a single-partition window.

    Rows are range-sorted and numbered per partition; only the partition sizes are collected.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_part", F.shiftright("_id", ROW_BITS))
    partition_sizes = dict(sorted(numbered.groupBy("_part").count().collect()))
    starts = zip(
        partition_sizes, itertools.accumulate(partition_sizes.values(), initial=0)
    )
    offsets = create_literal_table(
        df.sparkSession, starts, "_part bigint, _start bigint"
    )
    position = F.col("_start") + F.col("_id") % 2**ROW_BITS
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, position.alias("position")
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
