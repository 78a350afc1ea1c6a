"""Document conventions and checkpointing helpers shared by all operators."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.sources.extracts import extract_path
from forgepulse.storage import clean_up_shuffle_files, materialize, release_snapshots

# Words are delimited by ASCII whitespace.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(extract_path(data_dir, name))


def deduplicate_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last.

    Only `doc_id`, `text` and `columns` are selected, to avoid column name collisions. Rows with a
    null `doc_id` are dropped. Texts are shuffled only if a scan of the ids finds duplicates.
    """
    df = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *columns
    )
    df = df.where(F.col("doc_id").isNotNull())
    if not df.groupBy("doc_id").count().where("count > 1").count():
        return df
    max_row = F.max(F.struct("text", *columns)).alias("row")
    return df.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")


def checkpoint_to_storage(df: DataFrame, grouped_by: str | None = None) -> DataFrame:
    """Write an expensive result to shared storage, compressed, and free its shuffle files."""
    snapshot = materialize(df, compression="zstd", grouped_by=grouped_by)
    clean_up_shuffle_files(df.sparkSession)
    return snapshot


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a bounded result via a checkpoint, as a direct collect would pin shuffle files."""
    snapshot = checkpoint_to_storage(df)
    table = snapshot.toArrow()
    release_snapshots(snapshot)
    return table
