"""Corpus pipeline: language filtering, line and document deduplication, decontamination, BPE.

Each stage takes the session, the previous stage's output and the data directory. All but the last
return the columns of `documents` and drop any others. Rows with a null `doc_id` are dropped, rows
are deduplicated by `doc_id`, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import byte_bpe, language_id
from forgepulse.llm.corpus import (
    WORD_PATTERN,
    read_table,
    checkpoint_to_storage,
    deduplicate_documents,
)
from forgepulse.llm.decontamination import find_benchmark_matches
from forgepulse.llm.jaccard_join import near_duplicate_groups
from forgepulse.llm.line_dedup import dedup_lines
from forgepulse.llm.vocabularies import BYTE_BPE, vocabulary_path
from forgepulse.operators.skew import lookup_join
from forgepulse.storage import release_snapshots

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents in a language that appears in the labelled training documents.

    Scoring is based on vocabulary coverage, so an unseen language can pass if the labelled
    documents share or quote most of its words. Null and empty texts are dropped. A null `lang`
    is filled with the predicted language.
    """
    predictions = language_id.identify(docs, language_id.train(docs), keep=COLUMNS[1:])
    accepted = predictions.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines, and drop documents left with no words as a result.

    A text with no lines removed is unchanged, even if it is null or empty.
    """
    docs = _select_unique_documents(docs)
    has_removed_lines = F.col("n_removed") > 0
    deduplicated = dedup_lines(docs).where(
        ~has_removed_lines | F.col("text").rlike(WORD_PATTERN)
    )
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars"))
    updated_docs = deduplicated.join(docs.drop("text"), "doc_id").withColumn(
        "n_chars", n_chars
    )
    return updated_docs.select(*COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts with no words are always kept."""
    docs = _select_unique_documents(docs)
    groups = near_duplicate_groups(docs, words=5, threshold=0.8)
    return _exclude_documents(docs, groups.where("doc_id != component_id"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    docs = _select_unique_documents(docs)
    return _exclude_documents(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids` and decoded-text hash. Null text is treated as empty."""
    ranks = byte_bpe.load_ranks(vocabulary_path(BYTE_BPE))
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_copied_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
        release_snapshots(previous)
    return docs


def _select_unique_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_documents(docs, *COLUMNS[2:])


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return lookup_join(
        docs, checkpoint_to_storage(excluded_docs.select("doc_id")), ["doc_id"], "anti"
    )
