"""Queries that run each operator with its standard parameters on the tables in a data directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import byte_bpe, language_id, quality_rules, token_files
from forgepulse.llm.arrays import Ragged
from forgepulse.llm.corpus import read_table
from forgepulse.llm.decontamination import flag_contamination
from forgepulse.llm.jaccard_join import near_duplicate_groups
from forgepulse.llm.line_dedup import dedup_lines
from forgepulse.llm.perplexity_filter import filter_by_perplexity
from forgepulse.llm.suffix_dedup import remove_duplicate_substrings
from forgepulse.llm.tasks import with_derived_column
from forgepulse.llm.vocabularies import BYTE_BPE, WORD_BPE, vocabulary_path
from forgepulse.storage import create_scratch_folder

END_OF_DOCUMENT = 1


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = byte_bpe.load_ranks(vocabulary_path(BYTE_BPE, tokenizer_dir))
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    decoded = byte_bpe.decode(encoded, ranks)
    return with_derived_column(
        decoded, "ids_sha256 string", _ids_sha256, "ids array<int>"
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    tokenizer_path = vocabulary_path(WORD_BPE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    tokens = token_files.tokenize(docs, tokenizer_path, END_OF_DOCUMENT, by_word=True)
    output_dir = str(create_scratch_folder(spark, "tokens"))
    token_files.write_tokens(
        tokens, output_dir, token_files.vocabulary_size(tokenizer_path)
    )
    stored = token_files.read_tokens(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near-duplicate copy of a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts and a digest of the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and its weakly supervised quality filter result."""
    scored = quality_rules.score_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents `held_out` of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the perplexity filter with high-quality, non-toxic documents as the trusted set."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return filter_by_perplexity(read_table(spark, data_dir, "documents"), trusted)


def _ids_sha256(ids: pa.Array) -> pa.Array:
    digests = [
        hashlib.sha256(row.astype("<u4")).hexdigest() for row in Ragged.from_lists(ids)
    ]
    return pa.array(digests, pa.string())
