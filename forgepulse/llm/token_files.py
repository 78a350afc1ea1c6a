"""Storage for tokenized documents as entropy-coded binary blocks that can be decoded in parallel.

A dataset is a directory of three Parquet tables. Spark writes them, so they can be on any storage
that Spark supports, and task retries do not create duplicates.

    blocks        blocks in the `rans` format, in ascending `doc_id` order, each with its
                  document id range, its shard and its token offset within that shard
    frequencies   the frequency table shared by all blocks
    shards        the token offset of each shard; written last to mark the dataset as complete
"""

import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgepulse.llm.arrays import Ragged, to_numpy
from forgepulse.llm.corpus import checkpoint_to_storage, deduplicate_documents
from forgepulse.llm.rans import BlockCodec, scale_counts
from forgepulse.llm.tasks import Batches, map_slices
from forgepulse.llm.words import split_words
from forgepulse.operators.rows import create_literal_table
from forgepulse.storage import release_snapshots

BLOCK_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, "
    "tokens_before bigint, n_tokens bigint, block binary"
)
# Blocks are large and already compressed. Small row groups let tasks read one file in parallel.
BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
# Limits the size of each worker's cache of encoded words.
WORD_CACHE_SIZE = 1_000_000
# Bytes of text tokenized per batch. Larger batches mean fewer repeated lookups of the same word.
TEXT_BYTES = 3 * 2**20
# A delimiter that rarely occurs in text. A slice that contains it is encoded word by word.
SEPARATOR = "\x01"


def vocabulary_size(tokenizer_path: str) -> int:
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1


def token_id_dtype(vocab_size: int) -> str:
    """Return the dtype for packing token ids before storage: two bytes if all fit, else four."""
    return "<u2" if vocab_size <= 2**16 else "<u4"


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, by_word: bool = False
) -> DataFrame:
    """Tokenize each document into `ids`, terminated by `end_id` and packed as `token_id_dtype`.

    Set `by_word` only for an uncased tokenizer that drops whitespace, never merges across it, and
    never merges a letter with a full stop or comma. Workers then cache each word's encoding, which
    gives the same ids much faster. Null text is treated as empty. See `deduplicate_documents` for
    how document ids and other columns are handled.
    """
    vocab_size = vocabulary_size(tokenizer_path)
    if not 0 <= end_id < vocab_size:
        raise ValueError(f"the end id {end_id} is not in the vocabulary")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse their copy of a broadcast across tasks, so the word cache persists too.
    broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))

    def encode(batches: Batches) -> Iterator[tuple]:
        encoder = _Encoder(*broadcast.value, token_id_dtype(vocab_size))
        for batch in _coalesce_batches(batches, TEXT_BYTES):
            ids = (encoder.by_word if by_word else encoder.whole)(batch["text"])
            values = np.insert(ids.values, ids.offsets[1:], end_id)
            yield batch["doc_id"], Ragged(
                values, ids.offsets + np.arange(len(ids) + 1)
            ).to_binary()

    return map_slices(deduplicate_documents(docs), encode, "doc_id bigint, ids binary")


def write_tokens(
    tokens: DataFrame, path: str, vocab_size: int, block_bytes: int = 2**20
) -> None:
    """Write the output of `tokenize` as a new dataset; an existing one is never overwritten.

    A block contains whole documents and is closed once their packed ids reach `block_bytes`. Empty
    input produces a readable, empty dataset.
    """
    spark = tokens.sparkSession
    dtype = token_id_dtype(vocab_size)
    tokens = checkpoint_to_storage(
        tokens.select("doc_id", "ids").where(F.col("doc_id").isNotNull())
    )
    frequencies = scale_counts(_count_ids(tokens, vocab_size))
    freq_df = create_literal_table(
        spark, enumerate(frequencies.tolist()), "id int, frequency int"
    )
    freq_df.coalesce(1).write.parquet(f"{path}/frequencies")

    def encode(batches: Batches) -> Iterator[tuple]:
        codec, offset = BlockCodec(frequencies), 0
        for batch in _coalesce_batches(batches, block_bytes):
            doc_ids = to_numpy(batch["doc_id"])
            ids = Ragged.from_binary(batch["ids"], dtype)
            num_tokens = len(ids.values)
            block = codec.encode(doc_ids, ids)
            yield batch["shard"][:1], doc_ids[:1], doc_ids[-1:], [offset], [
                num_tokens
            ], [block]
            offset += num_tokens

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = map_slices(
        ordered.withColumn("shard", F.spark_partition_id()), encode, BLOCK_SCHEMA
    )
    blocks.write.options(**BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")
    release_snapshots(tokens)

    sizes = dict(
        sorted(_read_blocks(spark, path).groupBy("shard").sum("n_tokens").collect())
    )
    shard_offsets = zip(sizes, itertools.accumulate(sizes.values(), initial=0))
    shards = create_literal_table(spark, shard_offsets, "shard int, start bigint")
    shards.coalesce(1).write.parquet(f"{path}/shards")


def read_tokens(
    spark: SparkSession, path: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `ids` (little-endian 32-bit integers), `n_tokens` and `start`.

    `start` is the document's global token offset. If the inclusive `doc_range` is given, only the
    blocks that overlap it are decoded. A checksum mismatch in a block fails the read.
    """
    freq_table = spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("id")
    frequencies = freq_table["frequency"].to_numpy()
    min_id, max_id = doc_range or (-(2**63), 2**63 - 1)
    blocks = (
        _read_blocks(spark, path)
        .where((F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id))
        .join(F.broadcast(spark.read.parquet(f"{path}/shards")), "shard")
        .select((F.col("start") + F.col("tokens_before")).alias("start"), "block")
    )

    def decode(batches: Batches) -> Iterator[tuple]:
        codec = BlockCodec(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, ids = codec.decode(row["block"])
                yield doc_ids, row["start"] + ids.offsets[
                    :-1
                ], ids.lengths, ids.to_binary()

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_slices(blocks, decode, schema).where(
        F.col("doc_id").between(min_id, max_id)
    )


class _Encoder:
    def __init__(self, tokenizer_json: str, cache: dict[str, bytes], dtype: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache, self.dtype = cache, dtype

    def whole(self, texts: pa.Array) -> Ragged:
        return self._encode(texts.fill_null("").to_pylist())

    def by_word(self, texts: pa.Array) -> Ragged:
        if len(self.cache) > WORD_CACHE_SIZE:
            self.cache.clear()
        words, distinct_words = split_words(texts)
        parts, terms = _normalise_words(distinct_words)
        packed_ids = list(map(self.cache.get, terms))
        misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            misses, to_numpy(self._encode_words(terms[misses].tolist()).to_binary())
        ):
            self.cache[terms[i]] = packed_ids[i] = ids
        encodings = Ragged.from_binary(pa.array(packed_ids, pa.binary()), self.dtype)
        return words.substitute(parts.substitute(encodings))

    def _encode_words(self, words: list[str]) -> Ragged:
        """Encode words in concatenated batches, as per-call overhead costs as much as a word."""
        texts = [
            f" {SEPARATOR} ".join([*batch, ""])
            for batch in itertools.batched(words, 200)
        ]
        ids = self._encode(texts).values
        separator_ids = self._encode([SEPARATOR]).values
        is_separator = np.isin(ids, separator_ids)
        if len(separator_ids) != 1 or is_separator.sum() != len(words):
            return self._encode(words)
        return Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )

    def _encode(self, texts: list[str]) -> Ragged:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = Ragged.from_lists(
            pa.array([enc.ids for enc in encodings], pa.list_(pa.uint32()))
        )
        return ids.with_values(ids.values.astype(self.dtype))


def _normalise_words(words: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Normalise and dictionary-encode words, so that `Word,` becomes `word` and a comma."""
    raw = Ragged.from_binary(words)
    data = np.append(raw.values, np.uint8(0))
    first_bytes = data[raw.offsets]
    data[raw.offsets[(first_bytes >= ord("A")) & (first_bytes <= ord("Z"))]] += ord(
        "a"
    ) - ord("A")
    is_boundary = np.roll((data >= ord("a")) & (data <= ord("z")), 1)
    is_boundary &= (data == ord(".")) | (data == ord(","))
    is_boundary[raw.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    parts = Ragged(data, offsets).to_binary().view(pa.string()).dictionary_encode()
    part_indices = Ragged(
        to_numpy(parts.indices), np.searchsorted(offsets, raw.offsets)
    )
    return part_indices, to_numpy(parts.dictionary)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _count_ids(tokens: DataFrame, vocab_size: int) -> np.ndarray:
    def count_tokens(batches: Batches) -> Iterator[tuple]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = Ragged.from_binary(batch["ids"], token_id_dtype(vocab_size)).values
            counts += np.bincount(ids, minlength=vocab_size)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_slices(tokens.select("ids"), count_tokens, "id int, n bigint")
    token_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(vocab_size, np.int64)
    totals[token_counts["id"].to_numpy()] = token_counts["n"].to_numpy()
    return totals


def _coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Combine consecutive slices into batches of at least `min_bytes`; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
