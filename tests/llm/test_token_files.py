import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from forgepulse.llm import tasks
from forgepulse.llm.arrays import Ragged
from forgepulse.llm.rans import BlockCodec, CorruptBlockError, scale_counts
from forgepulse.llm.token_files import (
    SEPARATOR,
    read_tokens,
    tokenize,
    vocabulary_size,
    write_tokens,
)
from forgepulse.llm.vocabularies import WORD_BPE, vocabulary_path
from forgepulse.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose


@pytest.mark.parametrize(
    "name, by_word", [(WORD_BPE, True), ("byte_bpe_50k.json", False)]
)
def test_tokens_round_trip_across_multiple_shards_and_blocks(
    spark, tmp_path, monkeypatch, name, by_word
):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 500)
    rng = random.Random(11)
    random_texts = [
        "".join(rng.choices("  \n'sAB.,9é\u0301Σ\xa0", k=60)) for _ in range(300)
    ]
    texts = [generate_prose(rng, 20_000), *random_texts, *EDGE_CASE_TEXTS]
    path = vocabulary_path(name)
    tokens_df = tokenize(documents(spark, texts), path, end_id=1, by_word=by_word)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(tokens_df, str(tmp_path), vocabulary_size(path), block_bytes=1000)

    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    result = collect_by_id(read_tokens(spark, str(tmp_path)))
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in result] == expected
    end_offsets = list(itertools.accumulate(map(len, expected)))
    assert [row.start + row.n_tokens for row in result] == end_offsets
    assert (
        sorted(read_tokens(spark, str(tmp_path), (40, 140)).collect()) == result[40:141]
    )

    blocks = pq.read_table(tmp_path / "blocks").to_pydict()
    assert blocks["first_doc_id"] == sorted(blocks["first_doc_id"])
    assert 1 < len(set(blocks["shard"])) < len(blocks["shard"])


def test_tokenize_handles_text_containing_separator(spark):
    path = vocabulary_path(WORD_BPE)
    text = f"one {SEPARATOR} two{SEPARATOR}"
    (row,) = tokenize(documents(spark, [text]), path, end_id=1, by_word=True).collect()
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(row.ids, "<u2").tolist() == [*expected, 1]


def test_empty_dataset_round_trips_and_rejects_overwrite(spark, tmp_path):
    tokens_df = tokenize(documents(spark, []), vocabulary_path(WORD_BPE), end_id=1)
    write_tokens(tokens_df, str(tmp_path), 100)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException):
        write_tokens(tokens_df, str(tmp_path), 100)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 5, 70_000]), max_size=700),
        min_size=1,
        max_size=4,
    )
)
def test_any_block_round_trips(rows):
    ids = Ragged.of([np.array(row, np.uint32) for row in rows])
    codec = BlockCodec(scale_counts(np.bincount(ids.values, minlength=1)))
    doc_ids, decoded = codec.decode(codec.encode(np.arange(len(rows)) - 2, ids))
    assert (doc_ids[0], [row.tolist() for row in decoded]) == (-2, rows)


def test_codec_compresses_near_entropy_and_detects_corruption():
    ids = np.random.default_rng(0).zipf(1.2, 300_000) % 5000
    counts = np.bincount(ids)
    codec = BlockCodec(scale_counts(counts))
    block = codec.encode(np.array([1]), Ragged.of([ids]))
    assert 8 * len(block) < 1.03 * -np.log2(counts[ids] / len(ids)).sum()
    assert (codec.decode(block)[1].values == ids).all()

    for corrupt_block in (
        block[:-1],
        block[:999] + bytes([block[999] ^ 1]) + block[1000:],
        b"",
    ):
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        BlockCodec(scale_counts(counts + 1)).decode(block)
