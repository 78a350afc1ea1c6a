import random
import re

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm import byte_bpe, queries
from forgepulse.llm.vocabularies import BYTE_BPE, vocabulary_path
from forgepulse.operators.rows import create_literal_table
from forgepulse.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose
from tests.stages import collect_stage_metrics

RANKS = byte_bpe.load_ranks(vocabulary_path(BYTE_BPE))
REFERENCE_ENCODING = tiktoken.Encoding(
    "ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


@pytest.mark.parametrize("hot_words", [0, 5, 2**18])
def test_encoding_matches_tiktoken_and_round_trips(spark, hot_words):
    rng = random.Random(10)
    noise = [
        "".join(rng.choices("  \n\t'stlr.,9é漢\xa0\u2003", k=60)) for _ in range(300)
    ]
    texts = [
        generate_prose(rng, 20_000),
        generate_prose(rng, 300, "cc"),
        *noise,
        *EDGE_CASE_TEXTS,
    ]
    encoded_df = byte_bpe.encode(documents(spark, texts), RANKS, hot_words)
    result = collect_by_id(byte_bpe.decode(encoded_df, RANKS))
    assert [row.ids for row in result] == [
        REFERENCE_ENCODING.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in result] == [(text or "").encode() for text in texts]


@settings(max_examples=500, deadline=None)
@given(st.text("aeinrstéß漢", min_size=1, max_size=80))
def test_merges_by_rank_then_left_to_right(word):
    assert byte_bpe.merge_bytes(
        word.encode(), RANKS
    ) == REFERENCE_ENCODING.encode_ordinary(word)


def test_decode_handles_null_empty_and_unknown_ids(spark):
    rows = [(0, None, 1), (1, [], 1), (2, [RANKS[b"a"], 10**6], 1), (3, [None], 1)]
    encoded_df = create_literal_table(
        spark, rows, "doc_id bigint, ids array<int>, decoded int"
    )
    assert [
        row.decoded for row in collect_by_id(byte_bpe.decode(encoded_df, RANKS))
    ] == [b"", b"", None, None]


def test_round_trip_uses_one_python_worker_per_task(spark, tmp_path, capsys):
    documents(spark, ["one two", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    queries.byte_bpe_round_trip(spark, str(tmp_path)).explain()
    post_join_plan = capsys.readouterr().out.partition("Join")[0]
    assert re.findall("MapInArrow|EvalPython", post_join_plan) == ["MapInArrow"]


def test_joins_do_not_reshuffle_grouped_words_and_documents(spark, salted):
    num_docs = 500
    tables_before = spark.catalog.listTables()
    docs_df = spark.range(num_docs).selectExpr("id AS doc_id", "string(id) AS text")
    stages = collect_stage_metrics(
        spark, lambda: byte_bpe.encode(docs_df, RANKS).collect()
    )
    # Word counts, cold words, their encodings and document layouts are each shuffled once.
    assert sum(stage.rows_shuffled for stage in stages) // num_docs == 4
    assert spark.catalog.listTables() == tables_before


def test_skew_join_splits_frequent_word_too_long_to_broadcast(spark, salted):
    num_docs, text = 2000, "-" * 80
    docs_df = spark.range(0, num_docs, numPartitions=8).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "3",
    }
    result = []
    with session_settings(spark, skew_settings):
        stages = collect_stage_metrics(
            spark, lambda: result.extend(byte_bpe.encode(docs_df, RANKS).collect())
        )
    assert [row.ids for row in result] == [
        REFERENCE_ENCODING.encode_ordinary(text)
    ] * num_docs
    (join_stage,) = (
        stage
        for stage in stages
        if stage.rows_fetched >= num_docs and stage.rows_shuffled == num_docs
    )
    assert join_stage.tasks > 3


def test_shuffle_joins_handle_null_empty_and_duplicate_rows(spark, salted):
    rows = [
        (None, "no id"),
        (0, "a"),
        (0, "b c"),
        (1, None),
        (2, ""),
        (3, "b c"),
        (3, "b c"),
    ]
    docs_df = create_literal_table(spark, rows, "doc_id bigint, text string")
    expected_ids = REFERENCE_ENCODING.encode_ordinary("b c")
    assert collect_by_id(byte_bpe.encode(docs_df, RANKS)) == [
        (0, expected_ids),
        (1, []),
        (2, []),
        (3, expected_ids),
    ]
    assert byte_bpe.encode(docs_df.limit(0), RANKS).isEmpty()


def test_empty_table(spark):
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), RANKS), RANKS
    ).isEmpty()


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError):
        byte_bpe.encode(documents(spark, ["a"]), {b"a": 0})
