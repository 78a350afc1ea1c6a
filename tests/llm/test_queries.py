"""Validate queries on the shared tables against SQL, reference tokenizers or held-out labels."""

import hashlib
import zlib
from statistics import mean

import numpy as np
import pytest
from tokenizers import Tokenizer

from forgepulse.crosscheck import load_crosscheck_sql
from forgepulse.llm import queries
from forgepulse.llm.corpus import read_table
from forgepulse.llm.vocabularies import WORD_BPE, vocabulary_path
from tests.compare import assert_matches_sql, shared_data_dir
from tests.llm.test_byte_bpe import REFERENCE_ENCODING


def join_query_with_table(spark, query, table_name):
    data_dir = shared_data_dir("sf0.01")
    return query(spark, data_dir).join(
        read_table(spark, data_dir, table_name), "doc_id"
    )


@pytest.mark.parametrize(
    "query, scale",
    [(queries.near_duplicates, "sf0.01"), (queries.repeated_substrings, "sf0.001")],
)
def test_query_matches_reference_sql(spark, query, scale):
    data_dir = shared_data_dir(scale)
    assert_matches_sql(
        query(spark, data_dir), load_crosscheck_sql(query.__name__), data_dir
    )


def test_byte_bpe_digests(spark):
    data_dir = shared_data_dir("sf0.001")
    expected = []
    for doc in sorted(read_table(spark, data_dir, "documents").collect()):
        token_ids = np.array(REFERENCE_ENCODING.encode_ordinary(doc.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (token_ids, doc.text.encode())
        )
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert sorted(queries.byte_bpe_round_trip(spark, data_dir).collect()) == expected


def test_token_file_digests(spark):
    data_dir = shared_data_dir("sf0.001")
    expected = []
    offset = 0
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_BPE))
    for doc in sorted(read_table(spark, data_dir, "documents").collect()):
        token_ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(queries.token_file_round_trip(spark, data_dir).collect()) == expected


def test_language_id_accuracy_on_held_out_documents(spark):
    rows = (
        join_query_with_table(spark, queries.predicted_languages, "documents")
        .where("held_out")
        .collect()
    )
    assert len(rows) > 200 and mean(row.lang_pred == row.lang for row in rows) > 0.99


def test_unsupervised_quality_rules_match_labels(spark):
    data_dir = shared_data_dir("sf0.01")
    predictions_df = (
        queries.rule_quality(spark, data_dir).where("NOT base_failed").drop("quality")
    )
    rows = predictions_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert mean(row.kept == row.quality for row in rows) > 0.99


def test_perplexity_keeps_good_documents_and_drops_most_bad_ones(spark):
    rows = join_query_with_table(spark, queries.perplexity_quality, "labels").collect()
    assert mean(row.kept for row in rows if row.quality) > 0.95
    assert mean(row.kept for row in rows if not row.quality) < 0.4
