"""Per-stage and end-to-end corpus pipeline tests using injected cases and dirty rows."""

import hashlib
import random
import re
import string

import pytest

import corpus_pipeline
from forgepulse.operators.rows import create_literal_table
from forgepulse.storage import materialize
from tests.llm.corpora import documents, apply_random_edits, generate_prose

rng = random.Random(17)
ITEM = generate_prose(rng, 40)
FOOTER = generate_prose(rng, 15)
CLEAN_TEXTS = [
    generate_prose(rng, 20_000),
    *(f"{generate_prose(rng, 150)}\n{generate_prose(rng, 150)}" for _ in range(9)),
]
INJECTED_CASES = {
    "first footer": f"{generate_prose(rng, 100)}\n{FOOTER}",
    "second footer": f"{generate_prose(rng, 100)}\n{FOOTER}",
    "exact copy": CLEAN_TEXTS[1],
    "rewrapped near copy": apply_random_edits(
        rng, CLEAN_TEXTS[2].replace("\n", " "), 2
    ),
    "leak": f"{generate_prose(rng, 50)} {apply_random_edits(rng, ITEM, 3)} {generate_prose(rng, 50)}",
    "other script": "жизнь прекрасна",
    "digits": "12 34",
    "empty": "",
    "null": None,
}
TEXTS = [*CLEAN_TEXTS, *INJECTED_CASES.values()]
CASE_IDS = {case: len(CLEAN_TEXTS) + i for i, case in enumerate(INJECTED_CASES)}
DROPPED_CASES_BY_STAGE = {
    "language_id": ["other script", "digits", "empty", "null"],
    "line_dedup": ["exact copy"],
    "jaccard_join": ["exact copy", "rewrapped near copy"],
    "decontamination": ["leak"],
    "byte_bpe": [],
}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = create_literal_table(
        spark, [(0, ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def doc_ids_excluding(cases):
    return sorted(set(range(len(TEXTS))) - {CASE_IDS[case] for case in cases})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_drops_only_expected_documents(spark, data_dir, name, stage):
    result_df = materialize(
        stage(spark, documents(spark, TEXTS, ["aa"] * 9 + [None] * 10), data_dir)
    )
    assert sorted(row.doc_id for row in result_df.collect()) == doc_ids_excluding(
        DROPPED_CASES_BY_STAGE[name]
    )
    if name != "byte_bpe":
        assert tuple(result_df.columns) == corpus_pipeline.COLUMNS
        rows = sorted(result_df.collect())
        assert [row.text for row in rows[: len(CLEAN_TEXTS)]] == CLEAN_TEXTS
        assert all(row.n_chars == len(row.text or "") for row in rows)


def test_drops_unknown_latin_script_languages_and_keeps_unseen_text_in_known_languages(
    spark,
):
    local_rng = random.Random(18)

    def generate_words(alphabet, word_length):
        return " ".join(
            "".join(local_rng.choices(alphabet, k=word_length)) for _ in range(60)
        )

    # Synthetic data: random letters, and a language with long words and a large alphabet.
    cjk_chars = [chr(0x4E00 + i) for i in range(300)]
    train_texts = [
        generate_prose(local_rng, 2000),
        generate_prose(local_rng, 2000, "bb"),
        generate_words(cjk_chars, 40),
    ]
    mixed_text = (
        f"{generate_prose(local_rng, 30)} {generate_prose(local_rng, 30, 'bb')}"
    )
    held_out = [
        generate_prose(local_rng, 60),
        generate_prose(local_rng, 60, "bb"),
        mixed_text,
        generate_words(cjk_chars, 20),
    ]
    unknown_lang_texts = [
        generate_prose(local_rng, 60, "cc"),
        generate_words(string.ascii_lowercase, 6),
    ]
    docs_df = documents(
        spark,
        train_texts + held_out + unknown_lang_texts,
        ["aa", "bb", "dd"] + [None] * 6,
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(train_texts + held_out))
    )


def test_end_to_end_run_encodes_filtered_documents(spark, data_dir):
    docs_df = documents(spark, TEXTS, ["aa"] * 9 + [None] * 10)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    expected_texts = {
        doc_id: TEXTS[doc_id]
        for doc_id in doc_ids_excluding(
            case for cases in DROPPED_CASES_BY_STAGE.values() for case in cases
        )
    }
    expected_texts[CASE_IDS["second footer"]] = INJECTED_CASES[
        "second footer"
    ].removesuffix(f"\n{FOOTER}")
    result_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256")
    expected_digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }
    assert dict(result_df.collect()) == expected_digests


def test_empty_table(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_tokenization_stage_uses_one_python_worker_per_task(spark, capsys):
    corpus_pipeline.encode_tokens(
        spark, documents(spark, ["one two", None]), ""
    ).explain()
    post_join_plan = capsys.readouterr().out.partition("Join")[0]
    assert re.findall("MapInArrow|EvalPython", post_join_plan) == ["MapInArrow"]
