import random

from forgepulse.llm import language_id
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_prose,
)


def test_classifies_held_out_texts_unseen_words_and_edge_cases(spark):
    rng = random.Random(16)
    langs = list(SYLLABLES) * 20
    train_texts = [generate_prose(rng, 100, lang) for lang in langs]
    model = language_id.train(
        documents(spark, [*train_texts, None, "жизнь"], [*langs, "dd", None])
    )
    assert sorted(model.languages) == list(SYLLABLES)

    held_out = [
        generate_prose(rng, 20_000 if i == 0 else 8, lang)
        for i, lang in enumerate(langs)
    ]
    unseen_words = ["".join(rng.choices(SYLLABLES[lang], k=9)) for lang in langs]
    texts = [*held_out, *unseen_words, "жизнь", *EDGE_CASE_TEXTS]
    result = collect_by_id(
        language_id.identify(documents(spark, texts, ["wrong"] * len(texts)), model)
    )
    assert [row.lang_pred for row in result[:120]] == langs * 2
    assert min(row.score for row in result[:120]) > 0.9
    assert result[120].score == 0
    for row, text in zip(result, texts):
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_known_words_override_character_features_and_ties_favor_majority_language(
    spark,
):
    train_df = documents(
        spark, ["tata tatat both", "tatata zzz both " * 2], ["aa", "bb"]
    )
    result_df = language_id.identify(
        documents(spark, ["tatata", "tata", "both"]), language_id.train(train_df)
    )
    assert [
        (row.lang_pred, round(row.score, 2)) for row in collect_by_id(result_df)
    ] == [("bb", 1), ("aa", 1), ("bb", 0.5)]


def test_empty_tables(spark):
    model = language_id.train(documents(spark, []))
    assert language_id.identify(documents(spark, []), model).isEmpty()
    assert language_id.identify(documents(spark, ["text"]), model).collect() == [
        (0, "und", 0)
    ]
