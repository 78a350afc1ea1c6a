import hashlib
import random

import pytest

from forgepulse.llm.chat import TURN_END, TURN_START, expand_replies
from forgepulse.llm.chat_audit import conversation_digests
from forgepulse.operators.rows import create_literal_table


def make_conversations(spark, rows):
    """Build a DataFrame of synthetic turns. The last two columns collide with the operator's."""
    schema = "conv_id bigint, turn bigint, role string, text string, part string, turns string"
    return create_literal_table(
        spark, [(*row, "clash", "clash") for row in rows], schema
    ).repartition(3)


def masked(row):
    return row.text[row.loss_start : row.loss_end]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_example_includes_prior_turns_with_loss_on_reply_only(spark):
    turns = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "1 < 2?"),
        ("assistant", "#yes"),
        ("user", "Bye"),
    ]
    turns_df = make_conversations(
        spark, [(1, turn, *row) for turn, row in enumerate(turns)]
    )
    first, second = sorted(expand_replies(turns_df).collect())
    assert first.text == "### User: Hi 😀</turn>\n### Assistant: Hello</turn>\n"
    assert (
        second.text
        == first.text + "### User: 1 \\< 2?</turn>\n### Assistant: \\#yes</turn>\n"
    )
    assert [masked(first), masked(second)] == ["Hello", "\\#yes"]

    parts = (
        expand_replies(turns_df, turns_per_part=1)
        .where("example = 4")
        .orderBy("part")
        .collect()
    )
    assert "".join(row.text for row in parts) == second.text
    assert list(map(masked, parts)) == ["", "", "", "\\#yes"]


@pytest.mark.parametrize("turns_per_part", [256, 3])
def test_adversarial_and_edge_case_turns_round_trip(spark, salted, turns_per_part):
    rng = random.Random(12)
    fragments = [
        "\\",
        "#",
        "### Assistant: ",
        "</turn>",
        "\n",
        "<",
        "/",
        ": ",
        "ok",
        "😀",
        "$0",
        "\r",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "Assistant",
        "Role x",
        "a: #b\\",
        "",
        None,
    ]

    def generate_text():
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=6))] * 6])

    rows = [
        (
            rng.choice([0, rng.randrange(40)]),
            rng.choice([None, *range(-2, 12)]),
            rng.choice(roles),
            generate_text(),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:20],
        (50, 0, "assistant", "long \\ " * 50_000),
        (51, 0, "user", "unanswered"),
    ]
    turns_df = make_conversations(spark, [*rows, (None, 0, "assistant", "nobody's")])
    examples_df = expand_replies(
        turns_df, keep_unanswered=True, turns_per_part=turns_per_part
    )

    expected = []
    for conv_id in sorted({row[0] for row in rows}):
        turns = sorted(
            (-9 if turn is None else turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        replies = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    assert (
        sorted(row[:5] for row in conversation_digests(examples_df).collect())
        == expected
    )
    full_text = "".join(row.text for row in examples_df.where("is_complete").collect())
    assert full_text.count(TURN_START) == full_text.count(TURN_END.strip()) == len(rows)


def test_empty_table(spark):
    assert conversation_digests(expand_replies(make_conversations(spark, []))).isEmpty()
