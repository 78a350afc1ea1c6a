"""Small synthetic test corpora generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.rows import create_literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ta ki mo ru se na pi lo ve du".split(),
    "bb": "sch ung eit ber zwi kra öl äch ste pf".split(),
    "cc": "ción ll ña qué os ez ja bó gui rr".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 + 34 = 46",
    "two words",
    "Ünïcode 😀😀 漢字かな é     \x1c \x85 ΟΔΟΣ. İ\x00 it's  spaced \n\n out  ",
    "<|endoftext|> <|ENDOFTEXT|> End.<|endoftext|>, a.b,c..'s I'LL",
    "ab " * 400,
    "z" * 3000,
]
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id line words group tile hash check label node count n key score kept ids spans data base "
    "quality votes weight perplexity component_id n_words n_removed part turns example"
).split()


def generate_prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate sentences in which a few short words are frequent and most long words are rare."""
    syllables, words = SYLLABLES[lang], []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 4, 4))))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence, langs: Sequence | None = None
) -> DataFrame:
    """Build a documents DataFrame with IDs from 0, plus dirty data that must not affect results.

    Adds duplicates of the first two rows, a null-text row for the first ID, a row with a null ID,
    and extra columns with conflicting names.
    """
    langs = langs or ["aa"] * len(texts)
    rows = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (text, lang) in enumerate(zip(texts, langs))
    ]
    if rows:
        rows += [*rows[:2], (0, None, None, None, None), (None, *rows[0][1:])]
    df = create_literal_table(spark, reversed(rows), DOCUMENT_SCHEMA).repartition(3)
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by the first column, asserting that it holds consecutive IDs from 0."""
    sorted_rows = sorted(df.collect(), key=lambda row: row[0])
    assert [row[0] for row in sorted_rows] == list(range(len(sorted_rows)))
    return sorted_rows


def connected_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels
