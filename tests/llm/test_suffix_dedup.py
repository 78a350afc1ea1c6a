import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm import suffix_dedup, tasks
from forgepulse.llm.arrays import Ragged
from forgepulse.llm.suffix_dedup import remove_duplicate_substrings
from forgepulse.llm.suffix_sort import (
    HASH_BASE,
    HashedText,
    find_anchors,
    repeated_windows,
    sort_suffixes,
)
from forgepulse.operators.rows import create_literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_prose,
)


def removal_masks(texts, window):
    seen = set()
    for data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        yield mask


def assert_matches_reference(spark, texts, window, make_df=documents):
    encoded = [(text or "").encode() for text in texts]
    result = collect_by_id(remove_duplicate_substrings(make_df(spark, texts), window))
    for row, data, mask in zip(
        result, encoded, removal_masks(encoded, window), strict=True
    ):
        assert list(map(tuple, row.spans)) == [
            match.span() for match in re.finditer(b"\1+", mask)
        ]
        assert row.kept == bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        assert row.n_bytes == len(data)


def corpus():
    rng = random.Random(4)
    texts = [
        generate_prose(rng, rng.randint(5, 200), lang) for lang in ("aa", "cc") * 10
    ]
    texts += [apply_random_edits(rng, text, rng.randint(0, 3)) for text in texts * 2]
    shared_text = generate_prose(rng, 18)
    texts += [
        f"{generate_prose(rng, 9)} {shared_text[n % 30 :]} {generate_prose(rng, 9)}"
        for n in range(80)
    ]
    passage = generate_prose(rng, 60)
    texts += [
        passage[:70],
        passage[70:140],
        passage[:140],
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
    ]
    return [*texts, *EDGE_CASE_TEXTS, generate_prose(rng, 20_000) + texts[3]]


@pytest.mark.parametrize("window", [100, 7])
def test_matches_brute_force(spark, window):
    assert_matches_reference(spark, corpus(), window)


def test_matches_brute_force_when_splitting_long_texts_and_skewed_buckets(
    spark, salted, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "PIECE_WINDOWS", 256)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 600)
    monkeypatch.setattr(tasks, "SLICE_BYTES", 1500)
    assert_matches_reference(spark, corpus(), 100)


def test_keeps_occurrence_with_lowest_doc_id_regardless_of_row_order(spark, tmp_path):
    def make_unordered_df(spark, texts):
        rows = random.Random(8).sample(list(enumerate(texts)), len(texts))
        path = f"{tmp_path}/documents.parquet"
        create_literal_table(spark, rows, "doc_id bigint, text string").coalesce(
            1
        ).write.parquet(path)
        return spark.read.parquet(path)

    assert_matches_reference(spark, corpus(), 100, make_unordered_df)


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=6), st.integers(1, 12))
def test_anchored_suffixes_find_every_repeated_window(texts, window):
    encoded = [text.encode() for text in texts]
    rows = Ragged.of([np.frombuffer(data, np.uint8) for data in encoded])
    starts, ends, _ = repeated_windows(
        rows.values, find_anchors(rows, window)[0], window
    )
    mask = bytearray(len(rows.values))
    for start, end in zip(starts, ends):
        mask[start:end] = b"\1" * (end - start)
    assert mask == b"".join(removal_masks(encoded, window))


# With a hash base of 1, all anagrams collide.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
def test_sort_suffixes_handles_hash_collisions(base):
    data = bytes(random.Random(5).choices(b"ab", k=500))
    starts = np.arange(len(data))
    text = HashedText(np.frombuffer(data, np.uint8), base)
    suffix_array = sort_suffixes(
        text, np.zeros_like(starts), starts, len(data) - starts
    )
    assert np.argsort(suffix_array.rank).tolist() == sorted(
        starts.tolist(), key=lambda start: data[start:]
    )
