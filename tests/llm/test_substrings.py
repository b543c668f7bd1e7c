import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotwatch.llm import substrings
from lotwatch.llm.arrays import window_hashes
from lotwatch.llm.queries import repeated_passages
from lotwatch.llm.substrings import find_long_factors, remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    Rows,
    collect_by_id,
    documents,
    read_sample_rows,
    split_words,
)
from tests.support import values


def brute_force_substring_dedup(rows: Rows, window: int) -> list[tuple]:
    first_doc_by_ngram, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduped_text))
    return sorted(result)


def cut(spark, rows: Rows, **settings) -> list[tuple]:
    return values(
        remove_duplicate_substrings(documents(spark, rows), **settings).drop("spans")
    )


@given(
    st.lists(st.integers(0, 2)),
    st.lists(st.integers(0, 2)),
    st.integers(1, 4),
    st.booleans(),
)
def test_factors_cover_shared_windows_despite_hash_collisions(
    target, reference, window, force_collisions
):
    arrays = [np.array(tokens, np.int64) for tokens in (target, reference)]
    seed_hashes = [
        window_hashes(tokens.astype(np.uint64) * (not force_collisions), window)
        for tokens in arrays
    ]
    factors = find_long_factors(
        arrays[0], seed_hashes[0], arrays[1], seed_hashes[1], window
    )
    reference_ngrams = [reference[n : n + window] for n in range(len(reference))]
    match_starts = [
        n
        for n in range(len(target) - window + 1)
        if target[n : n + window] in reference_ngrams
    ]
    covered = {pos for start, end in factors for pos in range(start, end)}
    assert covered == {
        start + offset for start in match_starts for offset in range(window)
    }


def test_minimum_duplicate_length_is_thirteen_words(spark):
    words = [f"w{n}" for n in range(13)]
    texts = [words, ["c", *words[:12], "d"], ["a", *words, "b"], [*words[:12], "W12"]]
    results = collect_by_id(
        remove_duplicate_substrings(documents(spark, enumerate(map("\n".join, texts))))
    )
    assert [results[n]["n_removed"] for n in range(4)] == [0, 0, 13, 0]
    assert (results[2]["text"], results[2]["spans"]) == (
        "a b",
        [{"start": 1, "end": 14}],
    )


@pytest.mark.parametrize(("window", "block_words"), [(7, 5), (9, 256)])
def test_matches_brute_force_across_blocks_and_buckets(
    spark, monkeypatch, window, block_words
):
    monkeypatch.setattr(substrings, "_BUCKET_BYTES", 2000)
    monkeypatch.setattr(substrings, "_INDEX_SLICE_BYTES", 1000)
    rng = random.Random(window)
    doc_ids = rng.sample(range(-(2**40), 2**40), 120)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(90))))
        for doc_id in doc_ids
    ]
    assert cut(
        spark, rows, window=window, block_words=block_words
    ) == brute_force_substring_dedup(rows, window)


def test_handles_edge_case_texts_and_duplicate_ids(spark):
    passage = " ".join("abcdefghijklmn")
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, passage),
        (20, passage),
        (21, passage),
        (21, "other"),
    ]
    assert cut(spark, [*rows, (None, passage)]) == brute_force_substring_dedup(rows, 13)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert cut(spark, rows) == brute_force_substring_dedup(rows, 13)


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    expected = [
        row[:3] for row in brute_force_substring_dedup(read_sample_rows(sample_dir), 13)
    ]
    assert values(repeated_passages(spark, sample_dir).drop("kept_sha256")) == expected
