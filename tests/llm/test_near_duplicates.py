import random
from itertools import combinations

import pytest

from lotwatch.llm.lsh_forest import LshForest
from lotwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lotwatch.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    Rows,
    documents,
    generate_words,
    read_sample_rows,
    split_words,
)
from tests.support import values


def brute_force_near_duplicates(rows: Rows, width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {doc_id: doc_id for doc_id in shingles}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if components[a] != components[b] and 5 * min(
            len(set_a), len(set_b)
        ) >= 4 * max(len(set_a), len(set_b)):
            if set_a and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b):
                low, high = sorted((components[a], components[b]))
                components = {
                    key: low if label == high else label
                    for key, label in components.items()
                }
    return sorted(
        (key, len(shingles[key]), components[key], components[key] == key)
        for key in shingles
    )


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        generate_words(rng, 1)[0] if n in edit_positions else word
        for n, word in enumerate(words)
    ]


def assign_random_ids(rng: random.Random, texts: list[list[str]]) -> Rows:
    return list(
        zip(
            rng.sample(range(-5000, 5000), len(texts)),
            map(" ".join, texts),
            strict=True,
        )
    )


def test_eighty_percent_jaccard_threshold_is_inclusive(spark):
    def make_text(prefix: str, length: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(length))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("A", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    groups = find_near_duplicate_groups(documents(spark, rows), width=1)
    assert values(groups, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_detects_all_pairs_at_threshold(spark):
    texts = [[f"{doc // 2}-{n + doc % 2}" for n in range(9)] for doc in range(6000)]
    groups = find_near_duplicate_groups(
        documents(spark, enumerate(map(" ".join, texts))), width=1
    )
    assert values(groups.filter("kept"), "doc_id") == list(range(0, 6000, 2))


def test_detects_pair_among_documents_with_shared_boilerplate(spark):
    def make_text(name: int | str, n_unique_words: int) -> str:
        boilerplate = (f"b-{n}" for n in range(40))
        return " ".join(
            [*boilerplate, *(f"b-{name}-{n}" for n in range(n_unique_words))]
        )

    # These two are 80% similar, and distractors sort between them in every LSH tree they share.
    pair = [(-2, make_text("410x", 5)), (-1, make_text("410y", 5))]
    distractors = [(doc, make_text(doc, 40)) for doc in range(6000)]
    groups = find_near_duplicate_groups(documents(spark, pair + distractors), width=1)
    assert values(groups.filter("not kept"), "doc_id", "component_id") == [(-1, -2)]


@pytest.mark.parametrize("pairs", [1, 1500])
def test_all_matching_pairs_in_same_leaf_are_candidates(spark, pairs):
    rng = random.Random(0)
    sketches = [rng.randbytes(32) for _ in range(pairs)]
    signatures = spark.createDataFrame(
        [(doc, 100, sketches[doc // 2], [(7, 7)]) for doc in range(2 * pairs)],
        "doc_id long, n_shingles long, sketch binary, keys array<struct<root: long, path: long>>",
    )
    candidate_groups = dict(values(LshForest(width=1, percent=80).families(signatures)))
    assert all(
        candidate_groups[doc] == candidate_groups[doc + 1]
        for doc in range(0, 2 * pairs, 2)
    )
    assert len(set(candidate_groups.values())) == pairs


@pytest.mark.parametrize("tile_documents", [8, 256])
def test_star_chain_and_template_clusters_match_brute_force(spark, tile_documents):
    rng = random.Random(1)
    centre = generate_words(rng, 100)
    template = generate_words(rng, 100)
    chain = [generate_words(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], rng.choice([3, 5, 6])))
    star = [replace_random_words(rng, centre, rng.randrange(9)) for _ in range(120)]
    templated = [
        template + generate_words(rng, rng.randrange(8, 30)) for _ in range(60)
    ]
    rows = assign_random_ids(
        rng, [*chain, *star, *templated, *(generate_words(rng, 50) for _ in range(30))]
    )
    groups = find_near_duplicate_groups(
        documents(spark, rows), width=2, tile_documents=tile_documents
    )
    assert values(groups) == brute_force_near_duplicates(rows, 2)


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "one two",
                "ONE\ttwo",
                "two one",
                "É",
                "é",
            ]
        )
    )
    docs = documents(spark, [*rows, *rows[-3:], (None, "one two")])
    expected = brute_force_near_duplicates(rows, 5)
    assert values(find_near_duplicate_groups(docs)) == expected
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id", "row") == [
        (row[0], "own row") for row in expected if row[3]
    ]


def test_deduplicates_rows_with_same_id_and_different_texts(spark):
    assert (
        drop_near_duplicates(documents(spark, [(1, "one"), (1, "other")])).count() == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert values(find_near_duplicate_groups(documents(spark, []))) == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    assert values(near_duplicates(spark, sample_dir)) == brute_force_near_duplicates(
        read_sample_rows(sample_dir), 2
    )
