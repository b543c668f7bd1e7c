"""All insults here, and their misspellings, are made up for the tests."""

import random
from collections import Counter
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm.lexicon import LexiconAutomaton, allowed_edits
from lotwatch.llm.queries import toxicity_scores
from lotwatch.llm.toxicity import Evidence, ToxicityModel
from lotwatch.llm.toxicity_training import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    read_sample_rows,
)

MODEL = ToxicityModel(dict.fromkeys(["Nitwit", "blockhead", "dunder-"], Evidence()))
LABELS_SCHEMA = "doc_id bigint, label int"


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def assess_texts(spark, model: ToxicityModel, texts: list) -> list[dict]:
    docs = documents(spark, enumerate(texts))
    rows_by_id = collect_by_id(
        docs.select("doc_id", model.assess("text").alias("found"))
    )
    return [rows_by_id[n]["found"] for n in range(len(texts))]


@settings(deadline=None)
@given(
    st.lists(st.from_regex(r"[abé]{3,10}-?", fullmatch=True), max_size=5),
    st.lists(st.text("abéz", min_size=1, max_size=12), max_size=40),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    words += [
        variant for t in terms for variant in (t[1] + t[0] + t[2:-1], f"z{t[:-1]}a")
    ]
    expected = []
    for word in words:
        candidates = []
        for term_index, term in enumerate(terms):
            ends = range(len(word)) if term.endswith("-") else [len(word)]
            edits = min(distance(term.rstrip("-"), word[:end]) for end in ends)
            candidates += [(edits, term_index)] * (edits <= allowed_edits(term))
        expected += [(word, *min(candidates))] if candidates else []
    text = " ".join(words)
    matches = LexiconAutomaton(terms).find(np.array([*map(ord, text)], np.uint16))
    assert [
        (text[a:b], edits, term) for a, b, term, edits in zip(*matches, strict=True)
    ] == expected


def test_hits_include_offsets_and_edit_distances(spark):
    (result,) = assess_texts(
        spark, MODEL, ["😀 N1TW1T!! nit*it, blokchaed dunderheads knitwear"]
    )
    assert [
        (hit["start"], hit["end"], hit["term"], hit["edits"]) for hit in result["hits"]
    ] == [
        (2, 8, "Nitwit", 0),
        (11, 17, "Nitwit", 1),
        (19, 28, "blockhead", 2),
        (29, 40, "dunder-", 0),
    ]


def test_matches_phrases_and_elongated_words_at_original_offsets(spark):
    terms = ["nitwit", "go boil your head", "half-baked oaf-", "zzz", "", "?!"]
    cases = {
        "Oh...   niiiiitwit, nitwitttt!!": [("niiiiitwit", 1), ("nitwitttt", 1)],
        "😀 Go,  boil\nyuor head, nitwit": [("Go,  boil\nyuor head", 1), ("nitwit", 0)],
        "half baked oafs": [("half baked oafs", 0)],
        "zz zzz": [("zzz", 0)],
        "Now go boil your": [],
        "head of cabbage": [],
    }
    results = assess_texts(
        spark, ToxicityModel(dict.fromkeys(terms, Evidence())), list(cases)
    )
    for (text, expected), result in zip(cases.items(), results, strict=True):
        assert [
            (text[hit["start"] : hit["end"]], hit["edits"]) for hit in result["hits"]
        ] == expected


def test_quoted_and_reported_insults_are_not_toxic(spark):
    cases = {
        "What a nitwit.": ("plain", True),
        "You are a nitwitt.": ("aimed", True),
        'The sign read "go home, nitwit" in red.': ("quoted", False),
        "Sie rief „nitwit“ und ging.": ("quoted", False),
        "> you nitwit\nPlease be polite.": ("quoted", False),
        "He called me a nitwit.": ("reported", False),
        'He said "hello" and left. Nitwit! I said "bye".': ("plain", True),
    }
    results = assess_texts(spark, MODEL, list(cases))
    assert [
        (result["hits"][0]["context"], result["score"] >= 0.5) for result in results
    ] == [*cases.values()]


def test_edge_case_texts_score_low_and_long_text_is_not_truncated(spark):
    *edge_case_results, long_result = assess_texts(
        spark, MODEL, [*EDGE_CASE_TEXTS, "fine " * 600_000 + "blockhead"]
    )
    assert (
        all(0 <= result["score"] < 0.1 for result in edge_case_results)
        and long_result["score"] > 0.5
    )


def test_learned_lexicon_flags_misspellings_but_not_similar_benign_words(spark):
    rng = random.Random(0)

    def make_text(*extra_words: str) -> str:
        return " ".join(
            [*generate_words(rng, 30, 300), *extra_words, *generate_words(rng, 30, 300)]
        )

    insults = ["wretch", "scoundrel", "zorblat", "zorblax", "zorblem", "zorblum"]
    toxic_texts = [make_text(*rng.choices(insults, k=3)) for _ in range(40)]
    clean_texts = [make_text("wrench" if n % 9 else "") for n in range(300)]
    rows = list(enumerate(toxic_texts + clean_texts))
    labels = [(n, int(n < 40)) for n, _ in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows + rows[:5]), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    unseen = [
        make_text("wertch", "scoundrl"),
        make_text("zorblings", "ZORBLA"),
        make_text("wrench " * 5),
        make_text(),
    ]
    predictions = [
        result["score"] >= 0.5 for result in assess_texts(spark, model, unseen)
    ]
    assert predictions == [True, True, False, False]


def test_empty_training_set_uses_only_seed_terms(spark):
    model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA), ["nitwit"]
    )
    assert [
        result["score"] > 0.5 for result in assess_texts(spark, model, ["nitwit", "hi"])
    ] == [True, False]
    assert assess_texts(spark, model, []) == []


def test_uninformative_training_set_yields_low_scores(spark):
    labels_df = spark.createDataFrame(
        [(n, int(n == 3)) for n in range(len(EDGE_CASE_TEXTS))], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, enumerate(EDGE_CASE_TEXTS)), labels_df)
    assert (
        not model.terms and assess_texts(spark, model, ["anything"])[0]["score"] < 0.5
    )


def test_error_rates_on_held_out_sample(spark, large_dir):
    scores = collect_by_id(toxicity_scores(spark, large_dir))
    labels = read_sample_rows(large_dir, "labels", ["doc_id", "toxic", "quality"])
    outcomes = Counter(
        (toxic, scores[n]["predicted"], quality)
        for n, toxic, quality in labels
        if scores[n]["held_out"]
    )
    true_positives = outcomes[1, 1, 0] + outcomes[1, 1, 1]
    assert outcomes[0, 1, 0] + outcomes[0, 1, 1] <= 0.05 * true_positives
    assert outcomes[1, 0, 1] <= 0.05 * outcomes[1, 1, 1]
    # Some low-quality sample documents are labelled toxic despite containing no toxic words.
    assert outcomes[1, 0, 0] + outcomes[1, 0, 1] <= 0.1 * true_positives
