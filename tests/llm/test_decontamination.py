"""All questions and names here are made up for the tests."""

import random

from lotwatch.llm import decontamination
from lotwatch.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from lotwatch.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    read_sample_rows,
)
from tests.support import values

TEMPLATE = (
    "{0} walks {1} to the old market and then buys {2} ripe melons for {3} aunt. "
    "If {4} drops one melon on the way back, how many melons does {5} bring home?"
)
QUESTION = TEMPLATE.format("Ann", "3 miles", "five", "her", "Ann", "Ann")


def run_benchmark_matching(
    spark, texts: list, items: list[tuple] = ((7, QUESTION),), **settings
):
    benchmark = spark.createDataFrame(list(items), "item_id bigint, text string")
    return find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark, **settings
    )


def test_detects_verbatim_and_reparameterised_questions(spark):
    texts = [
        f"Homework:\n{QUESTION}\nAnswer: 4",
        QUESTION.upper().replace(" ", " \n"),
        TEMPLATE.format("Bo Li", "4.5 km", "1,200", "his", "Bo Li", "Bo Li"),
        TEMPLATE.format("Bo", "4 km", "12", "his", "Bo", "Bo").replace("melon", "pear"),
        "Ann walks 3 miles to the old mill, and brings home five melons.",
    ]
    matches = collect_by_id(run_benchmark_matching(spark, texts))
    assert sorted(matches) == [0, 1, 2, 3]
    assert [matches[n]["verbatim"] for n in range(4)] == [True, True, False, False]
    assert [matches[n]["share"] == 1 for n in range(4)] == [True, True, True, False]


def test_template_match_requires_consistent_slot_values(spark):
    template = (
        "{} gives {} plums to {} and then {} takes back {} plums from {} again today."
    )
    item = template.format("Ann", 5, "Bo", "Ann", 2, "Bo")
    slot_values = [("Cy", 9, "Di", "Cy", 4, "Di"), ("Cy", 9, "Di", "Ed", 4, "Flo")]
    matches = run_benchmark_matching(
        spark, [template.format(*args) for args in slot_values], [(1, item)]
    )
    assert values(matches, "doc_id") == [0]


def test_long_item_requires_thirteen_word_overlap(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    words = [f"w{n}" for n in range(40)]
    texts = [" ".join(words[5:18]), " ".join(words[5:17]), " ".join(words[17:24])]
    matches = run_benchmark_matching(spark, texts, [(1, " ".join(words))])
    assert values(matches, "doc_id", "matched_tokens") == [(0, 13)]


def test_handles_short_null_and_duplicate_items(spark):
    items = [
        (1, "why is the sky blue"),
        (2, "so short"),
        (3, None),
        (4, ""),
        (None, QUESTION),
    ]
    items += [(1, "why is the sky blue"), (5, "Why is the sky blue?")]
    texts = [
        *EDGE_CASE_TEXTS,
        "filler " * 400_000 + "Why is the sky blue?",
        "so short",
        QUESTION,
    ]
    assert values(run_benchmark_matching(spark, texts, items), "doc_id", "item_id") == [
        (len(EDGE_CASE_TEXTS), 1)
    ]


def test_shared_instruction_does_not_cause_join_explosion(spark):
    rng = random.Random(0)
    instruction = generate_words(rng, 16)
    items = [
        (n, " ".join(instruction + generate_words(rng, 20 - (n == 5))))
        for n in range(100)
    ]
    texts = [items[42][1], *(" ".join(instruction + [f"x{n}"]) for n in range(1, 100))]
    matches = values(
        run_benchmark_matching(spark, texts, items).drop("share", "verbatim")
    )
    assert matches == sorted(
        [(0, 42, 36, False), *((n, 5, 16, True) for n in range(100))]
    )


def test_boilerplate_pruning_preserves_flagged_documents_and_best_matches(spark):
    rng = random.Random(0)
    phrases = [generate_words(rng, length) for length in (8, 9, 11, 14)]
    items = [
        rng.choice(phrases) + generate_words(rng, 6) + rng.choice(phrases)
        for _ in range(40)
    ]
    excerpts = (
        rng.choice(items)[rng.randrange(12) :][: rng.randrange(25)] for _ in range(200)
    )
    texts, items = [*map(" ".join, excerpts)], list(enumerate(map(" ".join, items)))
    unpruned, pruned = (
        run_benchmark_matching(spark, texts, items, stock_from=n) for n in (1000, 3)
    )
    max_overlaps = [
        values(matches.groupBy("doc_id").max("matched_tokens"))
        for matches in (unpruned, pruned)
    ]
    assert max_overlaps[0] == max_overlaps[1] and 40 < len(max_overlaps[0]) < 160
    assert set(values(pruned.drop("stock_only"))) < set(
        values(unpruned.drop("stock_only"))
    )


def test_report_and_filter_keep_clean_rows(spark):
    docs = documents(
        spark, [(1, QUESTION), (1, QUESTION), (2, None), (2, None), (None, "lost")]
    )
    benchmark = spark.createDataFrame([(7, QUESTION)], "item_id bigint, text string")
    matches = find_benchmark_matches(docs, benchmark)
    report = contamination_report(docs, matches).drop(
        "matched_tokens", "share", "verbatim"
    )
    assert values(report) == [(1, True, 1, 7)] * 2 + [(2, False, 0, None)] * 2
    assert values(drop_contaminated(docs, matches)) == values(docs.filter("doc_id = 2"))


def test_empty_input_returns_no_rows(spark):
    assert (
        run_benchmark_matching(spark, []).count()
        == run_benchmark_matching(spark, [QUESTION], []).count()
        == 0
    )


def test_flags_sample_documents_containing_full_items(spark, sample_dir):
    items = [
        " ".join(text.split())
        for (text,) in read_sample_rows(sample_dir, "benchmark", ["text"])
    ]
    texts = {
        doc_id: " ".join(text.split()) for doc_id, text in read_sample_rows(sample_dir)
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = set(
        values(
            benchmark_contamination(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    )
    assert verbatim_ids <= flagged_ids and len(flagged_ids) <= 1.15 * len(verbatim_ids)
