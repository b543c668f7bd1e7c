"""The low-quality texts here are deliberately corrupted for the tests."""

import random

import pytest

from lotwatch.llm.quality import QualitySettings, fit_quality
from lotwatch.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    read_sample_rows,
)
from tests.support import values

LABELS_SCHEMA = "doc_id bigint, label int"


def examples(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate documents: even IDs are high quality; odd IDs differ in word shape or one bigram."""
    rng = random.Random(seed)
    transforms = [
        lambda words: [*words, "now buy"],
        lambda words: [w.upper() + "!" for w in words],
    ]
    transforms += [transforms[0], lambda words: [*words, "buy now"]]
    return [
        (n, " ".join(transforms[n % 4](generate_words(rng, 12, 50))))
        for n in range(count)
    ]


def compute_scores(spark, model, rows) -> list[float]:
    scored_df = documents(spark, rows).select("doc_id", model.score("text"))
    return [score for _, score in values(scored_df)]


def fit_model(spark, rows, partitions: int = 3, **settings):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows] + [(0, None), (None, 1)]
    docs = documents(spark, rows, partitions)
    return fit_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), QualitySettings(**settings)
    )


@pytest.mark.parametrize("shard_bytes", [40_000, 2**23])
def test_model_learns_word_order_and_shape_features(spark, shard_bytes):
    model = fit_model(spark, examples(0, 2000), shard_bytes=shard_bytes)
    scores = compute_scores(spark, model, examples(1, 200))
    assert [score > 0.5 for score in scores] == [True, False] * 100


def test_model_is_invariant_to_partitioning_row_order_and_duplicates(spark):
    rows = examples(0, 200)
    settings = {"shard_bytes": 4000, "max_examples": 150}
    baseline = fit_model(spark, rows, 1, **settings)
    variant = fit_model(spark, rows[::-1] * 2, 5, **settings)
    assert compute_scores(spark, baseline, rows) == compute_scores(spark, variant, rows)


def test_strong_l1_penalty_produces_sparse_weights(spark):
    unregularized, regularized = (
        fit_model(spark, examples(0, 200), l1=l1) for l1 in (0.0, 1.0)
    )
    assert 0 < len(regularized.features) < len(unregularized.features) / 10


def test_fits_and_scores_edge_case_texts(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    scores = compute_scores(spark, fit_model(spark, rows), rows)
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )


def test_empty_training_set_yields_neutral_scores(spark):
    model = fit_model(spark, [])
    assert (
        compute_scores(spark, model, [(1, "text")]),
        compute_scores(spark, model, []),
    ) == ([0.5], [])


def test_accuracy_on_held_out_sample(spark, sample_dir):
    scores = collect_by_id(quality_scores(spark, sample_dir))
    labels = read_sample_rows(sample_dir, "labels", ["doc_id", "quality"])
    correct = [
        label == scores[doc_id]["predicted"]
        for doc_id, label in labels
        if scores[doc_id]["held_out"]
    ]
    assert sum(correct) >= 0.98 * len(correct)
