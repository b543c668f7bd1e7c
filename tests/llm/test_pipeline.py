"""The planted insults and credentials are made up for the tests."""

import random

import pytest
from pyspark.sql.functions import inline, length

from corpus_pipeline import STAGES, run
from lotwatch.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
)
from tests.support import values


def with_lengths(docs):
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def test_each_stage_removes_only_targeted_content(spark, sample_dir):
    rng = random.Random(0)
    clean_texts = [" ".join(generate_words(rng, 200)) for _ in range(4)]
    (benchmark_text,) = read_sample_rows(sample_dir, "benchmark", ["text"])[0]
    texts_by_id = {
        1: clean_texts[0],
        2: f"{clean_texts[1]} you stupid idiot, worthless moron",
        3: f"{clean_texts[0]} and a little more",
        4: f"{clean_texts[2]}\n{benchmark_text}",
        5: f"{clean_texts[3]} password: hunter-22 end",
    }
    rows = [
        *texts_by_id.items(),
        (1, clean_texts[0]),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, "lost"),
    ]
    docs = with_lengths(documents(spark, rows))
    edge_case_ids = list(range(10, 10 + len(EDGE_CASE_TEXTS)))
    expected_ids_by_stage = [[1, 1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    for (_, stage), expected_ids in zip(
        STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        output_df = materialize(stage(spark, docs, sample_dir))
        assert (
            output_df.dtypes == docs.dtypes
            and values(output_df, "doc_id") == expected_ids + edge_case_ids
        )
        docs = output_df

    redacted = f"{clean_texts[3]} [SECRET] end"
    assert values(docs.filter("doc_id = 5"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    pieces_df = STAGES[-1][1](spark, docs, sample_dir).select(
        "doc_ids", inline("pieces")
    )
    first_pieces_df = pieces_df.filter("start = 0 AND array_contains(doc_ids, doc_id)")
    assert values(first_pieces_df, "doc_id") == [1, 5, *edge_case_ids]


@pytest.mark.parametrize("stage", dict(STAGES).values())
def test_stage_handles_empty_input(spark, small_dir, stage):
    assert stage(spark, with_lengths(documents(spark, [])), small_dir).count() == 0


def test_run_packs_most_of_the_sample(spark, small_dir):
    packed_count = (
        run(spark, small_dir).select(inline("pieces")).filter("start = 0").count()
    )
    assert 0.7 < packed_count / len(read_sample_rows(small_dir)) < 0.95
