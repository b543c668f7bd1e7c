"""All conversations here are made up for the tests."""

import random

from pyspark.sql.functions import lit

from lotwatch.llm.chat import TURN_START, format_conversations, parse_turns, unescape

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def run_chat_formatting(spark, rows: list[tuple], **settings) -> list[dict]:
    turns = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"part": lit("x"), "place": lit(1)}
    )
    parts = format_conversations(turns, **settings).toArrow()
    return parts.sort_by([("conv_id", "ascending"), ("part", "ascending")]).to_pylist()


def get_loss_span_texts(part: dict) -> list[str]:
    return [
        unescape(part["text"][span["start"] : span["end"]])
        for span in part["loss_spans"]
    ]


def test_applies_template_and_measures_loss_spans_in_code_points(spark):
    (part,) = run_chat_formatting(
        spark, [(7, 1, "assistant", "Café"), (7, 0, "user", "😀?")]
    )
    assert (
        part["text"]
        == "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\nCafé<|im_end|>\n"
    )
    assert (part["n_turns"], part["loss_spans"]) == (2, [{"start": 52, "end": 56}])


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "é",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (n // 5, n % 5, rng.choice(["assistant", generate_text()]), generate_text())
        for n in range(3000)
    ]
    parts = run_chat_formatting(spark, rng.sample(rows, len(rows)))
    assert [turn for part in parts for turn in parse_turns(part["text"])] == [
        r[2:] for r in rows
    ]
    assert all(part["text"].count(TURN_START) == 5 for part in parts)
    assistant_texts = [text for _, _, role, text in rows if role == "assistant"]
    assert [
        text for part in parts for text in get_loss_span_texts(part)
    ] == assistant_texts


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, 10 * n, "user", str(n)) for n in range(250)]
    rows += [(2, n, "user", "") for n in range(100)]
    parts = run_chat_formatting(spark, rows, turns_per_part=100)
    part_metadata = [
        (part["conv_id"], part["part"], part["n_parts"], part["n_turns"])
        for part in parts
    ]
    assert part_metadata == [
        (1, 0, 3, 100),
        (1, 1, 3, 100),
        (1, 2, 3, 50),
        (2, 0, 1, 100),
    ]
    assert parse_turns("".join(part["text"] for part in parts)) == [
        row[2:] for row in rows
    ]


def test_handles_nulls_ties_duplicates_and_texts_exceeding_batch_size(spark):
    long_text = "é" * 1_500_000
    turns = [(None, None, None), (0, "user", "a"), (0, "user", "b"), (0, "user", "b")]
    turns += [
        (1, "assistant", long_text),
        (2, "assistant", None),
        (3, "assistant", long_text),
    ]
    (part,) = run_chat_formatting(
        spark, [(None, 0, "user", "lost"), *((1, *turn) for turn in turns[::-1])]
    )
    assert parse_turns(part["text"]) == [
        (role or "", text or "") for _, role, text in turns
    ]
    assert get_loss_span_texts(part) == [long_text, "", long_text]


def test_empty_input_returns_no_rows(spark):
    assert run_chat_formatting(spark, []) == []
