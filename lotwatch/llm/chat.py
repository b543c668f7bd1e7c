r"""Vectorized chat formatting using columnar byte buffers.

Each turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent content from injecting
turn delimiters, roles and texts are escaped by inserting a backslash after each ``<`` that precedes
``|`` or a backslash. A newline in a role is escaped as ``<\n``. ``parse_turns`` reverses both.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from lotwatch.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    string_array,
    utf8_bytes,
)
from lotwatch.operators.joins import salted_join
from lotwatch.operators.running import add_running_totals
from lotwatch.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_SEGMENTS = (TURN_START, "role", "\n", "text", TURN_END)
_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_SCHEMA = (
    "conv_id bigint, part bigint, n_parts bigint, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training text.

    Returns ``conv_id``, the formatted ``text``, ``n_turns`` and ``loss_spans``, the end-exclusive
    code point ranges covering the content of each ``loss_role`` turn. To bound task memory and row
    size, each conversation is split into ``n_parts`` rows of up to ``turns_per_part`` turns, with
    a zero-based index in ``part``.

    Turns are sorted by turn number (nulls first), then role and text. Duplicate rows are kept as
    separate turns. Null roles and texts are treated as empty, and long texts are not truncated.
    Rows with a null ``conv_id`` are dropped and extra columns are ignored. Empty input produces
    empty output.
    """
    valid_turns = turns.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("bigint"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )

    def format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _format_parts(batch, loss_role)
            for batch in _align_batches_to_parts(split_batches(batches))
        )

    return (
        _assign_parts(valid_turns, turns_per_part)
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", *_TURN_SORT_COLUMNS)
        .mapInArrow(format_batches, _SCHEMA)
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text back into the original ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(content: str) -> str:
    return re.sub(
        r"<\\([\\|n])", lambda m: "\n" if m[1] == "n" else f"<{m[1]}", content
    )


def _escape(contents: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(contents, r"<([\\|])", r"<\\\1")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only multi-part conversations need row numbering."""
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(col("count") > turns_per_part).drop("count")
    )
    single_part_cols = {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    if long_conv_ids.isEmpty():
        return turns.withColumns(single_part_cols)
    short_conv_turns, long_conv_turns = (
        salted_join(
            turns, long_conv_ids, ["conv_id"], how, spread_by=_TURN_SORT_COLUMNS
        )
        for how in ("left_anti", "left_semi")
    )
    numbered_turns = add_running_totals(
        long_conv_turns, ["conv_id"], _TURN_SORT_COLUMNS, place=lit(1)
    ).selectExpr(
        *turns.columns,
        f"(place - 1) div {turns_per_part} AS part",
        f"(place_total - 1) div {turns_per_part} + 1 AS n_parts",
    )
    return short_conv_turns.withColumns(single_part_cols).unionByName(numbered_turns)


def _part_starts(turns: pa.RecordBatch) -> np.ndarray:
    conv_ids = turns["conv_id"].to_numpy()
    parts = turns["part"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (conv_ids[1:] != conv_ids[:-1]) | (parts[1:] != parts[:-1])]
    )


def _align_batches_to_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch on part boundaries, buffering the last part as it may continue in the next batch."""
    pending = []
    for batch in batches:
        turns = pa.concat_batches([*pending, batch])
        last_part_start = int(_part_starts(turns)[-1])
        if last_part_start:
            yield turns[:last_part_start]
        pending = [turns[last_part_start:]]
    yield from pending


def _format_parts(turns: pa.RecordBatch, loss_role: str) -> pa.RecordBatch:
    contents = {
        "role": pc.replace_substring(_escape(turns["role"]), "\n", r"<\n"),
        "text": _escape(turns["text"]),
    }
    n_segments = len(_SEGMENTS)
    byte_lengths = np.tile([len(segment) for segment in _SEGMENTS], (len(turns), 1))
    char_lengths = byte_lengths.copy()
    for name, content in contents.items():
        byte_lengths[:, _SEGMENTS.index(name)] = pc.binary_length(content)
        char_lengths[:, _SEGMENTS.index(name)] = pc.utf8_length(content)
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    char_offsets = lengths_to_offsets(char_lengths.ravel())

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    target = np.frombuffer(buffer, np.uint8)
    for segment_idx, segment in enumerate(_SEGMENTS):
        if segment in contents:
            source, _ = utf8_bytes(contents[segment])
        else:
            source = np.tile(np.frombuffer(segment.encode(), np.uint8), len(turns))
        target[
            concat_ranges(
                byte_offsets[segment_idx:-1:n_segments], byte_lengths[:, segment_idx]
            )
        ] = source

    part_bounds = np.r_[_part_starts(turns), len(turns)]
    is_loss_turn = pc.equal(turns["role"], loss_role).to_numpy(zero_copy_only=False)
    base_offsets = np.repeat(
        char_offsets[part_bounds[:-1] * n_segments], np.diff(part_bounds)
    )[is_loss_turn]
    loss_segments = np.flatnonzero(is_loss_turn) * n_segments + _SEGMENTS.index("text")
    spans = [
        char_offsets[loss_segments] - base_offsets,
        char_offsets[loss_segments + 1] - base_offsets,
    ]
    return pa.record_batch(
        {
            **{
                name: turns[name].take(part_bounds[:-1])
                for name in ("conv_id", "part", "n_parts")
            },
            "n_turns": np.diff(part_bounds),
            "text": string_array(byte_offsets[part_bounds * n_segments], buffer),
            "loss_spans": list_array(
                lengths_to_offsets(is_loss_turn)[part_bounds],
                pa.StructArray.from_arrays(spans, ["start", "end"]),
            ),
        }
    )
