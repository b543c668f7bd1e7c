"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each task packs its own partition online, so no shuffle is needed and only partially filled windows
are kept in memory.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from tokenizers import Tokenizer

from lotwatch.llm.arrays import list_array, lengths_to_offsets, split_batches
from lotwatch.llm.tables import select_texts
from lotwatch.llm.tokenizing import ColumnTokenizer

_PIECE_FIELDS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "offset")
_SCHEMA = (
    "input_ids array<int>, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)
# Tokenize in large slices, since they have a higher proportion of repeated words.
_MAX_SLICE_BYTES = 2**25
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A slice of token ``ids`` at position ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = self._replace(ids=self.ids[:length].copy())
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


Window = list[Piece]


class SumOfSquaresPacker:
    """Balances open windows across fill levels, so most piece lengths can fill one exactly."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.at_level = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[Window]] = [[] for _ in range(capacity)]
        self.n_open = 0

    def best_level(self, length: int) -> int:
        """Return the fill level where adding ``length`` minimizes the sum of squared window counts.

        Level 0 opens a new window. Empty and full windows are not counted; ties go to the fullest.
        """
        cost_delta = 2 * self.at_level[length:] + 1
        cost_delta[-1] = 0
        cost_delta[1:] -= 2 * self.at_level[1 : len(cost_delta)] - 1
        cost_delta[1:][self.at_level[1 : len(cost_delta)] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, remaining: Piece) -> Iterator[Window]:
        """Add a document, splitting it only if it exceeds capacity, and yield completed windows."""
        while len(remaining.ids):
            piece, remaining = remaining.cut(self.capacity)
            yield from self._place(piece, self.best_level(len(piece.ids)))

    def reduce_to(self, max_open: int) -> Iterator[Window]:
        """Split the emptiest windows to fill the fullest until at most ``max_open`` remain open."""
        while self.n_open > max_open:
            for remaining in self._take(int(np.flatnonzero(self.at_level)[0])):
                while len(remaining.ids):
                    max_level = (
                        int(np.flatnonzero(self.at_level)[-1]) if self.n_open else 0
                    )
                    piece, remaining = remaining.cut(self.capacity - max_level)
                    yield from self._place(piece, max_level)

    def finish(self) -> Iterator[Window]:
        """Flush all remaining windows. Only the last may be partially filled."""
        yield from self.reduce_to(1)
        yield from (self._take(level) for level in np.flatnonzero(self.at_level))

    def _take(self, level: int) -> Window:
        self.at_level[level] -= 1
        self.n_open -= 1
        return self.windows[level].pop()

    def _place(self, piece: Piece, level: int) -> Iterator[Window]:
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self.windows[level].append(window)
            self.at_level[level] += 1
            self.n_open += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    open_windows: int = 4096,
) -> DataFrame:
    """Tokenize the documents, append ``eos_token_id`` to each, and pack them into sequences.

    Returns ``sequence_id``, the unpadded ``input_ids`` and their ``pieces``. Each piece covers
    ``length`` tokens from position ``start`` of document ``doc_id``, which has ``doc_tokens`` in
    total. ``offset`` is its position in the sequence, and ``ids_crc32`` is the checksum of its
    token ids as little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    Each task keeps at most ``open_windows`` windows open. Above that limit, and at the end of the
    partition, it splits documents to fill windows, so at most one sequence per partition is
    shorter than ``sequence_length``.

    A null or empty text produces only ``eos_token_id``. Long texts span as many sequences as
    needed. Rows are not deduplicated. Null ids and extra columns are ignored, and empty input
    returns no sequences.
    """
    if sequence_length < 1 or open_windows < 1:
        raise ValueError("sequence_length and open_windows must be positive")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file)
    )

    def fill_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[Window]:
        tokenizer = ColumnTokenizer(broadcast_tokenizer.value)
        packer = SumOfSquaresPacker(sequence_length)
        for batch in split_batches(batches, _MAX_SLICE_BYTES):
            encoded = tokenizer.encode(batch["text"])
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                token_ids = np.append(token_ids, np.int32(eos_token_id))
                yield from packer.add(Piece(doc_id, 0, token_ids, len(token_ids)))
                yield from packer.reduce_to(open_windows)
        yield from packer.finish()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = fill_windows(batches)
        while window_batch := list(islice(windows, _SEQUENCES_PER_BATCH)):
            yield _build_sequence_batch(window_batch)

    # Sort so that a retried task produces the same sequences with the same ids.
    packed = (
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _SCHEMA)
    )
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def _build_sequence_batch(windows: list[Window]) -> pa.RecordBatch:
    pieces = [piece for window in windows for piece in window]
    doc_ids, starts, token_ids, doc_tokens = zip(*pieces, strict=True)
    lengths = [len(ids) for ids in token_ids]
    checksums = [zlib.crc32(ids.astype("<u4")) for ids in token_ids]
    window_bounds = lengths_to_offsets([len(window) for window in windows])
    token_offsets = lengths_to_offsets(lengths)
    offsets = token_offsets[:-1] - np.repeat(
        token_offsets[window_bounds[:-1]], np.diff(window_bounds)
    )
    fields = (doc_ids, starts, lengths, checksums, doc_tokens, offsets)
    piece_metadata = pa.StructArray.from_arrays(
        [pa.array(f, pa.int64()) for f in fields], _PIECE_FIELDS
    )
    return pa.record_batch(
        {
            "input_ids": list_array(
                token_offsets[window_bounds], np.concatenate(token_ids)
            ),
            "pieces": list_array(window_bounds, piece_metadata),
        }
    )
