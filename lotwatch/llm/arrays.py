"""Whole-column work on texts inside a task, with NumPy and Arrow."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text is worked on in slices of about this size, so that temporary arrays stay small.
MAX_SLICE_BYTES = 2**21

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BMP_CODE_POINT = 0xFFFF
# A surrogate, which no text holds.
_UNMAPPED_SENTINEL = 0xD800


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of the ranges ``[start, start + length)``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets at which they start. A null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(offsets: np.ndarray, data: pa.Buffer | np.ndarray) -> pa.Array:
    """The texts between the ``offsets`` of UTF-8 ``data``, which is not copied."""
    bounds = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(len(offsets) - 1, bounds, pa.py_buffer(data))


def row_slices(texts: pa.Array, size: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Ranges of rows that hold at most ``size`` bytes beyond their first text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``."""
    return (
        batch[rows] for batch in batches for rows in row_slices(batch["text"], size)
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, after which any of their bits make a good hash."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class Words:
    """The words of several texts: what lies between ASCII white space.

    Text ``i`` has the words ``codes[offsets[i]:offsets[i + 1]]`` of the ``vocabulary``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        encoded = pieces.values.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def window_counts(self, width: int) -> np.ndarray:
        return np.maximum(self.counts() - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """The words that begin ``width`` consecutive words of one text."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))

    def joined(self, chosen: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts made of the ``chosen`` words, cut at ``offsets`` and joined by one space."""
        words = self.vocabulary.take(self.codes[chosen]).cast(pa.string())
        return pc.binary_join(list_array(offsets, words), " ")


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on, or of as many as are left."""
    hashes = values.copy()
    for step in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes[:-step] += values[step:]
    return mix_hashes(hashes)


class CharNormalizer:
    """Replaces each character by one other, so that offsets into the texts stay valid.

    Characters beyond the Basic Multilingual Plane, such as emoji, become spaces. The ``inner`` ones
    become the first of them where one stands inside a word, and spaces elsewhere.
    """

    def __init__(self, fold: Callable[[str], str], inner: str = ""):
        self.fold, self.inner = fold, inner
        # Filled in as characters turn up, since few of them ever do.
        self.table = np.full(_MAX_BMP_CODE_POINT + 1, _UNMAPPED_SENTINEL, np.uint16)
        self.table[_MAX_BMP_CODE_POINT] = ord(" ")
        for character in inner:
            self.table[ord(character)] = ord(inner[0])

    def code_points(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All folded characters, with a space after each text, and where the texts start."""
        texts = texts.fill_null("").to_numpy(zero_copy_only=False)
        points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        folded = self.table.take(points, mode="clip")
        if len(new := np.flatnonzero(folded == _UNMAPPED_SENTINEL)):
            for point in np.flatnonzero(np.bincount(points[new])):
                self.table[point] = ord(self.fold(chr(point)))
            folded[new] = self.table[points[new]]
        if self.inner:
            marks = np.flatnonzero(folded == ord(self.inner[0]))
            around = folded[marks[:, None] + [-1, 1]]
            folded[
                marks[np.isin(around, [ord(" "), ord(self.inner[0])]).any(axis=1)]
            ] = ord(" ")
        return folded, lengths_to_offsets(lengths + 1)

    def words(self, texts: pa.Array) -> Words:
        points, offsets = self.code_points(texts)
        folded = points.tobytes().decode("utf-16-le")
        return Words.of(
            pa.array([folded[a:b] for a, b in pairwise(offsets)], pa.large_string())
        )
