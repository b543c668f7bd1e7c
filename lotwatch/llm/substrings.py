"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

Documents are split into blocks that overlap by ``window - 1`` words. Then:

1. Every window of every block is indexed by fingerprint. The index pairs each block with reference
   blocks from earlier documents, so that each of its duplicate windows occurs in one of them.
2. The block is parsed greedily against each reference by comparing the actual words. Factors at
   least one window long, and windows that cross the end of a factor, become duplicate spans.
3. The spans are removed from the documents.

Fingerprint matches are always verified before text is removed. A single-window duplicate is missed
if its fingerprint collides with that of an earlier, different window. The probability is about one
in 10^8, regardless of corpus size.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, isnull, octet_length, struct, when

from lotwatch.llm.arrays import (
    Words,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    mix_hashes,
    split_batches,
    window_hashes,
)
from lotwatch.llm.tables import text_hash, select_texts
from lotwatch.operators.joins import salted_join
from lotwatch.scratch import materialize, release, shuffles_freed
from lotwatch.session import get_shuffle_partitions

# Bytes of text per index bucket: about one million windows, and at most three million.
_BUCKET_BYTES = 6 * 2**20
# A task indexes each distinct window only once per slice of this many bytes of text.
_INDEX_SLICE_BYTES = 2**22
_FINGERPRINT_BYTES = 6

# Blocks with their fingerprints or, if ``prints`` is null, interleaved (later, earliest) pairs.
_ENTRY_SCHEMA = "bucket int, prints binary, doc_id array<bigint>, block array<int>"
_PAIR_SCHEMA = "doc_id bigint, block int, ref_id bigint, ref_block int"
_BLOCK_SCHEMA = "doc_id bigint, version bigint, block int, text string"
_SPAN_SCHEMA = "doc_id bigint, version bigint, start bigint, end bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, text string, "
    "spans array<struct<start: bigint, end: bigint>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, block_words: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    against the original input, and repeats within a single document are kept. ``block_words`` only
    controls processing granularity.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by single spaces as
    ``text``, and the removed ``spans`` as end-exclusive word offsets. Null or empty texts have no
    words, and long texts are not truncated. Rows that share an id each produce an output row and
    are not deduplicated against each other. Rows with a null id and extra columns are ignored.
    Empty input returns no rows.
    """
    if window < 1 or block_words < 1:
        raise ValueError("window and block_words must be positive")
    texts = select_texts(docs)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_buckets = max(
        math.ceil(n_bytes / _BUCKET_BYTES), get_shuffle_partitions(docs.sparkSession)
    )
    parser = _Parser(window, block_words, n_buckets)
    versioned = texts.select("doc_id", text_hash(), "text")

    with shuffles_freed(docs.sparkSession):
        pairs = materialize(_find_reference_pairs(texts, parser))
        blocks = materialize(_fetch_paired_blocks(versioned, pairs, parser))
        spans = materialize(_find_duplicate_spans(pairs, blocks, parser))
    release(pairs, blocks)
    return versioned.join(spans, ["doc_id", "version"], "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_reference_pairs(texts: DataFrame, parser: "_Parser") -> DataFrame:
    """Pair each block with candidate reference blocks from earlier documents.

    A pair is emitted by every bucket containing one of its windows, so pairs are shuffled as arrays.
    """
    # Pairs already resolved map-side need no index lookup and are just passed through.
    salt = when(isnull("prints"), F.hash("doc_id")).alias("spread")
    return (
        texts.mapInArrow(parser.index, _ENTRY_SCHEMA)
        .groupBy("bucket", salt)
        .applyInArrow(lambda entries: parser.look_up(entries), _ENTRY_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_unpack_pairs, _PAIR_SCHEMA)
    )


def _fetch_paired_blocks(
    versioned: DataFrame, pairs: DataFrame, parser: "_Parser"
) -> DataFrame:
    """Return the text of every block that appears on either side of a pair."""
    block_keys = pairs.select("doc_id", "block").union(
        pairs.select("ref_id", "ref_block")
    )
    blocks_by_doc = block_keys.groupBy("doc_id").agg(
        collect_set("block").alias("blocks")
    )
    paired_docs = versioned.join(blocks_by_doc, "doc_id").dropDuplicates(
        ["doc_id", "version"]
    )
    return paired_docs.mapInArrow(parser.cut_blocks, _BLOCK_SCHEMA)


def _find_duplicate_spans(
    pairs: DataFrame, blocks: DataFrame, parser: "_Parser"
) -> DataFrame:
    references = blocks.select("doc_id", "block", "text").toDF(
        "ref_id", "ref_block", "reference"
    )
    pairs_with_references = salted_join(
        pairs,
        references,
        ["ref_id", "ref_block"],
        "inner",
        spread_by=["doc_id", "block"],
    )
    return (
        pairs_with_references.join(blocks, ["doc_id", "block"])
        .mapInArrow(parser.parse, _SPAN_SCHEMA)
        .groupBy("doc_id", "version")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )


@dataclass(frozen=True)
class _Parser:
    window: int
    block_words: int
    buckets: int

    def index(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each slice's distinct windows with their earliest occurrences, one row per bucket.

        Later occurrences within the slice are paired with these map-side. This limits skew: a
        passage repeated throughout the corpus is indexed once per slice, and no single block
        becomes the reference for all the others.
        """
        for batch in split_batches(batches, _INDEX_SLICE_BYTES):
            words = Words.of(batch["text"])
            starts = words.window_starts(self.window)
            counts = words.window_counts(self.window)
            hashes = window_hashes(words.hashes(), self.window)[starts]
            ids = np.repeat(batch["doc_id"].to_numpy(), counts)
            positions = starts - np.repeat(words.offsets[:-1], counts)
            blocks = (positions // self.block_words).astype(np.int32)

            later, earliest = _find_duplicate_entries(hashes, ids)
            # Each block of the earliest document may itself need a reference from another slice.
            is_first_in_block = np.diff(earliest << 32 | blocks[later], prepend=-1) != 0
            is_resolved = (ids[later] != ids[earliest]) | ~is_first_in_block
            unresolved = np.delete(np.arange(len(hashes)), later[is_resolved])
            order, bucket_ids, bounds = _group_by_bucket(
                self._bucket(hashes[unresolved])
            )
            unresolved = unresolved[order]
            fingerprints = (
                hashes[unresolved]
                .astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, :_FINGERPRINT_BYTES]
            )
            packed = [fingerprints[a:b].tobytes() for a, b in pairwise(bounds)]
            yield _build_entry_batch(
                bucket_ids, packed, bounds, ids[unresolved], blocks[unresolved]
            )
            pair_indices = _distinct_block_pairs(later, earliest, ids, blocks).ravel()
            yield _build_entry_batch(
                [0],
                [None],
                [0, len(pair_indices)],
                ids[pair_indices],
                blocks[pair_indices],
            )

    def look_up(self, entries: pa.Table) -> pa.Table:
        """Pair blocks sharing a fingerprint with the earliest, and rebucket by the later block."""
        ids, blocks = _unpack_doc_and_block_ids(entries)
        if entries["prints"].null_count:
            pairs = np.arange(len(ids)).reshape(-1, 2)
        else:
            packed = np.frombuffer(b"".join(entries["prints"].to_pylist()), np.uint8)
            fingerprints = np.pad(
                packed.reshape(-1, _FINGERPRINT_BYTES),
                ((0, 0), (0, 8 - _FINGERPRINT_BYTES)),
            )
            pairs = _distinct_block_pairs(
                *_find_duplicate_entries(fingerprints.view("<u8").ravel(), ids),
                ids,
                blocks,
            )
        block_hashes = mix_hashes(ids[pairs[:, 0]].view(np.uint64)) + blocks[
            pairs[:, 0]
        ].astype(np.uint64)
        order, bucket_ids, bounds = _group_by_bucket(self._bucket(block_hashes))
        pair_indices = pairs[order].ravel()
        batch = _build_entry_batch(
            bucket_ids,
            [None] * len(bucket_ids),
            2 * bounds,
            ids[pair_indices],
            blocks[pair_indices],
        )
        return pa.table(batch)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (mix_hashes(hashes) % np.uint64(self.buckets)).astype(np.int64)

    def cut_blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            block_ids = batch["blocks"].flatten()
            rows = np.repeat(np.arange(len(batch)), batch["blocks"].value_lengths())
            block_starts = block_ids.to_numpy().astype(np.int64) * self.block_words
            lengths = np.clip(
                words.counts()[rows] - block_starts,
                0,
                self.block_words + self.window - 1,
            )
            word_indices = concat_ranges(words.offsets[rows] + block_starts, lengths)
            doc_keys = {name: batch[name].take(rows) for name in ("doc_id", "version")}
            text = words.joined(word_indices, lengths_to_offsets(lengths))
            yield pa.record_batch({**doc_keys, "block": block_ids, "text": text})

    def parse(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(pa.concat_arrays([batch["text"], batch["reference"]]))
            seeds = window_hashes(
                mix_hashes(words.codes.astype(np.uint64)), self.window
            )
            blocks = [
                (words.codes[a:b], seeds[a:b]) for a, b in pairwise(words.offsets)
            ]
            spans = [
                (row, *span)
                for row in range(len(batch))
                for span in find_long_factors(
                    *blocks[row], *blocks[len(batch) + row], self.window
                )
            ]
            rows, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
            block_starts = (
                batch["block"].to_numpy()[rows].astype(np.int64) * self.block_words
            )
            doc_keys = {name: batch[name].take(rows) for name in ("doc_id", "version")}
            yield pa.record_batch(
                {**doc_keys, "start": block_starts + starts, "end": block_starts + ends}
            )


def find_long_factors(
    words: np.ndarray,
    seeds: np.ndarray,
    reference: np.ndarray,
    reference_seeds: np.ndarray,
    window: int,
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each greedy factor of ``words`` with at least ``window`` words.

    The seeds are hashes of the window at each position. A factor is the longest match anywhere in
    the reference. A duplicate window can cross the end of a factor and match elsewhere, so parsing
    resumes at the first such window rather than after the factor.
    """
    seeds = seeds[: max(len(words) - window + 1, 0)]
    ref_order = np.argsort(reference_seeds[: max(len(reference) - window + 1, 0)])
    sorted_seeds = reference_seeds[ref_order]
    low = np.searchsorted(sorted_seeds, seeds)
    high = np.searchsorted(sorted_seeds, seeds, "right")
    hits = np.flatnonzero(high > low)
    # Word codes are never negative, so these sentinels terminate every match.
    words = np.append(words, -1)
    reference = np.append(reference, -2)
    position = 0
    while (next_hit := np.searchsorted(hits, position)) < len(hits):
        start = hits[next_hit]
        ref_indices = ref_order[low[start] : high[start], None] + np.arange(
            len(words) - start
        )
        length = (
            (reference.take(ref_indices, mode="clip") == words[start:])
            .argmin(axis=1)
            .max()
        )
        if length >= window:
            yield start, start + length
        position = start + max(length - window, 0) + 1


def _group_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort by bucket, the distinct bucket ids, and the group boundaries.

    The sort is stable, which keeps a document's entries together so that they compress well.
    """
    sorted_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    starts = np.flatnonzero(np.diff(sorted_keys >> 32, prepend=-1))
    return (
        sorted_keys & 0xFFFFFFFF,
        sorted_keys[starts] >> 32,
        np.append(starts, len(buckets)),
    )


def _build_entry_batch(
    buckets: Sequence[int],
    prints: Sequence[bytes | None],
    bounds: Sequence[int],
    ids: np.ndarray,
    blocks: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "prints": pa.array(prints, pa.binary()),
            "doc_id": list_array(bounds, ids),
            "block": list_array(bounds, blocks),
        }
    )


def _find_duplicate_entries(
    hashes: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate hashes and of each one's first occurrence by document id."""
    order = np.argsort(hashes)
    equals_next = np.diff(hashes[order]) == 0
    duplicates = order[
        (np.r_[equals_next, False] | np.r_[False, equals_next])[: len(order)]
    ]
    duplicates = duplicates[
        np.lexsort((duplicates, ids[duplicates], hashes[duplicates]))
    ]
    is_first = np.r_[True, np.diff(hashes[duplicates]) != 0][: len(duplicates)]
    return (
        duplicates[~is_first],
        duplicates[is_first][np.cumsum(is_first)[~is_first] - 1],
    )


def _distinct_block_pairs(
    later: np.ndarray, earliest: np.ndarray, ids: np.ndarray, blocks: np.ndarray
) -> np.ndarray:
    """Return one ``(later, earliest)`` row per distinct pair of blocks from different documents."""
    pairs = np.column_stack([later, earliest])[ids[later] != ids[earliest]]
    keys = np.hstack([ids[pairs], blocks[pairs]])
    order = np.lexsort(keys.T)
    return pairs[
        order[np.r_[True, np.diff(keys[order], axis=0).any(axis=1)][: len(order)]]
    ]


def _unpack_doc_and_block_ids(entries: pa.Table) -> list[np.ndarray]:
    return [
        entries[name].combine_chunks().flatten().to_numpy()
        for name in ("doc_id", "block")
    ]


def _unpack_pairs(entries: pa.Table) -> pa.Table:
    ids, blocks = _unpack_doc_and_block_ids(entries)
    later, earliest = _distinct_block_pairs(
        *np.arange(len(ids)).reshape(-1, 2).T, ids, blocks
    ).T
    columns = [ids[later], blocks[later], ids[earliest], blocks[earliest]]
    return pa.table(columns, names=["doc_id", "block", "ref_id", "ref_block"])


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        doc_starts = np.repeat(
            words.offsets[:-1], batch["spans"].value_lengths().fill_null(0)
        )
        start_counts, end_counts = (
            np.bincount(doc_starts + bound.to_numpy(), minlength=len(words.codes) + 1)
            for bound in batch["spans"].flatten().flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        output_offsets = lengths_to_offsets(~is_removed)[words.offsets]

        word_rows = words.owners()
        continues_span = (
            is_removed[1:] & is_removed[:-1] & (word_rows[1:] == word_rows[:-1])
        )
        first_indices = np.flatnonzero(is_removed & ~np.r_[False, continues_span])
        last_indices = np.flatnonzero(is_removed & ~np.r_[continues_span, False])
        doc_starts = words.offsets[word_rows[first_indices]]
        spans = [first_indices - doc_starts, last_indices + 1 - doc_starts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "n_removed": words.counts() - np.diff(output_offsets),
                "text": words.joined(~is_removed, output_offsets),
                "spans": list_array(
                    np.searchsorted(first_indices, words.offsets),
                    pa.StructArray.from_arrays(spans, ["start", "end"]),
                ),
            }
        )
