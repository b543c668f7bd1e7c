"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the corpus by a different rotation of the MinHash signatures. Similar documents
share long prefixes and sort close together. The trees are range-partitioned, so skewed buckets are
split across as many tasks as needed. A sorted-neighbourhood scan links nearby entries, and the
remaining pairs in each root bucket are then compared in tiles.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lotwatch.llm.arrays import (
    Words,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    mix_hashes,
    split_batches,
    window_hashes,
)
from lotwatch.operators.graphs import connected_components, min_reachable_nodes
from lotwatch.operators.joins import salted_join
from lotwatch.scratch import materialize, release

NUM_TREES = 32
_LABELS_PER_TREE = 4
_NUM_HASHES = NUM_TREES * _LABELS_PER_TREE
# Tree levels below the root bucket. Each level branches on one byte of an additional hash.
_PATH_LABELS = 8
# Approximate number of entries along each side of a tile.
_TILE_SIZE = 1024

_SIGNATURE_SCHEMA = (
    "doc_id bigint, version bigint, n_shingles bigint, digest binary, sketch binary, "
    "keys array<struct<root: bigint, path: bigint>>"
)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = Words.of(pc.ascii_lower(texts))
    word_counts = words.counts()
    # Zero-pad each text so that one with fewer than ``width`` words still yields a single shingle.
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
    sizes = np.maximum(words.window_counts(width), word_counts > 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


@dataclass(frozen=True)
class LshForest:
    """Find candidate pairs whose ``width``-word shingles may reach ``percent`` Jaccard similarity.

    Two such documents are clustered together if they share a root bucket in any tree and their
    sketches are close, regardless of bucket size. The false negative rate is about 4e-7 at exactly
    80% similarity and negligible at 85%. ``reach`` only controls how work is split between the
    neighbour scan and the tiled comparison.
    """

    width: int
    percent: int
    reach: int = 16

    def sign(self, texts: DataFrame) -> DataFrame:
        """Compute the size, ``digest``, ``sketch`` and tree ``keys`` of each text's shingle set."""
        return texts.mapInArrow(
            lambda batches: map(self._sign, split_batches(batches)), _SIGNATURE_SCHEMA
        )

    def families(self, signatures: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each document (``node``) in a candidate pair."""
        entries = signatures.select("doc_id", "sketch", inline("keys"))
        # Break ties differently in each tree so that no two documents always sort far apart.
        sort_keys = ["root", "path", xxhash64("root", "doc_id")]
        trees = entries.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        scan_results = materialize(
            trees.mapInArrow(self._walk, "a bigint, b bigint, root bigint")
        )
        initial_components = connected_components(scan_results.filter(isnull("root")))

        pending_roots = materialize(scan_results.select("root").dropna().distinct())
        root_entries = materialize(
            _get_root_entries(pending_roots, signatures, initial_components)
        )
        merge_edges = self._bridges(root_entries)
        components = initial_components
        if not merge_edges.isEmpty():
            components = connected_components(merge_edges.union(initial_components))
            release(initial_components)
        release(scan_results, pending_roots, root_entries, merge_edges)
        return components

    def _bridges(self, root_entries: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` merging the components of all candidate pairs in these buckets.

        Pairs within a bucket's largest component are already connected and are skipped. Every
        other entry is a probe and is compared against the entire bucket.
        """
        component_sizes = root_entries.groupBy("root", "family").count()
        grids = component_sizes.groupBy("root").agg(
            F.max(struct("count", "family"))["family"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / _TILE_SIZE).alias("rows"),
            ceil(F.sum("count") / _TILE_SIZE).alias("columns"),
        )
        grids = materialize(grids.filter(col("rows") > 0))
        grid_entries = salted_join(
            root_entries, grids, ["root"], "inner", spread_by=["doc_id"]
        )
        probes = (
            grid_entries.filter(col("family") != col("largest"))
            .withColumns(
                {"is_probe": lit(True), "row": pmod(xxhash64("doc_id"), "rows")}
            )
            .withColumn("column", explode(sequence(lit(0), col("columns") - 1)))
        )
        members = grid_entries.withColumns(
            {"is_probe": lit(False), "column": pmod(xxhash64("doc_id"), "columns")}
        ).withColumn("row", explode(sequence(lit(0), col("rows") - 1)))
        tile_keys = ["root", "row", "column"]
        value_columns = ["is_probe", "family", "n_shingles", "sketch"]
        tiles = (
            probes.unionByName(members)
            .select(*tile_keys, *value_columns)
            .groupBy(*tile_keys)
        )
        tile_edges = tiles.applyInArrow(
            lambda tile: self._bridge_tile(tile), "a bigint, b bigint"
        )
        merge_edges = materialize(tile_edges)
        release(grids)
        return merge_edges

    def _bridge_tile(self, tile: pa.Table) -> pa.Table:
        is_probe = tile["is_probe"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        probes = np.flatnonzero(is_probe)
        members = np.flatnonzero(~is_probe)
        planes = _to_bit_planes(tile["sketch"])
        left, right = np.nonzero(self._are_close(planes[probes, None], planes[members]))
        pairs = np.stack([probes[left], members[right]])
        passes_size_filter = 100 * sizes[pairs].min(axis=0) >= self.percent * sizes[
            pairs
        ].max(axis=0)
        component_ids, inverse = np.unique(
            tile["family"].to_numpy(), return_inverse=True
        )
        merged_ids = component_ids[
            min_reachable_nodes(
                len(component_ids), *inverse[pairs[:, passes_size_filter]]
            )
        ]
        return pa.table({"a": merged_ids, "b": component_ids}).filter(
            merged_ids != component_ids
        )

    def _sign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = build_shingle_sets(batch["text"], self.width)
        labels = mix_hashes(
            _compute_minhashes(shingles, offsets) << np.uint64(8)
            | _one_based_range(_NUM_HASHES)
        )

        # Use the longest root prefix with a collision probability of at least 40% at the threshold.
        threshold = self.percent / 100
        root_depth = max(
            n for n in range(1, _LABELS_PER_TREE + 1) if n == 1 or threshold**n >= 0.4
        )
        roots = np.zeros((len(batch), NUM_TREES), np.uint64)
        paths = roots.copy()
        for level in range(root_depth + _PATH_LABELS):
            label = np.roll(labels, -level, axis=1)[:, ::_LABELS_PER_TREE]
            if level < root_depth:
                roots ^= label
            else:
                paths = paths << np.uint64(8) | label >> np.uint64(56)
        keys = [array.ravel().view(np.int64) for array in (roots, paths)]
        sketches = np.packbits(
            np.hstack([labels & np.uint64(bit) > 0 for bit in (1, 2)]), axis=1
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                "sketch": [row.tobytes() for row in sketches],
                "keys": list_array(
                    np.arange(len(batch) + 1) * NUM_TREES,
                    pa.StructArray.from_arrays(keys, ["root", "path"]),
                ),
            }
        )

    def _walk(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan a sorted partition, yielding neighbour edges ``(a, b)`` and each pending ``root``.

        A root bucket is pending if it may contain unchecked pairs, because it has more than
        ``reach`` entries or may span a partition boundary.
        """
        overlap = []
        for batch in batches:
            entries = pa.concat_batches([*overlap, batch])
            roots = entries["root"].to_numpy()
            if not overlap:
                yield _build_pending_roots_batch(roots[:1])
            yield _build_pending_roots_batch(
                roots[self.reach :][roots[self.reach :] == roots[: -self.reach]]
            )
            overlap = [entries[-self.reach :]]
            representatives = min_reachable_nodes(
                len(entries), *self._neighbours(entries)
            )
            linked = np.flatnonzero(representatives != np.arange(len(entries)))
            a = entries["doc_id"].take(representatives[linked])
            b = entries["doc_id"].take(linked)
            yield pa.record_batch(
                {"a": a, "b": b, "root": pa.nulls(len(a), pa.int64())}
            )
        if overlap:
            yield _build_pending_roots_batch(roots[-1:])

    def _neighbours(self, entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of nearby entries that share a bucket prefix and have close sketches.

        Each entry uses its deepest bucket with more than ``reach`` entries, defaulting to its root.
        """
        adjacent_prefix_lengths = _common_prefix_lengths(
            entries["root"].to_numpy(), entries["path"].to_numpy()
        )
        window_prefix_lengths = sliding_window_view(
            np.pad(adjacent_prefix_lengths, self.reach), self.reach
        ).min(axis=1)
        depths = np.maximum(
            sliding_window_view(window_prefix_lengths, self.reach + 1).max(axis=1), 1
        )

        planes = _to_bit_planes(entries["sketch"])
        left_indices = []
        right_indices = []
        prefix_lengths = adjacent_prefix_lengths
        for gap in range(1, self.reach + 1):
            min_prefix_length = (
                1 if gap == 1 else np.minimum(depths[:-gap], depths[gap:])
            )
            left = np.flatnonzero(prefix_lengths >= min_prefix_length)
            left_indices.append(left[self._are_close(planes[left], planes[left + gap])])
            right_indices.append(left_indices[-1] + gap)
            prefix_lengths = np.minimum(
                prefix_lengths[:-1], adjacent_prefix_lengths[gap:]
            )
        return np.concatenate(left_indices), np.concatenate(right_indices)

    def _are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the sketches' hash mismatch count is within tolerance for the threshold."""
        mismatch_prob = 0.75 * (1 - self.percent / 100)
        max_mismatches = _NUM_HASHES * mismatch_prob + 5.5 * math.sqrt(
            _NUM_HASHES * mismatch_prob * (1 - mismatch_prob)
        )
        mismatches = 0
        for word in range(left.shape[-1]):
            low, high = (
                left[..., plane, word] ^ right[..., plane, word] for plane in (0, 1)
            )
            mismatches += np.bitwise_count(low | high)
        return mismatches <= int(max_mismatches)


def _get_root_entries(
    roots: DataFrame, signatures: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the entries in the given root buckets, with their current component as ``family``."""
    columns = ["doc_id", "n_shingles", "sketch"]
    labelled = signatures.join(components.toDF("doc_id", "family"), "doc_id", "left")
    component_id = coalesce("family", "doc_id").alias("family")
    entries = labelled.select(
        *columns, component_id, explode("keys.root").alias("root")
    )
    return salted_join(entries, roots, ["root"], "left_semi", spread_by=["doc_id"])


def _build_pending_roots_batch(roots: np.ndarray) -> pa.RecordBatch:
    roots = np.unique(roots)
    null_ids = pa.nulls(len(roots), pa.int64())
    return pa.record_batch({"a": null_ids, "b": null_ids, "root": roots})


def _to_bit_planes(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert each 2-bit MinHash sketch to two bit planes of 64-bit words."""
    packed = b"".join(sketches.to_numpy(zero_copy_only=False))
    return np.frombuffer(packed, np.uint64).reshape(len(sketches), 2, -1)


def _one_based_range(count: int) -> np.ndarray:
    return np.arange(1, count + 1, dtype=np.uint64)


def _compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of each shingle set.

    Shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
    """
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.zeros((len(offsets) - 1, _NUM_HASHES), np.uint64)
    for hash_index, multiplier in enumerate(
        mix_hashes(_one_based_range(_NUM_HASHES)).astype(np.uint32) | np.uint32(1)
    ):
        np.multiply(values, multiplier, out=permuted)
        signatures[non_empty_rows, hash_index] = np.minimum.reduceat(
            permuted, offsets[non_empty_rows]
        )
    return signatures


def _common_prefix_lengths(roots: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return the common prefix length of adjacent entries, counting the root and each path byte."""
    byte_diffs = (
        (paths[1:] ^ paths[:-1]).astype(">i8").view(np.uint8).reshape(-1, _PATH_LABELS)
    )
    return (roots[1:] == roots[:-1]) * (
        1 + np.cumprod(byte_diffs == 0, axis=1).sum(axis=1)
    )
