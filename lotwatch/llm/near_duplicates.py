"""Near-duplicate detection: LSH forest candidate generation, verified on full shingle sets.

Documents with identical shingle sets are deduplicated first. LSH candidate pairs then connect the
rest into candidate clusters (the ``family`` column), and exact groups are computed within each
cluster. A similar pair is therefore missed only if no path of candidate pairs connects it, and a
shingle set is shuffled once per tile rather than once per pair.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lotwatch.llm.arrays import list_array, split_batches
from lotwatch.llm.lsh_forest import LshForest, build_shingle_sets
from lotwatch.llm.tables import text_hash, select_texts
from lotwatch.operators.graphs import connected_components, min_reachable_nodes
from lotwatch.operators.joins import salted_join
from lotwatch.scratch import materialize, release, shuffles_freed

# Minimum set size assumed when sizing a tile, which bounds both its document and shingle counts.
_NOMINAL_SET_SIZE = 1024
_COLUMN_CHUNK_SIZE = 4096


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_documents: int = 256
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets are at least ``percent`` percent similar.

    Uses Jaccard similarity. Text is split on ASCII whitespace, and only A to Z are lowercased. A
    text with fewer than ``width`` words is a single shingle. ``tile_documents`` only controls
    task granularity.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``kept`` (whether the two ids are equal). Null or empty texts never
    match. Duplicate ids are resolved by keeping the text with the highest hash. Long texts are not
    truncated. Null ids and extra columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    forest = LshForest(width, percent)
    texts = select_texts(docs).select("doc_id", text_hash(), "text")
    with shuffles_freed(docs.sparkSession):
        signatures = materialize(
            _deduplicate_by_key(forest.sign(texts), "doc_id", col("version"))
        )
        non_empty = signatures.filter(col("n_shingles") > 0)
        distinct_sets = _deduplicate_by_key(non_empty, "digest", bitwise_not("doc_id"))
        clusters = forest.families(distinct_sets)
        candidates = materialize(
            _fetch_shingle_sets(texts, signatures, clusters, width)
        )
        groups = materialize(
            _CandidateVerifier(percent, tile_documents).groups(candidates)
        )
    release(clusters, candidates)

    canonical_ids = materialize(
        non_empty.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .join(groups, "doc_id", "left")
        .filter((col("copies") > 1) | isnotnull("leader"))
        .select("digest", coalesce("leader", "doc_id").alias("leader"))
    )
    shingle_counts = signatures.select("doc_id", "n_shingles", "digest")
    component_id = coalesce("leader", "doc_id")
    return salted_join(
        shingle_counts, canonical_ids, ["digest"], "left", spread_by=["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per group from ``find_near_duplicate_groups``."""
    canonical_ids = (
        find_near_duplicate_groups(docs, width, percent).filter("kept").select("doc_id")
    )
    canonical_docs = docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )
    return _deduplicate_by_key(canonical_docs, "doc_id", text_hash())


def _deduplicate_by_key(df: DataFrame, key: str, priority: Column) -> DataFrame:
    return (
        df.groupBy(key).agg(max_by(struct("*"), priority).alias("row")).select("row.*")
    )


def _fetch_shingle_sets(
    texts: DataFrame, signatures: DataFrame, clusters: DataFrame, width: int
) -> DataFrame:
    def add_shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            shingle_sets = list_array(offsets, shingles.view(np.int64))
            yield batch.select(["doc_id", "family"]).append_column(
                "shingles", shingle_sets
            )

    candidate_keys = clusters.toDF("doc_id", "family").join(
        signatures.select("doc_id", "version"), "doc_id"
    )
    candidate_texts = texts.join(candidate_keys, ["doc_id", "version"]).dropDuplicates(
        ["doc_id", "version"]
    )
    return candidate_texts.mapInArrow(
        add_shingle_sets, "doc_id bigint, family bigint, shingles array<bigint>"
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Computes exact near-duplicate groups within candidate clusters, in bounded-size tiles."""

    percent: int
    tile_documents: int

    def groups(self, candidates: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the minimum id in its group as ``leader``."""
        block_counts = candidates.groupBy("family").agg(
            self._blocks(lit(True)).alias("blocks")
        )
        large_clusters = materialize(block_counts.filter(col("blocks") > 1))
        with_block_counts = salted_join(
            candidates, large_clusters, ["family"], "left", spread_by=["doc_id"]
        )
        small_cluster_docs = with_block_counts.filter(isnull("blocks")).withColumn(
            "is_probe", lit(True)
        )
        small_cluster_groups = self._link(small_cluster_docs, "family")
        if large_clusters.isEmpty():
            return small_cluster_groups

        edges = self._crowd_links(with_block_counts.filter(isnotnull("blocks")))
        components = connected_components(edges.toDF("a", "b"))
        min_ids = components.groupBy("component").agg(F.min("node").alias("leader"))
        labelled_nodes = salted_join(
            components, min_ids, ["component"], "inner", spread_by=["node"]
        )
        return small_cluster_groups.union(labelled_nodes.select("node", "leader"))

    def _crowd_links(self, candidates: DataFrame) -> DataFrame:
        """Return edges spanning the groups in clusters that are too large for one tile.

        Each block of a cluster is first processed together with the cluster's pivot, the document
        with the highest fraction of shared shingles. Documents connected to the pivot form the
        core group and need no cross-block comparison with each other. Only the rest do.
        """
        candidates = materialize(self._with_shared_part(candidates))
        pivot_priority = struct("shared", bitwise_not("doc_id"))
        pivots = materialize(_deduplicate_by_key(candidates, "family", pivot_priority))
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        replicated_pivots = pivots.withColumn("block", block_ids).withColumn(
            "is_typical", lit(True)
        )
        blocks = (
            candidates.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))
            .unionByName(replicated_pivots, allowMissingColumns=True)
            .withColumn("is_probe", lit(True))
        )
        block_edges = materialize(self._link(blocks, "family", "block"))
        pivot_ids = pivots.select(col("doc_id").alias("leader"))
        core = salted_join(
            block_edges, pivot_ids, ["leader"], "left_semi", spread_by=["doc_id"]
        )
        flagged = candidates.join(core, "doc_id", "left")
        return block_edges.union(
            self._straggler_links(flagged, is_core=isnotnull("leader"))
        )

    def _with_shared_part(self, candidates: DataFrame) -> DataFrame:
        """Add each set's fraction of shared shingles, an upper bound on its similarity.

        Sets whose bound is below the threshold are dropped.
        """
        unshared_counts = (
            candidates.select("family", "doc_id", explode("shingles").alias("shingle"))
            .groupBy("family", "shingle")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
            .filter(col("holders") == 1)
            .groupBy("doc_id")
            .count()
        )
        set_size = size("shingles").cast("bigint")
        n_shared = set_size - coalesce("count", lit(0))
        return (
            candidates.join(unshared_counts, "doc_id", "left")
            .filter(100 * n_shared >= self.percent * set_size)
            .select(
                *candidates.columns,
                (n_shared / set_size).alias("shared"),
                # Minimum overlap required of the smaller set in a matching pair.
                ((100 + self.percent) * n_shared >= 2 * self.percent * set_size).alias(
                    "can_be_smaller"
                ),
            )
        )

    def _straggler_links(self, candidates: DataFrame, is_core: Column) -> DataFrame:
        """Compare each non-core document with every document in its cluster that it could match."""
        can_be_smaller = col("can_be_smaller")
        is_probe = col("is_probe")
        pair_filters = [
            (~is_core, can_be_smaller),
            (~is_core & can_be_smaller, is_core & ~can_be_smaller),
        ]
        roles = [
            when(
                condition,
                struct(
                    lit(pair_index).alias("lane"), lit(probe_flag).alias("is_probe")
                ),
            )
            for pair_index, side_filters in enumerate(pair_filters)
            for condition, probe_flag in zip(side_filters, (True, False), strict=True)
        ]
        exploded_roles = inline(array_compact(array(roles)))
        with_roles = candidates.select("family", "doc_id", "shingles", exploded_roles)
        grid_sizes = with_roles.groupBy("family", "lane").agg(
            self._blocks(is_probe).alias("rows"),
            self._blocks(~is_probe).alias("columns"),
        )
        with_grid = salted_join(
            with_roles,
            materialize(grid_sizes.dropna()),
            ["family", "lane"],
            "inner",
            spread_by=["doc_id"],
        )
        block_id = pmod(
            F.hash("doc_id"), when(is_probe, col("rows")).otherwise(col("columns"))
        )
        n_replicas = when(is_probe, col("columns")).otherwise(col("rows"))
        tiles = with_grid.withColumn(
            "other", explode(sequence(lit(0), n_replicas - 1))
        ).withColumns(
            {
                "row": when(is_probe, block_id).otherwise(col("other")),
                "column": when(is_probe, col("other")).otherwise(block_id),
            }
        )
        return self._link(tiles, "family", "lane", "row", "column")

    def _blocks(self, condition: Column) -> Column:
        total_size = F.sum(
            when(condition, greatest(size("shingles"), lit(_NOMINAL_SET_SIZE)))
        )
        return ceil(total_size / (_NOMINAL_SET_SIZE * self.tile_documents))

    def _link(self, candidates: DataFrame, *tile_keys: str) -> DataFrame:
        """Match each tile's probes against its documents and return ``(doc_id, leader)`` edges.

        A component's ``leader`` is the pivot if present, otherwise its first row in sort order.
        """
        percent = self.percent
        flag_cols = [
            name for name in ("is_probe", "is_typical") if name in candidates.columns
        ]

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id").sort_by(
                [(flag, "descending") for flag in flag_cols]
            )
            n_probes = int(tile["is_probe"].to_numpy().sum())
            edges = _find_similar_pairs(
                tile["shingles"].combine_chunks(), n_probes, percent
            )
            ids = tile["doc_id"].to_numpy()
            root_ids = ids[min_reachable_nodes(len(ids), *edges)]
            return pa.table({"doc_id": ids, "leader": root_ids}).filter(ids != root_ids)

        tiles = candidates.select(*tile_keys, *flag_cols, "doc_id", "shingles").groupBy(
            *tile_keys
        )
        return tiles.applyInArrow(find_tile_edges, "doc_id bigint, leader bigint")


def _find_similar_pairs(
    shingle_sets: pa.ListArray, n_probes: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of similar sets, comparing the first ``n_probes`` sets with all sets.

    Intersection sizes are computed by multiplying binary incidence matrices.
    """
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    shingles = shingle_sets.flatten().to_numpy()
    order = np.argsort(shingles)
    is_repeat = shingles[order[1:]] == shingles[order[:-1]]
    is_shared = np.r_[is_repeat, False] | np.r_[False, is_repeat]
    columns = np.cumsum(~np.r_[False, is_repeat][is_shared]) - 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]

    intersections = np.zeros((n_probes, len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_CHUNK_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMN_CHUNK_SIZE]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence[:n_probes] @ incidence.T).astype(np.int64)
    return np.nonzero(
        100 * intersections
        >= percent * (sizes[:n_probes, None] + sizes - intersections)
    )
