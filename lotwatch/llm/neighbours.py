"""Approximate nearest neighbours by inner product, using a sharded multi-index of binary codes."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from lotwatch.llm.binary_codes import (
    SUBSTRING_BITS,
    BinaryCoder,
    MultiIndex,
    hamming_distance,
)
from lotwatch.llm.tables import sample_by_hash
from lotwatch.scratch import materialize

# Maximum number of vector components per shard or query block (64 MB as doubles).
_MAX_COMPONENTS = 2**23
_CALIBRATION_QUERIES = 512
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    bits: int = 128,
    sample_size: int = 8192,
    shard_rows: int = 2**15,
) -> DataFrame:
    """Find the approximate top ``k`` rows of ``vectors`` by inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``. A sample of ``sample_size`` vectors is used to
    fit ``bits``-bit codes and calibrate the Hamming radius for the target ``recall``. Every vector
    is indexed. The radius is widened until it contains ``k`` candidates, which are reranked by
    exact inner product. Each query block is searched against each shard of ``shard_rows`` rows.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, breaking ties by smaller id.
    A query never matches its own id. Vectors are dropped if they have a null id, are null or zero,
    have null or non-finite components, or differ from the most common dimension. Duplicate ids
    keep the greatest vector. Extra columns are ignored, and empty input returns no rows.
    """
    if k < 1 or bits < 64 or bits % 64:
        raise ValueError("k must be positive, and bits a multiple of 64")
    valid_vectors = materialize(_clean_vectors(vectors))
    dim_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    most_common = dim_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return _select_top_k(
            vectors.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA), k
        )
    dim, n_vectors = most_common
    index_vectors = valid_vectors.filter(size("embedding") == dim)
    valid_queries = materialize(
        _clean_vectors(queries).filter(size("embedding") == dim)
    )

    _, sample = _unpack_vectors(
        sample_by_hash(index_vectors, "vec_id", sample_size).toArrow(), dim
    )
    coder = BinaryCoder.fit(sample, bits)
    # Scale k by the sampling fraction, since the sample has only that share of the true neighbours.
    radius = _calibrate_radius(
        sample, coder.encode(sample), math.ceil(k * len(sample) / n_vectors), recall
    )

    rows_per_shard = max(min(shard_rows, _MAX_COMPONENTS // dim), 1)
    n_shards = math.ceil(n_vectors / rows_per_shard)
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism // n_shards
    n_blocks = max(
        math.ceil(valid_queries.count() / rows_per_shard), cores_per_shard, 1
    )

    def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        unpacked = (
            _unpack_vectors(table.sort_by("vec_id"), dim)
            for table in (shard, query_block)
        )
        return _search_shard(*unpacked, coder, radius, k)

    shards = index_vectors.select(
        "*",
        _hash_partition_id(n_shards).alias("shard"),
        _explode_partition_ids(n_blocks).alias("block"),
    )
    query_blocks = valid_queries.select(
        "*",
        _explode_partition_ids(n_shards).alias("shard"),
        _hash_partition_id(n_blocks).alias("block"),
    )
    tiles = shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    return _select_top_k(tiles.applyInArrow(search_tile, _NEIGHBOUR_SCHEMA), k)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(F.hash("vec_id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _unpack_vectors(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(-1, dim)


def _calibrate_radius(
    sample: np.ndarray, codes: np.ndarray, k: int, recall: float
) -> int:
    """Return the Hamming radius that achieves the target ``recall`` at ``k`` on the sample."""
    k = min(k, len(sample) - 1)
    if not k:
        return 0
    scores = sample[:_CALIBRATION_QUERIES] @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argpartition(scores, -k, axis=1)[:, -k:]
    distances = hamming_distance(codes[nearest], codes[: len(nearest), None])
    return int(np.quantile(distances, recall, method="higher"))


def _search_shard(
    shard: tuple[np.ndarray, np.ndarray],
    query_block: tuple[np.ndarray, np.ndarray],
    coder: BinaryCoder,
    radius: int,
    k: int,
) -> pa.Table:
    (ids, vectors), (query_ids, queries) = shard, query_block
    index = MultiIndex(coder.encode(vectors))
    bits = coder.planes.shape[1]
    results = [(query_ids[:0], ids[:0], np.empty(0))]
    for query_id, query, code in zip(
        query_ids, queries, coder.encode(queries), strict=True
    ):
        for search_radius in (*range(radius, bits, bits // SUBSTRING_BITS), bits):
            candidates = index.within(code, search_radius)
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates) >= k:
                break
        # Avoid matmul: it may round identical vectors differently, so their scores would not tie.
        scores = (vectors.take(candidates, axis=0) * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])
