import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lotwatch.llm.binary_codes import MultiIndex, hamming_distance
from lotwatch.llm.neighbours import find_nearest_neighbours
from lotwatch.llm.queries import embedding_neighbours
from tests.llm.support import read_sample_rows
from tests.support import values


def embeddings(spark, rows):
    vectors = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    )
    return vectors.withColumns({"shard": lit("x"), "score": lit("y")})


def compute_recall(
    neighbours: list[tuple], vectors: np.ndarray, step: int, k: int
) -> float:
    """Return recall@k, asserting that each query has ``k`` ranked rows with exact dot products."""
    dot_products = vectors[::step] @ vectors.T
    hits = 0
    assert len(neighbours) == k * len(dot_products)
    for i, exact_scores in enumerate(dot_products):
        exact_scores[i * step] = -np.inf
        query_ids, ranks, ids, scores = zip(
            *neighbours[i * k : (i + 1) * k], strict=True
        )
        assert set(query_ids) == {i * step} and ranks == tuple(range(1, k + 1))
        assert list(scores) == sorted(scores, reverse=True)
        assert list(scores) == pytest.approx(exact_scores[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / len(neighbours)


@pytest.mark.parametrize("radius", [0, 1, 7, 8, 9, 31, 50, 128])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    bit_flips = rng.random((5000, 128)) < rng.random((5000, 1)) ** 2
    codes = np.packbits(bit_flips ^ (rng.random(128) < 0.5), axis=1).view(np.uint64)
    index = MultiIndex(codes)
    for code in codes[:20]:
        expected = np.flatnonzero(hamming_distance(codes, code) <= radius)
        assert np.array_equal(index.within(code, radius), expected)


@pytest.mark.parametrize("shape", ["round", "clustered", "uneven lengths"])
def test_recall_across_multiple_shards(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 24))
    if shape == "clustered":
        vectors = (
            vectors / 3 + rng.normal(size=(30, 24))[rng.integers(30, size=4000)] + 1
        )
    if shape == "uneven lengths":
        vectors *= rng.lognormal(sigma=0.7, size=(4000, 1))
    df = embeddings(spark, enumerate(vectors.tolist()))
    queries = df.filter("vec_id % 50 = 0")
    neighbours = find_nearest_neighbours(
        df, queries, 10, sample_size=1000, shard_rows=1500
    )
    assert compute_recall(values(neighbours), vectors, 50, 10) >= 0.9


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (5, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert values(neighbours) == [(0, 1, 4, 2.0), (0, 2, 9, 2.0), (0, 3, 5, -1.0)]


def test_ranks_identical_vectors_by_id(spark):
    df = embeddings(spark, ((n, [0.1, 0.7, 0.3] * 7) for n in range(500)))
    neighbours = find_nearest_neighbours(df, df.filter("vec_id = 2"), 4, shard_rows=100)
    assert values(neighbours, "rank", "vec_id") == [(1, 0), (2, 1), (3, 3), (4, 4)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_rows(spark, rows):
    df = embeddings(spark, rows)
    assert find_nearest_neighbours(df, df, 3).count() == 0


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = sorted(read_sample_rows(large_dir, "embeddings", ["vec_id", "embedding"]))
    vectors = np.array([vector for _, vector in rows])
    assert (
        compute_recall(values(embedding_neighbours(spark, large_dir)), vectors, 20, 20)
        >= 0.9
    )
