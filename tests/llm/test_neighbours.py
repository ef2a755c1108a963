"""Test nearest-neighbour search against a brute-force reference."""

import itertools

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_df, add_conflicting_columns
from weirflow.llm import queries
from weirflow.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from weirflow.llm.neighbours import NeighbourIndex


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_knn(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    vectors = normalize_rows(np.array([row[1] for row in rows], "f4").astype(float))
    neighbours = []
    for query_id, vector in zip(ids, vectors):
        if query_id % query_stride == 0:
            scored = sorted(zip((-(vectors * vector).sum(axis=1)).tolist(), ids))
            top_k = [
                (neighbour_id, -neg_score)
                for neg_score, neighbour_id in scored
                if neighbour_id != query_id
            ][:k]
            neighbours += [
                (query_id, rank, *pair) for rank, pair in enumerate(top_k, start=1)
            ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in actual
    }
    hits = [
        abs(scores.get((query_id, neighbour_id), 9) - s) < 1e-12
        for query_id, _, neighbour_id, s in expected
    ]
    return sum(hits) / len(hits)


def test_fast_hadamard_transform_matches_explicit_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    assert np.allclose(hadamard_transform(np.eye(16, dtype="f4")), matrix / 4)


@pytest.mark.parametrize("dimension, bits", [(1, 1), (5, 4), (5, 9), (64, 8)])
def test_probes_start_at_primary_bucket_and_cover_all_buckets(dimension, bits):
    vectors = normalize_rows(np.random.default_rng(12).normal(size=(40, dimension)))
    hasher = CrossPolytopeHash(dimension, bits, tables=2)
    probes = hasher.probes(vectors, 1, 2**bits)
    assert (probes[:, 0] == hasher.buckets(vectors, 1)).all()
    assert (np.sort(probes) == np.arange(2**bits)).all()
    assert (hasher.probes(vectors, 1, 2) == probes[:, :2]).all()


def test_recall_on_sample(spark, sample):
    expected = brute_force_knn(
        collect_sorted_rows(queries.table(spark, sample, "embeddings")), 50, 5
    )
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, sample))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9


def test_held_out_recall_with_dense_cluster_duplicates_and_small_blocks(spark):
    random = np.random.default_rng(13)
    vectors = random.normal(size=(3000, 24))
    vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    vectors[::30] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_df(spark, rows, "embeddings")
    index = NeighbourIndex(embeddings_df, tables=6, bucket_rows=8, block_rows=400)

    num_probes = index.probes_for(embeddings_df.filter("vec_id % 20 = 1"), 5)
    actual = collect_sorted_rows(
        index.search(embeddings_df.filter("vec_id % 20 = 0"), 5, num_probes)
    )
    assert num_probes < 2**9 / 8 and recall(actual, brute_force_knn(rows, 20, 5)) >= 0.9
    assert [
        neighbour_id for query_id, _, neighbour_id, _ in actual if query_id == 60
    ] == [0, 30, 90, 120, 150]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1, 0, 0]), (4, [0, 2, 0]), (3, [0, 0, 5]), (9, [-1, 0, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [np.nan, 1, 1],
        [np.inf, 1, 1],
        [1, 0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [1, 0, 0]),
        *zip(itertools.count(50, 50), invalid_vectors),
    ]
    embeddings_df = add_conflicting_columns(
        make_df(spark, rows, "embeddings"), "buckets", "table", "score", "place"
    )
    neighbours_df = NeighbourIndex(embeddings_df, tables=1).search(
        embeddings_df.filter("vec_id % 50 = 0"), 5, probes=1
    )
    assert_same_rows(neighbours_df, [(0, 1, 3, 0.0), (0, 2, 4, 0.0), (0, 3, 9, -1.0)])
