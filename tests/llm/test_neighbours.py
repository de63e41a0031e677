import math
from itertools import product

import numpy as np
import pytest

from hazecast.llm import queries
from hazecast.llm.neighbours import IndexSettings, VectorIndex
from hazecast.llm.stable_hashing import StableHasher, perturbation_sets
from tests.llm.corpus import read_input_rows, table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def exact_nearest_neighbours(vectors: dict, query_id: int, k: int) -> list[int]:
    candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
    return sorted(
        candidate_ids,
        key=lambda vec_id: (-np.dot(vectors[query_id], vectors[vec_id]), vec_id),
    )[:k]


def test_generates_all_valid_perturbations_sorted_by_expected_cost():
    perturbations = perturbation_sets(3, 100)
    expected = [row for row in product((0, 1), repeat=6) if not np.dot(row, row[::-1])]
    assert sorted(map(tuple, perturbations)) == sorted(expected)
    assert np.all(np.diff(perturbations @ np.arange(1, 7) ** 2) >= 0)


def test_earlier_probes_have_higher_hit_rate():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((2000, 16))
    neighbours = points + 0.2 * rng.standard_normal(points.shape)
    neighbours /= np.linalg.norm(neighbours, axis=1, keepdims=True)
    hasher = StableHasher(16, 1.0, 1.0, tables=4, hashes=6, probes=16, seed=1)
    hits = (
        np.array(list(hasher.probe_keys(points)))
        == hasher.bucket_keys(neighbours)[:, :, None]
    )
    assert np.all(np.diff(hits.mean(axis=(0, 1))[[0, 1, 3, 7, 15]]) < 0)


def test_recall_and_exact_scores_on_input_embeddings(spark, data_dir):
    vectors = dict(read_input_rows(data_dir, "embeddings", "vec_id", "embedding"))
    rows = sorted(queries.nearest_neighbours(spark, data_dir).collect())
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert [row[:2] for row in rows] == list(product(query_ids, range(1, 21)))
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    for row in rows:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in exact_nearest_neighbours(vectors, query_id, 20)
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(ground_truth)


def test_prunes_candidates_for_clusters_with_varying_norms_and_breaks_ties_across_shards(
    spark,
):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((40, 24))[rng.integers(40, size=1500)]
    points += 0.15 * rng.standard_normal(points.shape)
    points[1000:] = points[1000]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    index = VectorIndex.build(
        vectors_df, 5, IndexSettings(shard_values=20_000, block_queries=30)
    )
    hasher = index.hasher
    candidates = hasher.candidates(hasher.bucket_keys(points[:1000]), points[:100])
    assert np.mean([len(rows) for rows in candidates]) < 600
    assert index.recall(vectors_df.where("vec_id % 20 = 0"), 5) >= 0.9
    neighbours = [
        row
        for row in sorted(index.search(vectors_df.where("vec_id = 1002"), 60).collect())
    ]
    assert [row.vec_id for row in neighbours if row.vec_id >= 1000][:3] == [
        1000,
        1001,
        1003,
    ]


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [2.0]),
        (1, [2.0, 5.0]),
        (3, [-9.0, 1.0]),
    ]
    rows += [(4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None]), (None, [1.0, 1.0])]
    rows += [(8, [math.nan, 1.0]), (9, [-math.inf, 1.0]), (3, [-10.0, 1.0])]
    vectors_df = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id > 3")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -9.0),
    ]


def test_empty_index(spark):
    index = VectorIndex.build(table(spark, VECTOR_SCHEMA, []))
    assert index.search(table(spark, VECTOR_SCHEMA, [(0, [0.0, 1.0])])).collect() == []
