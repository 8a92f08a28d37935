"""Test tree-based k-NN search against brute force: recall, exact scores, ties and edge cases."""

import math

import numpy as np
import pytest

from tapehouse.llm import jobs, neighbours
from tests.building import to_sorted_tuples
from tests.llm.building import embeddings, with_conflicting_columns


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ]
        rows += [
            (query_id, rank, ids[i], scores[i])
            for rank, i in enumerate(top_indices[:k], start=1)
        ]
    return rows


def recall(actual: list[tuple], ground_truth: list[tuple]) -> float:
    match_sets = [
        {(query_id, neighbour_id, score) for query_id, _, neighbour_id, score in rows}
        for rows in (actual, ground_truth)
    ]
    return len(match_sets[0] & match_sets[1]) / len(ground_truth)


def test_calibrated_visits_reach_target_recall_on_held_out_queries(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    clustered = centres[rng.integers(0, 30, 4000)] + rng.normal(size=(4000, 16)) / 2
    vectors = dict(enumerate(clustered * rng.uniform(0.5, 2, (4000, 1))))
    df = embeddings(spark, list(vectors.items()))
    index = neighbours.build_index(
        df, max_sample_values=16 * 1500, leaf_rows=16, shard_rows=500
    )
    assert index.entries.count() == 4000
    visits, calibration_recall = index.calibrate(df.filter("vec_id % 40 = 1"), 10)
    assert calibration_recall >= 0.95 and visits < len(index.layout.value.rows) / 4
    result = to_sorted_tuples(index.search(df.filter("vec_id % 40 = 0"), 10, visits))
    assert recall(result, brute_force_knn(vectors, range(0, 4000, 40), 10)) >= 0.9


def test_splits_oversized_leaf_and_breaks_ties_by_lowest_id(spark, large_plans):
    rng = np.random.default_rng(1)
    duplicates = [np.full(5, 0.7)] * 100
    vectors = dict(
        enumerate(rng.permutation([*rng.normal(size=(200, 5)), *duplicates]))
    )
    df = embeddings(spark, list(vectors.items()))
    index = neighbours.build_index(df, leaf_rows=8, shard_rows=16)
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect())
        <= 48
    )
    result = index.search(df.filter("vec_id < 40"), 7, visits=10**6)
    assert to_sorted_tuples(result) == brute_force_knn(vectors, range(40), 7)


@pytest.mark.parametrize("width", [1, 64, 4096])
def test_shard_size_grows_with_row_count_up_to_memory_limit(width):
    sizes = [
        neighbours.rows_per_shard(10**power, width, tasks=16) for power in range(13)
    ]
    assert sizes == sorted(sizes) and sizes[0] >= 1
    assert sizes[-1] * width * 8 <= 32 << 20


def test_multi_page_shard_returns_same_results_as_small_shards(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(20_000, 3))))
    df = embeddings(spark, list(vectors.items()))
    small_shard_index, large_shard_index = (
        neighbours.build_index(df, shard_rows=size) for size in (1000, 30_000)
    )
    query_df = df.filter("vec_id = 0")
    assert to_sorted_tuples(
        large_shard_index.search(query_df, 5, visits=1)
    ) == to_sorted_tuples(small_shard_index.search(query_df, 5, visits=1))
    result = large_shard_index.search(df.filter("vec_id < 9"), 5, visits=10**6)
    assert to_sorted_tuples(result) == brute_force_knn(vectors, range(9), 5)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [-3.0]),
        (12, [0.0, 5.0]),
        (None, [9.0]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*enumerate(invalid_vectors), *valid_vector_rows]), "vector"
    )
    result = neighbours.build_index(df, leaf_rows=1).search(
        df.filter("vec_id <= 10"), 20, 1
    )
    assert to_sorted_tuples(result) == [(10, 1, 12, 10.0), (10, 2, 11, -3.0)]


def test_recall_on_sample(spark, sample_dir):
    vectors = dict(
        to_sorted_tuples(
            jobs.read(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    ground_truth = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    result = to_sorted_tuples(jobs.nearest_neighbours(spark, sample_dir))
    assert [row[:2] for row in result] == [row[:2] for row in ground_truth]
    assert recall([row[:4] for row in result], ground_truth) == pytest.approx(
        result[0][4], abs=0.01
    )
    assert result[0][4] >= 0.95
