"""Test that the tiled, pruned cosine similarity join matches an all-pairs comparison exactly."""

import math

import numpy as np
import pytest

from tapehouse.llm import embedding_dedup, staging
from tests.building import to_sorted_tuples
from tests.llm.building import (
    embeddings,
    compute_degrees_and_components,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("width", "threshold", "tile_rows"), [(24, 0.9, None), (3, 0.995, 16)]
)
def test_links_match_brute_force(spark, large_plans, width, threshold, tile_rows):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(40, width)) * np.linspace(2, 0.3, width)
    clustered = centres[rng.integers(0, 40, 200)] + 0.4 * rng.normal(size=(200, width))
    scaled = clustered * rng.uniform(0.1, 9, (200, 1))
    vectors = dict(enumerate(rng.permutation([*scaled, *[clustered[0]] * 99])))
    expected = compute_degrees_and_components(
        vectors, lambda a, b: a @ b / (math.hypot(*a) * math.hypot(*b)) >= threshold
    )
    df = embeddings(spark, list(vectors.items()))
    result = embedding_dedup.find_similar_vectors(df, threshold, tile_rows=tile_rows)
    assert to_sorted_tuples(result) == [
        (key, *value, key == value[1]) for key, value in expected.items()
    ]


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [4.0, 3.0]),
        (10, [4.0, 3.0]),
    ]
    rows += [
        (10, None),
        (11, [2.0**1000]),
        (12, [2.0**-1000, 0.0]),
        (13, [4.0, -3.0000001]),
    ]
    result = embedding_dedup.find_similar_vectors(
        with_conflicting_columns(embeddings(spark, rows)), 0.8
    )
    assert to_sorted_tuples(result, "vec_id", "n_links", "component_id") == [
        *((vec_id, 0, vec_id) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 2, 10) for vec_id in (10, 11, 12)),
        (13, 0, 13),
    ]


def test_resolves_similarities_within_float32_error_of_threshold(spark):
    rng = np.random.default_rng(0)
    centre, *orthogonal = np.linalg.qr(rng.normal(size=(11, 11)))[0]
    cosines = [
        0.9 + sign * delta
        for delta in (1e-12, 1e-9, 1e-6, 1e-3, 1e-2)
        for sign in (1, -1)
    ]
    candidates = [
        c * centre + math.sqrt(1 - c * c) * axis
        for c, axis in zip(cosines, orthogonal, strict=True)
    ]
    result = embedding_dedup.find_similar_vectors(
        embeddings(spark, list(enumerate([centre, *candidates])))
    )
    expected = [5, *(int(cosine > 0.9) for cosine in cosines)]
    assert to_sorted_tuples(result, "vec_id", "n_links") == list(enumerate(expected))


@pytest.mark.parametrize("width", [1, 64, 4096])
def test_tile_size_grows_with_row_count_up_to_memory_limit(width):
    sizes = [
        embedding_dedup.rows_per_tile(10**power, width, tasks=16) for power in range(13)
    ]
    assert sizes == sorted(sizes) and sizes[0] >= 1
    assert sizes[-1] * width * 8 <= 16 << 20


def test_doubling_rows_keeps_tile_count_below_size_limit():
    sizes = [
        embedding_dedup.rows_per_tile(count, 64, tasks=16)
        for count in (80_000, 160_000)
    ]
    assert sizes == [10_000, 20_000]


def test_principal_axes_are_orthonormal_with_dominant_axis_first(spark):
    staging.prepare_workers(spark)
    scaled = np.random.default_rng(0).normal(size=(300, 4)) * [1, 1, 9, 1]
    df = embeddings(spark, list(enumerate(scaled))).toDF("id", "vector")
    axes = embedding_dedup.principal_axes(df, 4)
    assert abs(axes[2, 0]) > 0.99
    assert axes.T @ axes == pytest.approx(np.eye(4))
