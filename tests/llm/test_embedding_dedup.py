from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from groovelake.llm import embedding_dedup
from groovelake.llm.embedding_dedup import (
    find_candidate_block_pairs,
    find_candidate_interval_pairs,
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from groovelake.llm.jobs import embedding_groups
from tests.llm.support import make_df, reference_components
from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import find_scalability_risks
from tests.support.tables import read_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_dedup(ids, matrix, threshold=0.9):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(ids), dtype=bool
    )
    roots = reference_components(
        ids, [(ids[i], ids[j]) for i, j in zip(*np.nonzero(adjacency))]
    )
    return [
        (vec_id, int(degree), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(1))
    ]


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.9, 4096), (0.9, None), (0.99, 40)]
)
def test_clusters_chains_and_duplicates_match_brute_force(
    cluster, monkeypatch, threshold, block_size
):
    monkeypatch.setattr(embedding_dedup, "LEAF_SIZE", 16)
    monkeypatch.setattr(embedding_dedup, "FAN_OUT", 4)
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(500, 12)) * 0.6 ** np.arange(12)
    dense_cluster = base_vectors[0] + rng.normal(size=(150, 12)) * 0.05
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                [base_vectors[1]] * 100,
                base_vectors[2:20] * 7,
            ]
        )
    )
    ids = rng.permutation(len(matrix)).tolist()
    vectors = make_df(cluster, zip(ids, matrix.tolist()), VECTOR_SCHEMA)
    result_df = find_near_duplicate_vectors(
        vectors, threshold=threshold, grid_dimensions=4, block_size=block_size
    )
    assert_same_rows(rows_of(result_df), reference_dedup(ids, matrix, threshold))


def test_isolates_invalid_vectors_and_matches_extreme_magnitudes(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 0.0],
        [1.0, -inf],
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 0.0])]
    rows += [
        (20, [1e300, 0.0]),
        (21, [1e-320, 0.0]),
        (22, [1.0, 0.48]),
        (22, [1.0, 0.48]),
        (23, [1.0, -0.49]),
    ]
    rows += [(30, [1.0, 0.0, 0.0]), (31, [1.0, 0.0, 0.1]), (32, [1.0])]
    vectors = make_df(spark, rows, VECTOR_SCHEMA).withColumns(
        dict.fromkeys(["vector", "kept", "rank"], F.lit("clash"))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(14), None, 23, 32)]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 22, 22)] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_same_rows(
        rows_of(find_near_duplicate_vectors(vectors, block_size=3)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("count", "length", "cores", "size"),
    [
        (0, 1, 8, 512),
        (40_000, 64, 4, 10_000),
        (10**9, 64, 4000, 32_768),
        (10**9, 2048, 4000, 1024),
    ],
)
def test_block_size_scales_with_row_count_up_to_task_limit(count, length, cores, size):
    assert embedding_dedup.compute_max_block_size(count, length, cores) == size


def test_principal_axes_are_ordered_by_variance(spark):
    matrix = np.random.default_rng(1).normal(size=(300, 3)) * [0.1, 5, 1]
    axes = compute_principal_axes(
        make_df(spark, [(row,) for row in matrix.tolist()], "vector array<double>"), 4
    )
    assert np.abs(axes).round() == pytest.approx(
        np.array([[0, 0, 1, 0], [1, 0, 0, 0], [0, 1, 0, 0]])
    )


def test_pairs_only_adjacent_blocks_in_one_dimension(spark):
    points_df = spark.range(2000).select(
        F.expr("id div 10").alias("block"), F.array(F.col("id") / 10).alias("point")
    )
    pairs = find_candidate_block_pairs(points_df, 1, 0.5)
    assert rows_of(pairs) == [(a, b) for a in range(200) for b in (a, a + 1) if b < 200]
    assert not find_scalability_risks(pairs)


def test_prunes_distant_intervals_within_a_task():
    size = 16 * embedding_dedup.LEAF_SIZE
    points = np.arange(size, dtype=float)[:, None]
    assert (
        len(list(find_candidate_interval_pairs(points, (0, size), (0, size), 2)))
        == 16 + 15
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings")
    expected = reference_dedup(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert_same_rows(rows_of(embedding_groups(spark, sample_dir)), expected)
