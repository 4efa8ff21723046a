"""Tests for grouping similar embeddings against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tallyframe.llm.cores import compute_large_list_centroids, resolve_dense_cores
from tallyframe.llm.embeddings import group_similar_vectors
from tallyframe.llm.quantiser import Quantiser
from tests.llm.corpus import (
    rows_equal_unordered,
    reference_connected_components,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def planted():
    """Generate pairs and a cluster on both sides of the threshold, plus duplicates of one vector."""
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.normal(size=(500, 64)))
    vectors = np.vstack([centres, centres, np.repeat(centres[:1], 300, axis=0)])
    vectors += rng.normal(size=vectors.shape) * 0.0175
    vectors = rng.permutation(np.vstack([vectors, np.repeat(vectors[:1], 50, axis=0)]))
    return vectors, (rng.random(len(vectors)) < 0.1).astype(int)


def tight_crowd():
    """Generate unrelated vectors and a dense cluster with duplicates and a tail past the threshold."""
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.normal(size=(200, 64)))
    cluster = background[0] + rng.normal(size=(500, 64)) * rng.exponential(
        0.006, (500, 1)
    )
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:40], 3 * cluster[:40]])
    )
    return vectors, (rng.random(len(vectors)) < 0.1).astype(int)


def get_actual_and_expected_groups(spark, table=planted, **options):
    vectors, labels = table()
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    groups = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()) - 1, group, i == group)
        for i, group in enumerate(groups)
    ]
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    actual = group_similar_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA), **options
    )
    return sorted(map(tuple, actual.collect())), expected


def test_full_probe_reach_is_exact_with_many_lists_and_blocks(spark):
    small_sizes = dict(list_size=30, block_size=60, sample_values=2**15)
    actual, expected = get_actual_and_expected_groups(
        spark, probe_reach=1, **small_sizes
    )
    assert actual == expected


def test_dense_cluster_with_outliers_matches_brute_force(spark):
    actual, expected = get_actual_and_expected_groups(
        spark, tight_crowd, probe_reach=1, list_size=30, block_size=40
    )
    assert actual == expected


def test_counts_dense_core_pairs_without_comparing_them(spark):
    probes = spark.range(5000).selectExpr(
        "id AS node",
        "array(if(id < 3, -1D, 1D), id / 1e6) AS vector",
        *("1L AS copies", "0 AS space", "0 AS list_no", "0 AS home"),
        "explode(array(true, false)) AS is_left",
    )
    edges, remaining = resolve_dense_cores(
        probes, compute_large_list_centroids(probes, 100), link_distance=0.2
    )
    assert edges.groupBy("root", "reached").count().collect() == [(3, 4996, 4997)]
    expected_counts = [
        (False, True, 3),
        (False, False, 5000),
        (True, True, 4997),
        (True, False, 3),
    ]
    assert rows_equal_unordered(
        remaining.groupBy("from_core", "is_left").count().collect(), expected_counts
    )
    assert compute_large_list_centroids(probes, 5001) is None


def test_recall_at_default_probe_reach(spark):
    actual, expected = (
        np.array(rows)[:, 1]
        for rows in get_actual_and_expected_groups(spark, list_size=30)
    )
    assert (actual <= expected).all()
    assert actual[expected == 1].mean() > 0.99 and actual.sum() > 0.99 * expected.sum()


def test_lookup_distance_error_is_bounded_by_quantisation_error():
    vectors = l2_normalize(planted()[0])
    quantiser = Quantiser.fit(vectors[:600], centres=3, subspaces=16)
    assigned_lists, rows, probed_lists = quantiser.assign(vectors, reach=0.1)
    assert (probed_lists == assigned_lists[rows]).sum() == len(vectors) and len(
        probed_lists
    ) < 0.5 * 9 * len(vectors)
    members = vectors[assigned_lists == 3]
    codes, errors = quantiser.encode(members, assigned_lists[assigned_lists == 3])
    exact = np.linalg.norm(members[:, None] - vectors[:50], axis=2)
    approximate = quantiser.distances(codes, 3, vectors[:50])
    assert (abs(approximate - exact) <= errors[:, None] + 1e-4).all()
    assert errors.mean() < 0.4


@pytest.mark.parametrize(
    "unusable", [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf]]
)
def test_invalid_vectors_have_no_neighbours(spark, unusable):
    vectors = spark.createDataFrame(
        [(1, unusable, 0), (2, unusable, 0)], VECTORS_SCHEMA
    )
    assert rows_equal_unordered(
        group_similar_vectors(vectors).collect(), [(1, 0, 1, True), (2, 0, 2, True)]
    )


def test_edge_case_rows(spark):
    rows = [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (None, [1e200, 2e200], 0)]
    rows += [
        (4, [1.0, 2.0], 0),
        (4, [1.0, 2.0], 0),
        (3, [-1.0, -2.0], 0),
        (9, [1e-200, 2e-200], 0),
    ]
    rows += [
        (5, [1.0, 2.0, 0.0], 0),
        (6, [1.0, 2.0, 0.1], 0),
        (7, [3.0], 0),
        (8, [4.0], 0),
    ]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumnRenamed(
        "label", "topic"
    )
    actual = group_similar_vectors(with_conflicting_columns(vectors), scope="topic")
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (None, 3, 4),
        (4, 3, 4),
        (4, 3, 4),
        (3, 0, 3),
        (9, 3, 4),
    ]
    expected += [(5, 1, 5), (6, 1, 5), (7, 1, 7), (8, 1, 7)]
    assert rows_equal_unordered(
        actual.collect(), [(*row, row[0] == row[2]) for row in expected]
    )


def test_empty_input(spark):
    assert (
        group_similar_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect() == []
    )
