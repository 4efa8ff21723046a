"""Tests for near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm.components import connected_components
from tallyframe.llm.forest import Forest
from tallyframe.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tallyframe.llm.shingles import shingle_sets
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    reference_connected_components,
)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_duplicate_groups(texts, width):
    doc_shingles = [get_shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    groups = reference_connected_components(len(texts), edges)
    return [
        (i, len(doc_shingles[i]), group, i == group) for i, group in enumerate(groups)
    ]


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for seed in range(150):
        words = [f"w{seed}x{index}" for index in range(51)]
        texts += [" ".join(words), " ".join(words[: 41 - seed % 2])]
    actual = group_near_duplicates(documents(spark, texts), shingle_words=2).collect()
    assert rows_equal_unordered(actual, reference_duplicate_groups(texts, 2))
    assert sum(not row.kept for row in actual) == 75


@pytest.mark.parametrize("width, block_size", [(2, 1000), (2, 12), (5, 12)])
def test_clusters_chains_and_templates_match_brute_force(spark, width, block_size):
    base = generate_text("base", 200)
    template = generate_text("template", 160)
    chain_words = generate_text("road", 900).split()
    texts = [replace_random_words(base, seed, 1 + seed % 16) for seed in range(160)]
    texts += [f"{template} {generate_text(seed, 22 + seed % 12)}" for seed in range(60)]
    texts += [
        replace_random_words(texts[-1], 0, 2),
        f"{template} {generate_text('short', 12)}",
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 700, 14)]
    texts += [base.title(), "one", "ONE\n", "one two", "É", "é", "", None, " "] + [
        texts[5]
    ] * 40
    random.Random(0).shuffle(texts)
    actual = group_near_duplicates(
        documents(spark, texts), width, block_size=block_size
    )
    assert rows_equal_unordered(
        actual.collect(), reference_duplicate_groups(texts, width)
    )


def reference_duplicate_groups_vectorized(texts, width):
    """Vectorized `reference_duplicate_groups`, for many texts that share few distinct shingles."""
    doc_shingles = [get_shingles(text, width) for text in texts]
    shared_shingles = [
        s
        for s, count in Counter(
            s for shingles in doc_shingles for s in shingles
        ).items()
        if count > 1
    ]
    incidence = np.array(
        [[s in shingles for s in shared_shingles] for shingles in doc_shingles],
        np.float32,
    )
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    edges = []
    for rows in np.array_split(np.arange(len(doc_shingles)), 20):
        overlap = incidence[rows] @ incidence.T
        src, dst = np.nonzero(
            100 * overlap >= 80 * (sizes[rows, None] + sizes - overlap)
        )
        edges += zip(rows[src].tolist(), dst.tolist())
    groups = reference_connected_components(len(texts), edges)
    return [
        (i, len(doc_shingles[i]), group, i == group) for i, group in enumerate(groups)
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_finds_near_duplicates_among_longer_texts_with_same_passage(spark, width):
    passage = generate_text("passage", 100)
    duplicate_ids = (1000, 5000, 9000)
    texts = [
        " ".join(
            [
                passage,
                *(f"w{n}x{index}" for index in range(11 if n in duplicate_ids else 75)),
            ]
        )
        for n in range(10_003)
    ]
    actual = group_near_duplicates(documents(spark, texts), width).collect()
    assert sorted(row.doc_id for row in actual if not row.kept) == [5000, 9000]
    assert rows_equal_unordered(
        actual, reference_duplicate_groups_vectorized(texts, width)
    )


def make_signatures_df(spark, texts, forest):
    signatures = forest.sign(*shingle_sets(pa.array(texts, pa.binary()), 2))
    return spark.createDataFrame(pa.table({"node": range(len(texts)), **signatures}))


def test_neighbour_count_is_bounded_in_dense_cluster(spark):
    forest = Forest(trees=8)
    base = generate_text("base", 300)
    signatures = make_signatures_df(
        spark, [replace_random_words(base, seed, 2) for seed in range(1500)], forest
    )
    assert 1500 <= forest.neighbours(signatures).count() <= 1500 * forest.trees * 2


def test_finds_neighbours_across_partition_boundaries(spark, setting):
    setting("spark.sql.shuffle.partitions", "32")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    forest = Forest(trees=1, max_depth=64)
    signatures = make_signatures_df(
        spark, [generate_text(seed // 2, 50) for seed in range(20)], forest
    )
    assert rows_equal_unordered(
        forest.neighbours(signatures).collect(), [(i, i + 1) for i in range(0, 20, 2)]
    )


@pytest.mark.parametrize("partitions, batch_rows", [(32, 1000), (3, 1)])
def test_pairs_first_and_last_in_bucket_across_partitions_and_batches(
    spark, setting, partitions, batch_rows
):
    setting("spark.sql.shuffle.partitions", partitions)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    forest = Forest(trees=1, max_depth=64)
    # All labels diverge right after the minimum prefix, and only the first and last sketches match.
    labels = [bytes(1 + 2 * forest.min_depth).ljust(129, bytes([n])) for n in range(12)]
    sketches = np.random.default_rng(0).integers(-(2**63), 2**63, (11, 2)).tolist()
    rows = list(zip(range(12), labels, [*sketches, sketches[0]]))
    signatures = spark.createDataFrame(
        rows, "node BIGINT, labels BINARY, sketch ARRAY<BIGINT>"
    )
    assert rows_equal_unordered(
        forest.candidates(signatures, 0.8).select("node", "neighbour").collect(),
        [(0, 11)],
    )


def test_connected_components_on_graph_too_large_for_one_task(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1400), 400)
    edges = [(i, i + 1) for i in range(300)] + list(zip(shuffled, shuffled[1:]))
    edges += [(999, i) for i in range(600, 900)] + [(500, 500), (501, 502), (502, 501)]
    rng.shuffle(edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"), 150
    )
    roots = reference_connected_components(1400, edges)
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    assert rows_equal_unordered(
        actual.collect(), [(node, roots[node]) for node in connected_nodes]
    )


def test_returns_one_result_per_edge_case_row(odd_docs):
    expected = [
        (i, len(get_shingles(text, 5)), i, True) for i, text, _ in make_edge_case_rows()
    ]
    assert rows_equal_unordered(group_near_duplicates(odd_docs).collect(), expected)


def test_deduplication_keeps_one_row_per_group(spark, odd_docs):
    duplicates = [
        (9, generate_text("no id", 90)),
        (None, generate_text("twice", 90)),
        (5, generate_text("first use", 89)),
    ]
    docs = odd_docs.unionByName(documents(spark, duplicates), allowMissingColumns=True)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == odd_docs.columns
    assert rows_equal_unordered(
        deduplicated.select("doc_id").collect(),
        zip([1, 2, 3, None, 4, 5, 5, 6, 7, -8, 9]),
    )


def test_empty_input(no_docs):
    assert group_near_duplicates(no_docs).collect() == []
