"""Test skew-resistant operators against brute-force results on synthetic data with a hot key.

Thresholds are set far below their defaults so that small inputs exercise the large-data code paths.
"""

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from tallyframe.operators import skew
from tallyframe.operators.medians import with_median_and_mad
from tallyframe.operators.neighbourhoods import traverse_grid, with_radius_totals
from tallyframe.operators.spelling import fuzzy_join
from tallyframe.operators.territories import with_territories
from tallyframe.reports import counting, deputies
from tallyframe.sources.tables import read_table, read_tables
from tallyframe.specifications import build_specification_sql
from tests.support.builders import make_df_from_tuples
from tests.support.checks import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_tuples,
)
from tests.support.plain_text import edit_distance

INT_MAX = 2**31 - 1


def sort_rows(rows):
    return sorted(rows, key=repr)


@pytest.fixture
def lopsided(spark):
    return spark.range(900).selectExpr("if(id < 600, 0, id DIV 10) AS key", "id")


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (999, "SortMergeJoin")]
)
def test_broadcasts_only_below_size_threshold(spark, setting, monkeypatch, limit, join):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    wide_df = spark.range(3).selectExpr("id", "array(repeat('x', 500)) AS payload")
    assert join in get_physical_plan(
        spark.range(9).join(skew.broadcast_if_small(wide_df), "id")
    )


def test_only_hot_keys_are_sharded(lopsided):
    sharded_df = skew.with_shards(lopsided, ["key"], ["id"], 100)
    shard_sizes = collect_sorted_tuples(sharded_df.groupBy("key", "shard").count())
    assert Counter(key for key, _, _ in shard_sizes) == {
        0: 6,
        **dict.fromkeys(range(60, 90), 1),
    }
    assert max(size for _, _, size in shard_sizes) < 150


def test_salted_join_matches_regular_join(spark, lopsided):
    lookup_df = make_df_from_tuples(
        spark, "key label", [(0, "a"), (0, "b"), (60, "c"), (7, "d")]
    )
    joined_df = skew.salted_join(lopsided, lookup_df, ["key"], ["id"], max_rows=50)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        lopsided.join(lookup_df, "key")
    )


def test_medians_are_exact_for_groups_of_any_size(spark):
    rng = random.Random(1)
    groups = {
        "too few": [1.0, 2.0],
        "small": [1.0, 2.0, 4.0, 100.0],
        "just large": [rng.random() for _ in range(52)],
        "even": [rng.gauss(0, 5) for _ in range(30_000)],
        "odd with ties": [float(rng.randrange(4)) for _ in range(999)],
        "two clumps": [-5.0, 5.0] * 500,
    }
    rows = [(name, value) for name, group in groups.items() for value in group]
    df = make_df_from_tuples(spark, "name value", rows).repartition(8)
    result_df = with_median_and_mad(
        df, ["name"], "value", min_rows=3, max_window_rows=50
    )

    def compute_expected_stats(group):
        median = statistics.median(group)
        return (
            median,
            statistics.median(abs(value - median) for value in group),
            len(group),
        )

    assert collect_sorted_tuples(
        result_df.groupBy("name", "median", "mad").count()
    ) == sort_rows(
        (name, *compute_expected_stats(group))
        for name, group in groups.items()
        if name != "too few"
    )


def generate_points(seed):
    """Generate dense, duplicate and sparse points, plus radius-boundary and int32-limit cases."""
    rng = random.Random(seed)
    return [
        *((rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(300)),
        *[(700, 700)] * 200,
        *(
            (rng.randrange(-9_000, 9_000), rng.randrange(-9_000, 9_000))
            for _ in range(700)
        ),
        *[(50_000, 0), (50_600, 800), (51_600, 800), (52_600, 801)],
        *[(INT_MAX, INT_MAX), (INT_MAX - 999, INT_MAX), (-INT_MAX - 1, INT_MAX)],
    ]


def compute_adjacency_matrix(points, radius):
    coords = np.array(points, dtype=float)
    return ((coords[:, None] - coords[None]) ** 2).sum(axis=2) <= radius**2


@pytest.mark.parametrize("radius", [1_000, 30])
def test_radius_totals_match_brute_force(spark, radius):
    points = generate_points(2)
    points_df = make_df_from_tuples(
        spark, "weight x_m y_m", [(n, *point) for n, point in enumerate(points)]
    )
    result_df = with_radius_totals(points_df, ["weight"], radius, max_probes=40)
    expected = compute_adjacency_matrix(points, radius) @ np.arange(len(points))
    totals = collect_sorted_tuples(result_df.select("weight", "weight_nearby"))
    assert totals == sort_rows(enumerate(expected.tolist()))


def test_dense_grid_traversal_expands_only_boundary_cells(spark):
    points = np.unique(
        np.random.default_rng(0).integers(2_000, size=(20_000, 2)), axis=0
    )
    points_df = make_df_from_tuples(
        spark, "x_m y_m weight", [(*point, 1) for point in points.tolist()]
    )
    totals = (
        traverse_grid(points_df, ["weight"], 1_000)
        .groupBy("x_m", "y_m")
        .sum("patches", "weight")
    )
    totals = np.array(sorted(totals.collect()))
    assert totals[:, 2].max() < 180
    expected = [
        (((points - point) ** 2).sum(axis=1) <= 10**6).sum() for point in points[::97]
    ]
    assert list(totals[::97, 3]) == expected


def test_territories_match_flood_fill_including_long_chains(spark):
    rng = random.Random(3)
    chain = [
        (-600_000 + 600 * n, 100_000 + 800 * n) for n in range(3_500) if n != 3_000
    ]
    scattered = generate_points(4)
    points = scattered + chain
    kinds = np.array(rng.choices("ab", k=len(scattered) - 7) + ["a"] * (7 + len(chain)))
    ids = np.array(rng.sample(range(-5_000, 5_000), len(points)))

    adjacency = compute_adjacency_matrix(points, 1_000) & (
        kinds[:, None] == kinds[None]
    )
    component_ids = {}
    for start in np.argsort(ids):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = int(ids[start])
                frontier.extend(np.flatnonzero(adjacency[node]))
    component_sizes = Counter(component_ids.values())

    points_df = make_df_from_tuples(
        spark, "id kind x_m y_m", zip(ids.tolist(), kinds.tolist(), *zip(*points))
    )
    result_df = with_territories(points_df, "id", "kind", 1_000)
    assert collect_sorted_tuples(
        result_df.select("id", "territory_id", "territory_size")
    ) == sort_rows(
        (int(ids[node]), root, component_sizes[root])
        for node, root in component_ids.items()
    )


def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark):
    texts = [
        "".join(letters)
        for n in range(7)
        for letters in itertools.product("a𝔸", repeat=n)
    ]
    probe_df = make_df_from_tuples(spark, "race probe", [(1, text) for text in texts])
    reference_df = make_df_from_tuples(
        spark, "race known", [(race, text) for race in (1, 2) for text in texts]
    )
    matches_df = fuzzy_join(
        probe_df, "probe", reference_df, "known", ["race"], max_edits=2
    )
    pairs = ((a, b, edit_distance(a, b)) for a, b in itertools.product(texts, repeat=2))
    actual = collect_sorted_tuples(
        matches_df.select("probe", "known", "distance").distinct()
    )
    assert actual == sort_rows(pair for pair in pairs if pair[2] <= 2)


def test_pair_affinity_is_independent_of_sharding(spark, sample_dir):
    ballots_df = read_table(spark, sample_dir, "ballot_rows")
    affinity_df = deputies.compute_pair_affinity(ballots_df, entries_per_shard=1_000)
    assert_matches_sql(
        affinity_df, build_specification_sql("deputy_pair_affinity"), sample_dir
    )


@pytest.mark.parametrize("slot_seconds", [1, 10**9])
def test_call_times_are_independent_of_time_bucket_size(
    spark, sample_dir, slot_seconds
):
    tables = read_tables(spark, sample_dir, "bulletin_feed", "polling_sections")
    call_times_df = counting.compute_call_times(*tables, slot_seconds)
    assert_matches_sql(
        call_times_df, build_specification_sql("runoff_call_times"), sample_dir
    )
