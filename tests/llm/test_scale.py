"""Tests that the corpus queries stay correct and efficient at scale."""

import re
import subprocess
import sys

import pytest

from tallyframe.llm import queries
from tallyframe.llm.__main__ import QUERIES
from tallyframe.llm.key_filter import BloomFilter
from tallyframe.llm.learning import bounded_sample
from tallyframe.operators import skew
from tests.support.checks import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def small_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that captures the physical plans of a query's result and checkpoints."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return lambda query: "".join([get_physical_plan(query(spark, small_dir)), *plans])


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_without_broadcast_joins(
    spark, small_dir, setting, monkeypatch, query
):
    expected = collect_rows(query(spark, small_dir))
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_KEY", 3)
    assert_same_rows(query(spark, small_dir), expected)


@pytest.mark.parametrize(
    "query", [queries.boilerplate_lines, queries.benchmark_overlap]
)
def test_boilerplate_and_overlap_avoid_python_udfs_and_cross_joins(plans_of, query):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans_of(query))


@pytest.mark.parametrize("query", [queries.packed_sequences, queries.toxicity_scores])
def test_packing_and_scoring_use_one_pruned_scan_without_shuffle(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
    assert "Exchange" not in plan


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 9999, 1, n), "id", 50).collect() for n in (1, 7)
    )
    assert first == second and len(first) == 50


def test_broadcast_model_unpickles_without_package_installed(spark):
    broadcast_filter = BloomFilter.broadcast(spark.range(3))
    script = """import pickle, sys
sys.modules["tallyframe"] = None
assert pickle.load(open(sys.argv[1], "rb")).may_hold(2)"""
    subprocess.run([sys.executable, "-c", script, broadcast_filter._path], check=True)
