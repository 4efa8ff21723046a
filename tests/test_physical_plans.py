"""Check physical plans for the optimizations that keep queries efficient at scale."""

import re

import pytest

from tallyframe.catalog import QUERIES
from tallyframe.operators.sendings import (
    select_valid_lines,
    find_retransmitted_bulletins,
)
from tallyframe.reports.rounds import compare_rounds
from tallyframe.schema import SCORECARD_SOURCE_COLUMNS
from tallyframe.sources.tables import read_table
from tests.support.checks import get_physical_plan


def get_scanned_columns(plan):
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", columns)) for columns in scans]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        ("tally_round2", 1),
        ("vote_swing", 1),
        ("tally_round1", 2),
        ("share_round2", 2),
        ("field_share_swing", 2),
        ("governor_runoff_scorecard", 2),
        ("share_round1", 3),
        ("runoff_scorecard", 3),
    ],
)
def test_comparison_uses_single_pruned_scan_without_joins(
    spark, sample_dir, query, shuffles
):
    plan = get_physical_plan(QUERIES[query](spark, sample_dir))
    assert get_scanned_columns(plan) == [set(SCORECARD_SOURCE_COLUMNS)]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert plan.index("partial_sum") < plan.index(") Exchange")
    assert not re.search("Join|Python|Arrow", plan)


def test_office_and_round_filters_are_pushed_down_to_parquet(spark, sample_dir):
    plan = get_physical_plan(QUERIES["tally_round2"](spark, sample_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert "StringContains(cd_cargo_pergunta,1)" in pushed_filters
    assert "StringContains(nr_turno,2)" in pushed_filters


def test_materialized_comparison_avoids_parquet_scans_and_shuffles(spark, sample_dir):
    comparison = compare_rounds(
        read_table(spark, sample_dir, "ballot_rows")
    ).materialized()
    for result_df in (comparison.tally(1), comparison.share(1), comparison.scorecard()):
        assert not re.search("Scan parquet|Exchange", get_physical_plan(result_df))


def test_top_gains_query_avoids_full_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES["share_swing_top20"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query", ["top_gain_municipalities", "reconcile_feed_with_ballot_rows"]
)
def test_rank_limit_applies_before_shuffle(spark, sample_dir, query):
    plan = get_physical_plan(QUERIES[query](spark, sample_dir))
    assert re.search(r"row_number\(\), \d, Partial", plan)


def test_arrival_times_are_parsed_per_transmission_not_per_row(spark, sample_dir):
    valid_lines_df = select_valid_lines(read_table(spark, sample_dir, "ballot_rows"))
    plan = get_physical_plan(find_retransmitted_bulletins(valid_lines_df))
    assert plan.index(") HashAggregate") < plan.index("gettimestamp")
