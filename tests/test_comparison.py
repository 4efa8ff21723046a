"""Tests for round comparison, using synthetic elections small enough to verify by hand."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tallyframe.operators.comparison import (
    BY_STATE,
    STATE_RUNOFFS,
    Contest,
    RoundComparison,
)
from tallyframe.reports.rounds import compare_rounds
from tests.support.builders import ballot, make_input_df
from tests.support.checks import collect_sorted_tuples

INT_MAX = 2**31 - 1


def build_election_df(spark, *votes):
    """Build bulletin rows from (round, state, name, votes[, office]) tuples."""
    columns = ("nr_turno", "sg_uf", "nm_votavel", "qt_votos", "cd_cargo_pergunta")
    return make_input_df(
        spark, "ballot_rows", [ballot(**dict(zip(columns, vote))) for vote in votes]
    )


def to_decimals(*values):
    return tuple(Decimal(value) for value in values)


@pytest.fixture(scope="module")
def two_states(spark):
    return build_election_df(
        spark,
        (1, "AA", "ANA", 25),
        (1, "AA", "ANA", 15),
        (1, "AA", "BIA", 30),
        (1, "AA", "CAU", 20),
        (1, "AA", "Nulo", 10),
        (1, "AA", "Nulo", 120, 3),
        (1, "BB", "ANA", 1),
        (1, "BB", "BIA", 2),
        (2, "AA", "ANA", 45),
        (2, "AA", "BIA", 50),
        (2, "AA", "Nulo", 5),
        (2, "BB", "ANA", 3),
        (2, "BB", "Nulo", 1),
    )


@pytest.fixture(
    scope="module", params=[True, False], ids=["few regions", "many regions"]
)
def comparison(request, two_states):
    return compare_rounds(
        two_states, replace(BY_STATE, few_regions=request.param)
    ).materialized()


def test_runoff_choices_returns_second_round_names(comparison):
    assert collect_sorted_tuples(comparison.runoff_choices()) == [
        ("ANA",),
        ("BIA",),
        ("Nulo",),
    ]


def test_first_round_tally_excludes_eliminated_candidates_and_other_offices(comparison):
    assert collect_sorted_tuples(comparison.tally(1)) == [
        ("AA", "ANA", 40),
        ("AA", "BIA", 30),
        ("AA", "Nulo", 10),
        ("BB", "ANA", 1),
        ("BB", "BIA", 2),
    ]


def test_scorecard_reports_runoff_choice_shares_and_round_over_round_deltas(comparison):
    assert collect_sorted_tuples(comparison.scorecard()) == [
        ("AA", "ANA", 40, 45, *to_decimals("50", "45", "-5"), 5),
        ("AA", "BIA", 30, 50, *to_decimals("37.5", "50", "12.5"), 20),
        ("AA", "Nulo", 10, 5, *to_decimals("12.5", "5", "-7.5"), -5),
        ("BB", "ANA", 1, 3, *to_decimals("33.33", "75", "41.67"), 2),
    ]


def test_reports_region_choice_pairs_missing_from_one_round(comparison):
    assert collect_sorted_tuples(comparison.one_round_only()) == [
        ("BB", "BIA", 1, 1, 2),
        ("BB", "Nulo", 2, 1, 1),
    ]
    assert collect_sorted_tuples(comparison.region_totals()) == [
        ("AA", 80, 20, 100, 1),
        ("BB", 3, 0, 4, 0),
    ]


def test_whole_field_shares_include_eliminated_candidates(comparison):
    shares_df = (
        comparison.over_whole_field().share(1).filter("sg_uf = 'AA'").drop("sg_uf")
    )
    assert collect_sorted_tuples(shares_df) == [
        ("ANA", 40),
        ("BIA", 30),
        ("CAU", 20),
        ("Nulo", 10),
    ]


def test_largest_gains_are_ranked_in_descending_order(comparison):
    gains_df = comparison.largest_gains(2).select("rank_no", "sg_uf", "nm_votavel")
    assert collect_sorted_tuples(gains_df) == [(1, "BB", "ANA"), (2, "AA", "BIA")]


def test_tally_rejects_invalid_round_number(comparison):
    with pytest.raises(ValueError, match="1 or 2"):
        comparison.tally(3)


def test_sums_votes_by_name_across_offices_without_office_filter(two_states):
    void_votes_df = (
        compare_rounds(two_states, offices=None).tally(1).filter("nm_votavel = 'Nulo'")
    )
    assert collect_sorted_tuples(void_votes_df) == [("AA", "Nulo", 130)]


def test_regional_runoff_excludes_finalists_from_other_regions(two_states):
    shares_df = (
        compare_rounds(two_states, STATE_RUNOFFS).share(1).filter("sg_uf = 'BB'")
    )
    assert collect_sorted_tuples(shares_df) == [("BB", "ANA", 100)]


def test_tally_normalizes_round_numbers_and_counts_duplicates(spark):
    rounds = ["2", "2", "02", " +2", "2.0", "3", None]
    ballots_df = build_election_df(spark, *((text, "AA", "ANA", 1) for text in rounds))
    assert collect_sorted_tuples(compare_rounds(ballots_df).tally(2)) == [
        ("AA", "ANA", 4)
    ]


def test_null_states_and_names_are_tallied_but_not_compared(spark):
    keys = [("AA", "ANA"), ("AA", None), (None, "ANA")]
    ballots_df = build_election_df(
        spark, *((n, state, name, 1) for n in (1, 2) for state, name in keys)
    )
    comparison = compare_rounds(ballots_df).materialized()
    assert collect_sorted_tuples(comparison.tally(1)) == [
        ("AA", "ANA", 1),
        (None, "ANA", 1),
    ]
    assert comparison.tally(2).count() == 3
    assert collect_sorted_tuples(comparison.share_swing()) == [
        ("AA", "ANA", 100, 50, -50)
    ]


def test_scorecard_retains_states_without_votes(spark):
    ballots_df = build_election_df(
        spark, (1, "ZQ", "ANA", "#NULO#"), (2, "ZQ", "ANA", 0)
    )
    assert collect_sorted_tuples(compare_rounds(ballots_df).scorecard()) == [
        ("ZQ", "ANA", None, 0, *[None] * 4)
    ]


def test_int32_overflow_returns_null_unless_vote_type_is_bigint(spark):
    ballots_df = build_election_df(
        spark, (2, "AA", "ANA", INT_MAX), (2, "AA", "ANA", 1)
    )
    bigint_contest = replace(BY_STATE, vote_type="bigint")
    assert collect_sorted_tuples(compare_rounds(ballots_df).tally(2)) == [
        ("AA", "ANA", None)
    ]
    assert collect_sorted_tuples(
        compare_rounds(ballots_df, bigint_contest).tally(2)
    ) == [("AA", "ANA", 2**31)]


def test_comparison_supports_any_two_period_table(spark):
    sales_df = spark.createDataFrame(
        [
            (2024, "north", "tea", "loose", 10),
            (2024, "north", "tea", "bags", 30),
            (2024, "north", "cocoa", "loose", 60),
            (2025, "north", "tea", "loose", 30),
            (2025, "north", "tea", "bags", 30),
        ],
        "year INT, shop STRING, drink STRING, form STRING, units INT",
    )
    contest = Contest(("shop",), ("drink", "form"), "year", (2024, 2025), "units")
    assert collect_sorted_tuples(
        RoundComparison.of(sales_df, contest).share_swing()
    ) == [
        ("north", "tea", "bags", 75, 50, -25),
        ("north", "tea", "loose", 25, 50, 25),
    ]
