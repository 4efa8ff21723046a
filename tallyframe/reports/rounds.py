"""Round comparison reports: top gains, swing by voter profile and swing decomposition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.ratios import percent, percent_band
from tallyframe.operators.ballots import (
    aggregate_front_runner_by_section,
    aggregate_per_round,
    select_presidential_votes,
    select_ballots,
)
from tallyframe.operators.comparison import BY_STATE, Contest, RoundComparison
from tallyframe.operators.ranking import top_per_group
from tallyframe.schema import (
    BOTH_ROUNDS,
    MUNICIPALITY_KEY,
    NOMINAL,
    PRESIDENT,
    SECTION_KEY,
)


def compare_rounds(
    rows: DataFrame,
    contest: Contest = BY_STATE,
    offices: Sequence[int] | None = (PRESIDENT,),
    rounds: Sequence[int] = BOTH_ROUNDS,
) -> RoundComparison:
    """Build a round comparison from raw bulletin rows for the given offices (None for all).

    If a result needs only one round, pass it in `rounds` to filter out the other at scan time.
    """
    return RoundComparison.of(
        select_ballots(rows, offices=offices, rounds=rounds), contest
    )


def find_top_gains(rows: DataFrame, top_n: int = 5) -> DataFrame:
    """Find the top municipalities by vote gain per state and finalist, with the statewide gain."""
    finalist_key = ["sg_uf", "nr_votavel"]
    gains = (
        select_ballots(
            rows,
            offices=[PRESIDENT],
            rounds=BOTH_ROUNDS,
            kinds=[NOMINAL],
            present=[*MUNICIPALITY_KEY, "nr_votavel"],
            non_negative=["qt_votos"],
        )
        .groupBy(*finalist_key, "nm_municipio")
        .agg(*aggregate_per_round("sum(qt_votos)", "votes"))
        .selectExpr("*", "votes_2t - votes_1t AS votes_diff")
        .filter("votes_diff IS NOT NULL")
    )
    state_gains = gains.groupBy(*finalist_key).agg(
        F.sum("votes_diff").alias("state_diff")
    )
    top_gains = top_per_group(
        gains, finalist_key, [F.desc("votes_diff"), "nm_municipio"], top_n
    )
    return top_gains.join(state_gains, finalist_key).select(
        *finalist_key,
        "rank_no",
        "nm_municipio",
        "votes_1t",
        "votes_2t",
        "votes_diff",
        "state_diff",
    )


def compute_swing_by_profile(rows: DataFrame, sections: DataFrame) -> DataFrame:
    """Compute each runoff choice's shares by urban/rural status and ten-point graduate-rate band.

    Only registered sections with votes in both rounds are included, so the shares are comparable.
    """
    profile_key = ("urban", "graduate_band")
    section_window = Window.partitionBy(*SECTION_KEY)
    has_both_rounds = (
        F.least(*(F.count(f"votes_{n}t").over(section_window) for n in BOTH_ROUNDS)) > 0
    )
    votes = (
        select_presidential_votes(rows)
        .groupBy(*SECTION_KEY, "nr_votavel")
        .agg(*aggregate_per_round("sum(qt_votos)", "votes"))
        .select(
            "*",
            has_both_rounds.alias("voted_twice"),
            (F.col("nr_votavel") == F.min("nr_votavel").over(section_window)).alias(
                "opens_section"
            ),
        )
        .filter("voted_twice")
    )
    graduate_band = percent_band("graduates", "registered", 10).try_cast("int")
    profile_window = f"OVER (PARTITION BY {', '.join(profile_key)})"
    shares = [
        percent(f"votes_{n}t", f"sum(votes_{n}t) {profile_window}").alias(f"pct_{n}t")
        for n in BOTH_ROUNDS
    ]
    return (
        votes.join(
            sections.withColumn("graduate_band", graduate_band), list(SECTION_KEY)
        )
        .groupBy(*profile_key, "nr_votavel")
        .agg(
            F.expr("sum(votes_1t) AS votes_1t"),
            F.expr("sum(votes_2t) AS votes_2t"),
            F.expr("count_if(opens_section) AS sections"),
        )
        .select(
            *profile_key,
            "nr_votavel",
            F.expr(f"sum(sections) {profile_window} AS section_count"),
            *shares,
        )
        .selectExpr("*", "pct_2t - pct_1t AS pct_diff")
        .filter("pct_diff IS NOT NULL")
    )


def decompose_swing(rows: DataFrame) -> DataFrame:
    """Decompose the front-runner's swing in each state into preference and turnout effects.

    `preference_effect` is the swing with each section's weight in the state's vote held constant,
    and `turnout_effect` is the swing with each section's share held constant. Each is averaged over
    both base rounds so that they sum to the total swing (Kitagawa, 1955). Only sections with votes
    in both rounds are included.
    """

    def weighted_share(share_round: int, weight_round: int) -> Column:
        section_share = f"leader_votes_{share_round}t / votes_{share_round}t"
        return percent(
            f"sum({section_share} * votes_{weight_round}t)",
            f"sum(votes_{weight_round}t)",
        )

    preference_effect = (
        weighted_share(2, 1)
        - weighted_share(1, 1)
        + weighted_share(2, 2)
        - weighted_share(1, 2)
    ) / 2
    turnout_effect = (
        weighted_share(1, 2)
        - weighted_share(1, 1)
        + weighted_share(2, 2)
        - weighted_share(2, 1)
    ) / 2
    return (
        aggregate_front_runner_by_section(rows)
        .groupBy("sg_uf")
        .agg(
            F.count("*").alias("section_count"),
            (weighted_share(2, 2) - weighted_share(1, 1)).alias("swing"),
            preference_effect.alias("preference_effect"),
            turnout_effect.alias("turnout_effect"),
        )
    )
