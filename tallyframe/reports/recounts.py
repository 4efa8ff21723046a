"""Reports that account for retransmitted bulletins and recount corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.comparison import Contest, RoundComparison
from tallyframe.operators.corrections import apply_corrections
from tallyframe.operators.ranking import standings
from tallyframe.operators.sendings import deduplicate_bulletins
from tallyframe.reports.races import (
    RACE_ROUND_KEY,
    select_valid_votes,
    with_constituency,
)
from tallyframe.schema import PRESIDENT, SPOILT_NUMBERS, STATE_KEY

BY_BALLOT_NUMBER = Contest(
    STATE_KEY, choice=("nr_votavel",), vote_type="bigint", few_regions=True
)


def build_certified_comparison(
    rows: DataFrame, corrections: DataFrame
) -> RoundComparison:
    """Build the presidential round comparison from deduplicated, corrected bulletins.

    The published comparison counts every raw row and keys choices by name. This one keeps only
    each bulletin's latest transmission across all offices, applies recount corrections, and keys
    choices by ballot number, so a misspelled name loses no votes.
    """
    is_presidential = f"cd_cargo_pergunta = {PRESIDENT}"
    lines = deduplicate_bulletins(rows).filter(is_presidential)
    corrected_lines = apply_corrections(lines, corrections.filter(is_presidential))
    return RoundComparison.of(corrected_lines.filter("standing"), BY_BALLOT_NUMBER)


def compute_recount_impact(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute the leader and margin before and after recounts, per single-winner race and round.

    Reported votes come from `select_valid_votes`. Corrections have no vote type, so one is only
    counted if its ballot number has valid votes in that race and round and is not the blank or
    void number. The before or after columns are null if that side has no votes.
    """
    votes = (
        with_constituency(apply_corrections(select_valid_votes(rows), corrections))
        .filter(f"qt_votos > 0 AND (reported OR nr_votavel NOT IN {SPOILT_NUMBERS})")
        .groupBy(*RACE_ROUND_KEY, "nr_votavel")
        .agg(
            F.expr("sum(qt_votos) FILTER (WHERE reported) AS before"),
            F.expr("sum(qt_votos) FILTER (WHERE standing) AS after"),
        )
        .filter("before IS NOT NULL")
        .unpivot(
            [*RACE_ROUND_KEY, "nr_votavel"], ["before", "after"], "side", "qt_votos"
        )
        .filter("qt_votos IS NOT NULL")
    )
    pivot_exprs = [
        F.expr(f"max({value}) FILTER (WHERE side = '{side}') AS {name}_{side}")
        for name, value in (
            ("leader", "leader"),
            ("margin", "leader_votes - runner_up_votes"),
        )
        for side in ("before", "after")
    ]
    return (
        standings(votes, [*RACE_ROUND_KEY, "side"])
        .groupBy(*RACE_ROUND_KEY)
        .agg(*pivot_exprs)
        .selectExpr("*", "leader_before IS DISTINCT FROM leader_after AS overturned")
    )
