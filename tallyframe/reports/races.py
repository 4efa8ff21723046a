"""Reports on single-winner races: outcomes, leader flips and split-ticket voting."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.ratios import percent
from tallyframe.operators.ballots import (
    aggregate_per_round,
    select_presidential_votes,
    select_ballots,
)
from tallyframe.operators.ranking import standings
from tallyframe.schema import (
    BOTH_ROUNDS,
    GOVERNOR,
    MUNICIPALITY_KEY,
    NATION,
    NOMINAL,
    PRESIDENT,
    SECTION_KEY,
    SENATOR,
)

SINGLE_WINNER_OFFICES = (PRESIDENT, GOVERNOR, SENATOR)
RACE_ROUND_KEY = ("cd_cargo_pergunta", "constituency", "nr_turno")


def with_constituency(votes: DataFrame) -> DataFrame:
    """Add a `constituency` column: the nation for presidential votes, otherwise the state."""
    constituency = F.expr(f"if(cd_cargo_pergunta = {PRESIDENT}, '{NATION}', sg_uf)")
    return votes.withColumn("constituency", constituency)


def select_valid_votes(rows: DataFrame) -> DataFrame:
    """Select typed rows with positive votes for a candidate in a single-winner race."""
    return select_ballots(
        rows,
        offices=SINGLE_WINNER_OFFICES,
        rounds=BOTH_ROUNDS,
        kinds=[NOMINAL],
        present=["sg_uf", "nr_votavel"],
        positive=["qt_votos"],
    )


def compute_outcomes(rows: DataFrame) -> DataFrame:
    """Find the leader and runner-up by valid votes in each president, governor and senator race.

    A president or governor needs more than half of the valid votes in round 1 to avoid a runoff.
    """
    needs_runoff = F.expr(
        f"nr_turno = 1 AND cd_cargo_pergunta != {SENATOR} AND 2 * leader_votes <= valid_votes"
    )
    return (
        standings(with_constituency(select_valid_votes(rows)), RACE_ROUND_KEY)
        .withColumn("leader_pct", percent("leader_votes", "valid_votes"))
        .withColumn("needs_runoff", needs_runoff)
    )


def compute_leader_flips(rows: DataFrame) -> DataFrame:
    """Find each municipality's presidential leader and margin per round, and flag lead changes."""
    votes = select_presidential_votes(rows, kinds=[NOMINAL], place=MUNICIPALITY_KEY)
    return (
        standings(votes, [*MUNICIPALITY_KEY, "nr_turno"])
        .groupBy(*MUNICIPALITY_KEY)
        .agg(
            *aggregate_per_round("max(leader)", "leader"),
            *aggregate_per_round("max(leader_votes - runner_up_votes)", "margin"),
        )
        .selectExpr("*", "leader_1t != leader_2t AS flipped")
        .filter("flipped IS NOT NULL")
    )


def _aggregate_party_votes_by_section(rows: DataFrame) -> DataFrame:
    """Sum each party's round-1 `president` and `governor` votes in sections with votes for both.

    `opens_section` is true for one row per section, so downstream aggregations can count sections.
    """
    section_window = Window.partitionBy(*SECTION_KEY)
    has_both_offices = (
        F.least(
            F.max("president").over(section_window),
            F.max("governor").over(section_window),
        )
        > 0
    )
    is_first_in_section = F.col("nr_partido") == F.min("nr_partido").over(
        section_window
    )
    return (
        select_ballots(
            rows,
            offices=[PRESIDENT, GOVERNOR],
            rounds=[1],
            kinds=[NOMINAL],
            present=[*SECTION_KEY, "nr_partido"],
            positive=["qt_votos"],
        )
        .groupBy(*SECTION_KEY, "nr_partido")
        .agg(
            F.expr(
                f"sum(if(cd_cargo_pergunta = {PRESIDENT}, qt_votos, 0)) AS president"
            ),
            F.expr(f"sum(if(cd_cargo_pergunta = {GOVERNOR}, qt_votos, 0)) AS governor"),
        )
        .select(
            "*",
            has_both_offices.alias("has_both"),
            is_first_in_section.alias("opens_section"),
        )
        .filter("has_both")
    )


def compute_split_ticket_gaps(rows: DataFrame) -> DataFrame:
    """Compare section-level round-1 votes for president and governor, per state and party.

    Only sections with votes for both offices are included. Sections where the party has no votes
    add nothing to the sums and need no zero-filled rows: they only affect the state's
    `section_count`. Moments use exact decimals to distinguish zero from near-zero variance.
    """

    def product_sql(a: str, b: str) -> str:
        return f"CAST({a} AS DECIMAL(19, 0)) * {b}"

    def covariance_sql(a: str, b: str) -> str:
        return f"double(section_count * {a}_by_{b} - {product_sql(f'{a}_votes', f'{b}_votes')})"

    office_pairs = combinations_with_replacement(("president", "governor"), 2)
    stddev_product = f"sqrt({covariance_sql('president', 'president')} * {covariance_sql('governor', 'governor')})"
    return (
        _aggregate_party_votes_by_section(rows)
        .groupBy("sg_uf", "nr_partido")
        .agg(
            F.expr("count_if(opens_section) AS sections"),
            F.expr("sum(president) AS president_votes"),
            F.expr("sum(governor) AS governor_votes"),
            F.expr("sum(abs(president - governor)) AS gap_votes"),
            *(
                F.expr(f"sum({product_sql(a, b)}) AS {a}_by_{b}")
                for a, b in office_pairs
            ),
        )
        .withColumn("section_count", F.expr("sum(sections) OVER (PARTITION BY sg_uf)"))
        .filter("president_votes > 0 AND governor_votes > 0")
        .selectExpr(
            "sg_uf",
            "nr_partido",
            "section_count",
            "president_votes",
            "governor_votes",
            "gap_votes",
            f"try_divide({covariance_sql('president', 'governor')}, {stddev_product}) AS correlation",
        )
    )
