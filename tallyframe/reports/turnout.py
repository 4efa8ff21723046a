"""Reports on abstention, turnout, and blank and void votes.

Section-level counters repeat on every row of a section, so reports that use them take the maximum
per section before summing across sections.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.ratios import percent
from tallyframe.operators.ballots import aggregate_per_round, select_ballots
from tallyframe.schema import (
    BLANK,
    BOTH_ROUNDS,
    BULLETIN_KEY,
    MUNICIPALITY_KEY,
    NOMINAL,
    PARTY_LIST,
    PRESIDENT,
    SECTION_KEY,
    VOID,
)

_VOTES_BY_KIND = {
    "nominal_votes": NOMINAL,
    "list_votes": PARTY_LIST,
    "blank_votes": BLANK,
    "void_votes": VOID,
}


def abstention_swing(df: DataFrame) -> DataFrame:
    """Compute eligible voters, abstentions and abstention rate by state and presidential round."""
    counters = ("qt_aptos", "qt_abstencoes")
    return (
        select_ballots(
            df,
            offices=[PRESIDENT],
            rounds=BOTH_ROUNDS,
            present=SECTION_KEY,
            non_negative=counters,
        )
        .groupBy(*BULLETIN_KEY)
        .agg(*(F.max(name).alias(name) for name in counters))
        .groupBy("sg_uf")
        .agg(
            *aggregate_per_round("sum(qt_aptos)", "eligible"),
            *aggregate_per_round("sum(qt_abstencoes)", "abstained"),
        )
        .filter("eligible_1t IS NOT NULL AND eligible_2t IS NOT NULL")
        .withColumns(
            {
                f"pct_{n}t": percent(f"abstained_{n}t", f"eligible_{n}t")
                for n in BOTH_ROUNDS
            }
        )
        .selectExpr("*", "pct_2t - pct_1t AS pct_diff")
    )


def compute_participation(df: DataFrame) -> DataFrame:
    """Compute turnout and voters admitted without a biometric match, per municipality and round."""
    counters = {
        "eligible": "qt_aptos",
        "turnout": "qt_comparecimento",
        "unmatched": "qt_eleitores_biometria_nh",
    }
    return (
        select_ballots(
            df,
            rounds=BOTH_ROUNDS,
            present=[*SECTION_KEY, "nm_municipio"],
            non_negative=list(counters.values()),
        )
        .groupBy(*BULLETIN_KEY, "nm_municipio")
        .agg(*(F.max(counter).alias(name) for name, counter in counters.items()))
        .groupBy(*MUNICIPALITY_KEY, "nr_turno")
        .agg(
            F.count("*").alias("section_count"),
            *(F.sum(name).alias(name) for name in counters),
        )
        .withColumn("turnout_pct", percent("turnout", "eligible"))
        .withColumn("unmatched_pct", percent("unmatched", "turnout"))
    )


def compute_spoilt_vote_rates(df: DataFrame) -> DataFrame:
    """Compute votes by type and the spoilt (blank plus void) rate per state, round and office.

    `excess_pct` is the difference from the presidential rate in the same state and round.
    """
    vote_type_sums = [
        F.expr(f"sum(if(ds_tipo_votavel = '{vote_type}', qt_votos, 0)) AS {name}")
        for name, vote_type in _VOTES_BY_KIND.items()
    ]
    presidential_pct = F.expr(
        f"max(if(cd_cargo_pergunta = {PRESIDENT}, spoilt_pct, NULL))"
    )
    state_round_window = Window.partitionBy("sg_uf", "nr_turno")
    return (
        select_ballots(
            df,
            present=["sg_uf"],
            non_negative=["cd_cargo_pergunta", "nr_turno", "qt_votos"],
        )
        .groupBy("sg_uf", "nr_turno", "cd_cargo_pergunta")
        .agg(*vote_type_sums, F.sum("qt_votos").alias("votes"))
        .withColumn("other_votes", F.expr(" - ".join(["votes", *_VOTES_BY_KIND])))
        .withColumn("spoilt_pct", percent("blank_votes + void_votes", "votes"))
        .withColumn(
            "excess_pct",
            F.col("spoilt_pct") - presidential_pct.over(state_round_window),
        )
        .drop("votes")
    )
