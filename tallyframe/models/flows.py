"""Per-section estimates of voter flows between rounds, including abstention.

A section's flow matrix is unobserved, but its margins are the results of the two rounds. Transfer
rates fitted on similar sections (same state and urban/rural class) are scaled to match both margins.
Standard errors assume a multinomial table conditioned on its margins. They cover sampling variance
within a section and treat the fitted rates as exact, so they are a lower bound on the uncertainty.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.models.features import section_votes
from tallyframe.models.transfers import (
    fit_transfer_rates,
    safe_divide,
    build_vote_matrix,
)
from tallyframe.operators.sendings import get_latest_transmissions
from tallyframe.operators.skew import repartition_across_cores, with_shards
from tallyframe.schema import BOTH_ROUNDS, BULLETIN_KEY, PRESIDENT, SECTION_KEY
from tallyframe.workspace import materialize

ABSTAINED = "abstained"
SECTIONS_PER_TASK = 5_000
MAX_SCALINGS = 1_000

_Z_SCORE_95 = 1.96
_MARGIN_TOLERANCE = 1e-3
# Keep every transfer rate positive so that any pair of margins can be matched.
_RATE_FLOOR = 1e-3
_FLOWS_SCHEMA = """
    sg_uf STRING, nr_zona STRING, nr_secao STRING, section_id BIGINT, from_choice STRING,
    to_choice STRING, voters DOUBLE, standard_error DOUBLE, voters_low DOUBLE, voters_high DOUBLE,
    unaccounted_voters BIGINT, margin_error DOUBLE"""


def _fit_margins(
    row_totals: np.ndarray, col_totals: np.ndarray, rates: np.ndarray, max_scalings: int
) -> np.ndarray:
    """Run vectorized iterative proportional fitting and return one flow matrix per section."""
    col_scale = np.ones_like(col_totals)
    for _ in range(max_scalings):
        unscaled_totals = safe_divide(row_totals, col_scale @ rates.T) @ rates
        if np.abs(unscaled_totals * col_scale - col_totals).max() < _MARGIN_TOLERANCE:
            break
        col_scale = safe_divide(col_totals, unscaled_totals)
    return (
        safe_divide(row_totals, col_scale @ rates.T)[:, :, None]
        * rates
        * col_scale[:, None, :]
    )


def _standard_errors(flows: np.ndarray) -> np.ndarray:
    """Compute standard errors for multinomial rows, conditioned on the known column totals."""
    rates = safe_divide(flows, flows.sum(axis=2, keepdims=True))
    identity = np.eye(flows.shape[2])
    totals_covariance = flows.sum(axis=1)[:, :, None] * identity - flows.mT @ rates
    precision = np.linalg.pinv(totals_covariance, rtol=1e-9, hermitian=True)
    weighted_rates = rates @ precision
    leverage = (
        np.diagonal(precision, axis1=1, axis2=2)[:, None, :]
        - 2 * weighted_rates
        + (weighted_rates * rates).sum(axis=2, keepdims=True)
    )
    return np.sqrt(
        np.clip(flows * (1 - rates) - flows**2 * leverage, 0, flows * (1 - rates))
    )


def _section_flows(
    sections: pa.Table, rate_table: pa.Table, max_scalings: int
) -> pa.Table:
    sources, votes_1t = build_vote_matrix(sections["votes_1t"])
    targets, votes_2t = build_vote_matrix(sections["votes_2t"])
    electorate = votes_1t.sum(axis=1, keepdims=True)
    unaccounted = np.abs(
        sections["total_1t"].to_numpy() - sections["total_2t"].to_numpy()
    )
    votes_2t *= electorate / votes_2t.sum(axis=1, keepdims=True)
    rate_lookup = {
        (cell["from_number"], cell["to_number"]): cell["rate"]
        for cell in rate_table.to_pylist()
    }
    rates = np.array(
        [[rate_lookup[source, target] for target in targets] for source in sources]
    )

    flows = _fit_margins(votes_1t, votes_2t, rates + _RATE_FLOOR, max_scalings)
    row, source, target = np.nonzero(flows)
    voters = flows[row, source, target]
    std_error = _standard_errors(flows)[row, source, target]
    # These bounds follow from the margins alone, regardless of the rates (Duncan and Davis, 1953).
    lower_bound = np.maximum(
        votes_1t[row, source] + votes_2t[row, target] - electorate[row, 0], 0
    )
    upper_bound = np.minimum(votes_1t[row, source], votes_2t[row, target])
    return pa.table(
        {
            **{name: sections[name].take(row) for name in (*SECTION_KEY, "section_id")},
            "from_choice": pa.array(sources).take(source),
            "to_choice": pa.array(targets).take(target),
            "voters": np.clip(voters, lower_bound, upper_bound),
            "standard_error": std_error,
            "voters_low": np.clip(
                voters - _Z_SCORE_95 * std_error, lower_bound, upper_bound
            ),
            "voters_high": np.clip(
                voters + _Z_SCORE_95 * std_error, lower_bound, upper_bound
            ),
            "unaccounted_voters": unaccounted[row],
            "margin_error": np.abs(flows.sum(axis=1) - votes_2t).max(axis=1)[row],
        }
    )


def _section_votes_with_abstentions(df: DataFrame) -> DataFrame:
    """Compute `section_votes` from each bulletin's latest transmission, with abstention as a choice."""
    unpivot_expr = f"""stack(2, nr_votavel, qt_votos, '{ABSTAINED}', qt_abstencoes)
                  AS (nr_votavel, voters)"""
    votes = (
        get_latest_transmissions(df)
        .filter(f"cd_cargo_pergunta = {PRESIDENT} AND nr_turno IN {BOTH_ROUNDS}")
        .selectExpr(*BULLETIN_KEY, unpivot_expr)
        .filter("voters > 0")
        .groupBy(*BULLETIN_KEY, "nr_votavel")
        .agg(F.max("voters").alias("qt_votos"))
    )
    return section_votes(votes).dropna(subset=["total_1t", "total_2t"])


def estimate_voter_flows(
    df: DataFrame,
    register: DataFrame,
    sections_per_task: int = SECTIONS_PER_TASK,
    max_scalings: int = MAX_SCALINGS,
) -> DataFrame:
    """Estimate the `voters` moving between each pair of choices per section, with a 95% interval.

    Only sections present in both rounds are included. Choices are presidential ballot numbers or
    'abstained'. If the round totals differ, round 2 is scaled to round 1 and `unaccounted_voters`
    holds the difference, which the interval does not cover. `margin_error` is a section's largest
    absolute residual, in voters, against the round-2 results after at most `max_scalings`
    iterations. Unregistered sections have a null section_id.
    """
    stratum = F.expr("concat(coalesce(string(urban), 'unknown'), '/', sg_uf)")
    sections = materialize(
        _section_votes_with_abstentions(df)
        .join(
            register.select(*SECTION_KEY, "section_id", "urban"),
            list(SECTION_KEY),
            "left",
        )
        .withColumn("stratum", stratum)
    )
    shard_key = ["stratum", "shard"]
    sharded_df = with_shards(sections, ["stratum"], SECTION_KEY, sections_per_task)
    shards = sharded_df.select(shard_key).distinct()
    rates = materialize(fit_transfer_rates(sections).join(shards, "stratum"))
    cogrouped = (
        repartition_across_cores(sharded_df, shard_key)
        .groupBy(shard_key)
        .cogroup(rates.groupBy(shard_key))
    )
    return cogrouped.applyInArrow(
        lambda left, right: _section_flows(left, right, max_scalings), _FLOWS_SCHEMA
    )
