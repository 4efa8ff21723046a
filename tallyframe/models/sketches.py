"""Approximate aggregations with bounded error and a shuffle size independent of section count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.ratios import percent
from tallyframe.operators.ballots import select_ballots
from tallyframe.reports.deputies import CANDIDATE_KEY, RACE_KEY, select_deputy_votes
from tallyframe.schema import BOTH_ROUNDS, BULLETIN_KEY, SECTION_KEY

PERCENTILES = (5, 25, 50, 75, 95)
HEAVY_HITTER_MIN_PERCENT = 2

_THETA_LOG_ENTRIES = 12
_QUANTILE_ACCURACY = 2_000


def _estimate_distinct_count(*columns: str) -> Column:
    # Hash the values first, because sketches ignore empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64(*columns), _THETA_LOG_ENTRIES)
    return F.theta_sketch_estimate(sketch)


def estimate_candidate_reach(rows: DataFrame) -> DataFrame:
    """Return exact votes and approximate section and municipality counts per deputy candidate.

    A theta sketch keeps the 4,096 smallest hashes. It is exact up to that cardinality and has a
    standard error of 1.6% above it. Duplicates and row order do not affect the result.
    """
    return (
        select_deputy_votes(rows, [*SECTION_KEY, "nm_municipio", "nr_votavel"])
        .groupBy(*CANDIDATE_KEY)
        .agg(
            F.sum("qt_votos").alias("votes"),
            _estimate_distinct_count("nr_zona", "nr_secao").alias("section_estimate"),
            _estimate_distinct_count("nm_municipio").alias("municipality_estimate"),
        )
    )


def estimate_turnout_quantiles(
    rows: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate section turnout percentiles per state and round, with at most 0.05% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("turnout_pct", fractions, _QUANTILE_ACCURACY)
    return (
        select_ballots(
            rows,
            rounds=BOTH_ROUNDS,
            present=SECTION_KEY,
            positive=["qt_aptos"],
            non_negative=["qt_comparecimento"],
        )
        .groupBy(*BULLETIN_KEY)
        .agg(percent("max(qt_comparecimento)", "max(qt_aptos)").alias("turnout_pct"))
        .groupBy("sg_uf", "nr_turno")
        .agg(
            F.count("*").alias("section_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("percentile_no", "turnout_pct"))
        .select("sg_uf", "nr_turno", "percentile_no", "section_count", "turnout_pct")
    )


def find_leading_deputies(
    rows: DataFrame, min_percent: float = HEAVY_HITTER_MIN_PERCENT
) -> DataFrame:
    """Return the deputy candidates with at least `min_percent` of the votes in their race.

    Candidate cardinality is low, so each task's partial sums are already as small as a
    heavy-hitter sketch would be, and the result is exact.
    """
    return (
        select_deputy_votes(rows, ["sg_uf", "nr_votavel"])
        .groupBy(*CANDIDATE_KEY)
        .agg(F.sum("qt_votos").alias("votes_estimate"))
        .withColumn(
            "race_votes", F.sum("votes_estimate").over(Window.partitionBy(*RACE_KEY))
        )
        .filter(f"100 * votes_estimate >= {min_percent} * race_votes")
    )
