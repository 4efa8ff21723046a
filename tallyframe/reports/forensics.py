"""Statistical anomaly detection. Flagged results need review and do not prove an irregularity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.ratios import percent, percent_band
from tallyframe.operators.ballots import (
    aggregate_front_runner_by_section,
    select_presidential_votes,
    select_ballots,
    votes_for_leader,
)
from tallyframe.operators.medians import with_median_and_mad
from tallyframe.schema import BULLETIN_KEY, MUNICIPALITY_KEY, NOMINAL

# Scale factor and outlier threshold for the Iglewicz-Hoaglin modified z-score.
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_PEER_SECTIONS = 10

# Chi-square critical value (5%, nine degrees of freedom) and minimums for the test to apply.
DIGIT_CRITICAL_VALUE = 16.919
MIN_DIGIT_OBSERVATIONS = 50
MIN_DIGIT_VOTES = 100


def score_swing_outliers(rows: DataFrame) -> DataFrame:
    """Score each section's front-runner swing against the median swing of its municipality."""
    section_cols = (*MUNICIPALITY_KEY, "nr_zona", "nr_secao")
    swing = percent("leader_votes_2t", "votes_2t") - percent(
        "leader_votes_1t", "votes_1t"
    )
    swings = aggregate_front_runner_by_section(rows, section_cols).select(
        *section_cols, swing.alias("swing")
    )
    return (
        with_median_and_mad(swings, MUNICIPALITY_KEY, "swing", MIN_PEER_SECTIONS)
        .withColumn(
            "score", F.expr(f"try_divide({MAD_SCALE}d * (swing - median), mad)")
        )
        .selectExpr(
            *section_cols,
            "swing",
            "median AS median_swing",
            "mad",
            "score",
            f"coalesce(abs(score) > {OUTLIER_THRESHOLD}, false) AS outlier",
        )
    )


def compute_turnout_share_histogram(rows: DataFrame) -> DataFrame:
    """Count sections per round in one-percent bins of turnout and front-runner share.

    Ballot stuffing inflates both, which appears as a tail towards the (100, 100) corner.
    """
    votes = select_presidential_votes(rows).filter(
        "qt_aptos > 0 AND qt_comparecimento > 0"
    )
    bins = {
        "turnout_bin": percent_band("max(qt_comparecimento)", "max(qt_aptos)"),
        "share_bin": percent_band("sum(leader_votes)", "sum(qt_votos)"),
    }
    return (
        votes.withColumn("leader_votes", votes_for_leader(votes))
        .groupBy(*BULLETIN_KEY)
        .agg(
            *(
                F.least(bin_expr, F.lit(100)).cast("int").alias(name)
                for name, bin_expr in bins.items()
            ),
            F.sum("leader_votes").alias("leader_votes"),
        )
        .groupBy("nr_turno", *bins)
        .agg(
            F.expr("count(*) AS section_count"),
            F.expr("sum(leader_votes) AS front_runner_votes"),
        )
    )


def compute_last_digit_chi_square(rows: DataFrame) -> DataFrame:
    """Test the last digits of large vote counts for uniformity, per state, round and office."""
    digit_counts = ", ".join(f"count_if(last_digit = {digit})" for digit in range(10))
    squared_deviations = (
        "aggregate(digit_counts, 0d, (sum, n) -> sum + pow(10 * n - observations, 2))"
    )
    is_suspicious = f"observations >= {MIN_DIGIT_OBSERVATIONS} AND chi_square > {DIGIT_CRITICAL_VALUE}"
    return (
        select_ballots(
            rows,
            kinds=[NOMINAL],
            present=["sg_uf"],
            non_negative=["cd_cargo_pergunta", "nr_turno"],
        )
        .filter(f"qt_votos >= {MIN_DIGIT_VOTES}")
        .withColumn("last_digit", F.expr("mod(qt_votos, 10)"))
        .groupBy("sg_uf", "nr_turno", "cd_cargo_pergunta")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr(f"array({digit_counts}) AS digit_counts"),
        )
        .withColumn("chi_square", F.expr(f"{squared_deviations} / (10 * observations)"))
        .withColumn("suspicious", F.expr(is_suspicious))
    )
