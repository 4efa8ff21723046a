"""Runoff forecasts based on pre-runoff data or early returns."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.models.features import Field, merge_vote_rows, profile_signals
from tallyframe.models.learners import predict_fraction, predict_probability
from tallyframe.operators.ballots import (
    aggregate_per_round,
    select_presidential_votes,
    select_ballots,
)
from tallyframe.operators.ranking import with_overall_position
from tallyframe.operators.sendings import with_arrival_times
from tallyframe.schema import BOTH_ROUNDS, NOMINAL, PRESIDENT, SECTION_KEY

# Hold out about 20% of sections for model evaluation.
HELD_OUT = "right(nr_secao, 1) IN ('0', '5') AS held_out"
# One hour after the runoff polls close.
EARLY_CUTOFF = datetime(2025, 10, 26, 18, tzinfo=UTC)

_IN_BOTH_ROUNDS = "total_1t IS NOT NULL AND total_2t IS NOT NULL"
_PROFILE_COUNTS = ("aged_under_25", "aged_over_69", "graduates")
# Share of turnout allowed for blank and void votes. Only a shortfall beyond it counts as missing.
_MAX_SPOILT_SHARE = 0.15
# A bulletin whose votes and turnout differ by more than this fraction has a missing or duplicate
# row, and is downweighted in training.
_BALANCE_TOLERANCE = 0.05
_UNBALANCED_WEIGHT = 0.02


@dataclass(frozen=True)
class Forecast:
    """Per-section predictions and a single row of holdout evaluation metrics.

    `accuracy` has metric, held_out_sections, model_score and a naive baseline_score.
    """

    predictions: DataFrame
    accuracy: DataFrame


def _training_label(target_expr: str) -> Column:
    return F.expr(f"if(held_out, NULL, double({target_expr}))")


def _front_runner_result(field: Field, suffix: str, predicate: str) -> list[Column]:
    """Build the `won_<suffix>` and `total_<suffix>` vote sums over rows matching `predicate`."""
    votes = F.expr(f"if({predicate}, votes, NULL)")
    front_runner_votes = votes * field.is_front_runner("nr_votavel").cast("int")
    return [
        F.sum(front_runner_votes).alias(f"won_{suffix}"),
        F.sum(votes).alias(f"total_{suffix}"),
    ]


def _sample_weight(predicate: str) -> Column:
    """Build the aggregate for a section's sample weight (`trust`) over rows matching `predicate`."""
    turnout = f"max(qt_comparecimento) FILTER (WHERE {predicate})"
    relative_diff = f"abs({turnout} / sum(votes) FILTER (WHERE {predicate}) - 1)"
    return F.expr(
        f"if({relative_diff} > {_BALANCE_TOLERANCE}, {_UNBALANCED_WEIGHT}d, 1d) AS trust"
    )


def _evaluate_mae(
    predictions: DataFrame, label_col: str, baseline: Column
) -> DataFrame:
    return (
        predictions.withColumn("baseline", baseline)
        .filter("held_out")
        .selectExpr(
            "'mean_absolute_error' AS metric",
            "count(*) AS held_out_sections",
            f"avg(abs(prediction - {label_col})) AS model_score",
            f"avg(abs(baseline - {label_col})) AS baseline_score",
        )
    )


def _evaluate_roc_auc(predictions: DataFrame, label_col: str) -> DataFrame:
    """Compute the exact holdout ROC AUC, using average ranks for tied predictions."""
    holdout_df = predictions.filter("held_out").select("prediction", label_col)
    ranked_df = with_overall_position(holdout_df, ["prediction"])
    tie_groups = ranked_df.groupBy("prediction").agg(
        F.expr("avg(position) AS mean_rank"),
        F.expr(f"count_if({label_col}) AS yes"),
        F.expr(f"count_if(NOT {label_col}) AS no"),
    )
    return tie_groups.selectExpr(
        "'area_under_roc' AS metric",
        "coalesce(sum(yes + no), 0) AS held_out_sections",
        """try_divide(try_divide(sum(yes * mean_rank), sum(yes)) - (sum(yes) + 1) / 2, sum(no))
           AS model_score""",
        "0.5d AS baseline_score",
    )


def forecast_runoff_share(df: DataFrame) -> Forecast:
    """Predict the front-runner's runoff share in each section from its round-1 shares and state.

    The baseline assumes the share is unchanged from round 1.
    """
    votes = select_presidential_votes(df)
    field = Field.of(votes)
    sections = field.profile_sections(
        merge_vote_rows(votes),
        *_front_runner_result(field, "1t", "nr_turno = 1"),
        *_front_runner_result(field, "2t", "nr_turno = 2"),
        _sample_weight("nr_turno = 2"),
    )
    examples = (
        sections.filter(_IN_BOTH_ROUNDS)
        .selectExpr("*", HELD_OUT, "won_2t / total_2t AS actual_share")
        .withColumns(
            {"label": _training_label("actual_share"), "signals": profile_signals()}
        )
        .drop("shares_1t")
    )
    baseline = F.expr("won_1t / total_1t")
    predictions = predict_fraction(examples, fallback=baseline)
    return Forecast(
        predictions.selectExpr(
            *SECTION_KEY, "held_out", "actual_share", "prediction AS predicted_share"
        ),
        _evaluate_mae(predictions, "actual_share", baseline),
    )


def forecast_leader_flips(df: DataFrame) -> Forecast:
    """Predict which sections will have a different leading candidate in the runoff.

    Only votes for candidates count. Votes for eliminated candidates and state-level swing affect the
    two leaders in opposite ways, so both are signed by whether the front-runner leads the section.
    """
    votes = select_presidential_votes(df, kinds=[NOMINAL])
    field = Field.of(votes)
    min_valid_votes = F.col("qt_comparecimento") * (1 - _MAX_SPOILT_SHARE)
    sections = field.profile_sections(
        merge_vote_rows(votes).withColumn("qt_comparecimento", min_valid_votes),
        *aggregate_per_round(
            "min_by(nr_votavel, struct(-votes, nr_votavel))", "leader"
        ),
        *aggregate_per_round("max(votes)", "leader_votes"),
        *aggregate_per_round("sum(votes)", "total"),
    )
    sign = F.when(field.is_front_runner("leader_1t"), 1.0).otherwise(-1.0)
    geo_signals = F.expr("map('nation', 1d, 'state ' || sg_uf, 1d)")
    outsider_leads = ~F.col("leader_1t").isin(field.leaders)
    signals = F.map_concat(
        F.transform_values(
            F.map_concat(profile_signals(), geo_signals), lambda _, value: value * sign
        ),
        F.expr("map('lead', leader_votes_1t / total_1t)"),
        F.create_map(F.lit("outsider leads"), outsider_leads.cast("double")),
    )
    examples = (
        sections.filter(_IN_BOTH_ROUNDS)
        .withColumn("signals", signals)
        .selectExpr(
            *SECTION_KEY, "signals", HELD_OUT, "leader_1t != leader_2t AS flipped"
        )
        .withColumn("label", _training_label("flipped"))
    )
    predictions = predict_probability(examples)
    return Forecast(
        predictions.selectExpr(
            *SECTION_KEY, "held_out", "flipped", "prediction AS flip_probability"
        ),
        _evaluate_roc_auc(predictions, "flipped"),
    )


def forecast_runoff_abstention(df: DataFrame, register: DataFrame) -> Forecast:
    """Predict each registered section's runoff abstention rate from round 1 and voter demographics.

    Missing demographics are imputed as 0 with a missing indicator. The baseline is the training mean.
    """
    demographics = [
        "double(urban)",
        *(
            f"try_divide({count}, greatest(registered, abs({count})))"
            for count in _PROFILE_COUNTS
        ),
    ]
    signals = [
        "rate_1t",
        *(f"coalesce({expr}, 0d)" for expr in demographics),
        *(f"double({expr} IS NULL)" for expr in demographics),
    ]
    examples = (
        select_ballots(
            df,
            offices=[PRESIDENT],
            rounds=BOTH_ROUNDS,
            positive=["qt_aptos"],
            non_negative=["qt_abstencoes"],
        )
        .groupBy(*SECTION_KEY)
        .agg(
            *aggregate_per_round("max(qt_abstencoes)", "absent"),
            *aggregate_per_round("max(qt_aptos)", "total"),
        )
        .filter(_IN_BOTH_ROUNDS)
        .join(register, list(SECTION_KEY))
        .selectExpr("*", "least(absent_1t / total_1t, 1d) AS rate_1t")
        .selectExpr(
            "section_id",
            "sg_uf",
            "rate_1t",
            HELD_OUT,
            "1d AS trust",
            "absent_2t / total_2t AS actual_rate",
            f"map({', '.join(f'{signal!r}, {signal}' for signal in signals)}) AS signals",
        )
        .withColumn("label", _training_label("least(actual_rate, 1)"))
    )
    predictions = predict_fraction(examples, fallback=F.col("rate_1t"))
    return Forecast(
        predictions.selectExpr(
            "section_id", "held_out", "actual_rate", "prediction AS predicted_rate"
        ),
        _evaluate_mae(
            predictions, "actual_rate", examples.select(F.avg("label")).scalar()
        ),
    )


def project_from_early_returns(
    df: DataFrame, cutoff: datetime = EARLY_CUTOFF
) -> DataFrame:
    """Compute the front-runner's early, final and projected runoff share for each state.

    Sections that report early are not representative, so their share is a biased estimate. A model
    trained on them predicts round 2 for each outstanding section from its round-1 results. Runoff
    rows received at or after `cutoff` only affect `final_share`. A naive `cutoff` is treated as UTC.
    """
    cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
    before_cutoff = (F.col("nr_turno") == 2) & (F.col("received_at") < cutoff)
    votes = select_presidential_votes(df)
    field = Field.of(votes)
    sections = field.profile_sections(
        merge_vote_rows(
            with_arrival_times(votes).withColumn("early", before_cutoff), "early"
        ),
        *_front_runner_result(field, "1t", "nr_turno = 1"),
        *_front_runner_result(field, "early", "early"),
        *_front_runner_result(field, "2t", "nr_turno = 2"),
        _sample_weight("early"),
    )
    label = F.expr("if(voters_1t IS NULL, NULL, won_early / total_early)")
    examples = sections.withColumns({"label": label, "signals": profile_signals()})
    expected_won = "sum(coalesce(won_early, prediction * voters_1t))"
    expected_total = "sum(coalesce(total_early, voters_1t))"
    return (
        predict_fraction(
            examples.drop("shares_1t"), fallback=F.expr("won_1t / total_1t")
        )
        .groupBy("sg_uf")
        .agg(
            F.expr("sum(won_early) / sum(total_early) AS early_share"),
            F.expr("sum(won_2t) / sum(total_2t) AS final_share"),
            F.expr(f"{expected_won} / {expected_total} AS projected_share"),
            F.expr("count(voters_1t) > 0 AND count(total_2t) > 0 AS in_both_rounds"),
        )
        .filter("in_both_rounds")
        .drop("in_both_rounds")
    )
