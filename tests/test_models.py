"""Tests for the ML models: held-out accuracy, data leakage and edge-case input."""

from datetime import UTC, datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.catalog import QUERIES
from tallyframe.functions.parsing import as_int, as_utc_time
from tallyframe.models import clusters, forecasts, queries
from tallyframe.models.features import Field, merge_vote_rows
from tallyframe.operators.ballots import select_presidential_votes
from tallyframe.sources.tables import read_table
from tests.support import plain_votes as plain
from tests.support.builders import (
    ballot,
    make_input_df,
    read_parquet_rows,
    section,
    write_data_dir,
)
from tests.support.plain_votes import to_indexed_pandas

MODEL_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]
TURNOUT_COUNTERS = ("qt_comparecimento", "qt_aptos")


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return read_table(spark, sample_dir, "ballot_rows")


@pytest.fixture(scope="module")
def votes(sample_dir):
    return plain.get_presidential_votes(sample_dir)


def with_falsified_runoff(df, condition=None):
    """Perturb positive round-2 counts in rows matching `condition` (default: held-out sections)."""
    condition = F.col("nr_secao").rlike(r"[05]\z") if condition is None else condition
    synthetic_count = (F.pmod(F.hash(*df.columns), 90) + 1).cast("string")
    should_perturb = condition & (as_int("nr_turno") == 2)
    return df.withColumns(
        {
            name: F.when(
                should_perturb & (as_int(name) > 0), synthetic_count
            ).otherwise(F.col(name))
            for name in ("qt_votos", "qt_abstencoes")
        }
    )


def test_runoff_share_forecast_beats_first_round_baseline_without_leakage(rows, votes):
    forecast = forecasts.forecast_runoff_share(rows)
    result = to_indexed_pandas(forecast.predictions)
    leader = plain.get_first_round_leader(votes)
    first_shares, second_shares = (
        plain.compute_vote_shares(counts)[leader]
        for counts in plain.align_rounds(votes)
    )
    assert result.actual_share.to_dict() == pytest.approx(second_shares.to_dict())
    assert list(result.held_out) == [
        section_no[-1] in "05" for _, _, section_no in result.index
    ]

    model_mae = (result.predicted_share - second_shares)[result.held_out].abs().mean()
    baseline_mae = (first_shares - second_shares)[result.held_out].abs().mean()
    assert model_mae <= 0.8 * baseline_mae
    assert forecast.accuracy.first()[1:] == pytest.approx(
        (result.held_out.sum(), model_mae, baseline_mae)
    )

    perturbed = to_indexed_pandas(
        forecasts.forecast_runoff_share(with_falsified_runoff(rows)).predictions
    )
    assert not np.allclose(perturbed.actual_share, result.actual_share)
    assert np.allclose(perturbed.predicted_share, result.predicted_share)


def test_flip_forecast_meets_auc_threshold_without_leakage(rows, votes):
    forecast = forecasts.forecast_leader_flips(rows)
    result = to_indexed_pandas(forecast.predictions)
    first_round, second_round = plain.align_rounds(
        votes[votes.ds_tipo_votavel == "Nominal"]
    )
    assert (
        result.flipped.to_dict()
        == (first_round.idxmax(axis=1) != second_round.idxmax(axis=1)).to_dict()
    )

    held_out = result[result.held_out]
    negative_scores, positive_scores = (
        group.to_numpy() for _, group in held_out.groupby("flipped").flip_probability
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.7
    assert forecast.accuracy.first().model_score == pytest.approx(auc)

    perturbed = to_indexed_pandas(
        forecasts.forecast_leader_flips(with_falsified_runoff(rows)).predictions
    )
    assert not perturbed.flipped.equals(result.flipped)
    assert np.allclose(perturbed.flip_probability, result.flip_probability, atol=1e-6)


def test_flip_forecast_depends_on_state_and_ignores_blank_and_void_votes(rows):
    single_state_df = rows.withColumns(
        {"nr_zona": F.expr("sg_uf || nr_zona"), "sg_uf": F.lit("AA")}
    )
    result, nominal_result, single_state_result = (
        to_indexed_pandas(
            forecasts.forecast_leader_flips(input_df).predictions
        ).flip_probability
        for input_df in (
            rows,
            rows.where("ds_tipo_votavel = 'Nominal'"),
            single_state_df,
        )
    )
    assert np.allclose(nominal_result, result, atol=1e-6)
    assert not np.allclose(sorted(single_state_result), sorted(result), atol=1e-3)


def test_abstention_forecast_covers_registered_sections_present_in_both_rounds(spark):
    counters = [
        (4, 1, 100, 10),
        (4, 2, 100, 20),
        (4, 2, 200, 30),
        (5, 1, 50, 5),
        (5, 2, 50, 10),
    ]
    counters += [(6, 1, 100, 10), (6, 2, 0, 0), (7, 1, 100, 10), (7, 2, 100, 10)]
    rows = [
        ballot(nr_secao=s, nr_turno=n, qt_aptos=e, qt_abstencoes=a)
        for s, n, e, a in counters
    ]
    sections_df = make_input_df(
        spark, "polling_sections", [section(n) for n in (4, 5, 6)]
    )
    forecast = forecasts.forecast_runoff_abstention(
        make_input_df(spark, "ballot_rows", rows), sections_df
    )
    assert sorted(row[:3] for row in forecast.predictions.collect()) == [
        (4, 0, 0.15),
        (5, 1, 0.2),
    ]


def test_abstention_forecast_beats_training_mean_without_leakage(
    spark, sample_dir, rows
):
    sections_df = read_table(spark, sample_dir, "polling_sections")
    forecast = forecasts.forecast_runoff_abstention(rows, sections_df)
    result = to_indexed_pandas(forecast.predictions, "section_id")
    held_out = result[result.held_out]
    training_mean = result.actual_rate[~result.held_out].mean()
    model_mae = (held_out.predicted_rate - held_out.actual_rate).abs().mean()
    baseline_mae = (training_mean - held_out.actual_rate).abs().mean()
    assert model_mae <= 0.6 * baseline_mae
    assert forecast.accuracy.first()[1:] == pytest.approx(
        (len(held_out), model_mae, baseline_mae)
    )

    perturbed = forecasts.forecast_runoff_abstention(
        with_falsified_runoff(rows), sections_df
    )
    perturbed = to_indexed_pandas(perturbed.predictions, "section_id")
    assert not np.allclose(perturbed.actual_rate, result.actual_rate)
    assert np.allclose(perturbed.predicted_rate, result.predicted_rate)


@pytest.mark.parametrize(
    ("folder", "allowed"), [("sample_dir", 0.015), ("large_dir", 0.01)]
)
def test_projection_beats_early_count_baseline(spark, request, folder, allowed):
    data_dir = request.getfixturevalue(folder)
    result = to_indexed_pandas(
        queries.project_result_from_early_returns(spark, data_dir), "sg_uf"
    )
    votes = plain.get_presidential_votes(data_dir)
    early_votes = votes[votes.received_at < forecasts.EARLY_CUTOFF]
    for column, counted_votes in ("early_share", early_votes), ("final_share", votes):
        state_totals = (
            plain.pivot_by_section(counted_votes, 2)
            .groupby("sg_uf")
            .sum()
            .reindex(result.index)
        )
        expected = plain.compute_vote_shares(state_totals)[
            plain.get_first_round_leader(votes)
        ]
        assert np.allclose(result[column], expected, equal_nan=True)

    weights = state_totals.sum(axis=1) / state_totals.to_numpy().sum()
    errors = result.sub(result.final_share, axis=0).abs().mul(weights, axis=0).sum()
    assert result.projected_share.between(0, 1).all()
    assert errors.projected_share <= min(allowed, errors.early_share)


def test_projection_ignores_results_received_after_cutoff(rows):
    cutoff = datetime(2025, 10, 26, 17, 45, tzinfo=UTC)
    perturbed_input_df = with_falsified_runoff(
        rows, as_utc_time("dt_bu_recebido") >= cutoff
    )
    result, perturbed = (
        to_indexed_pandas(
            forecasts.project_from_early_returns(input_df, cutoff), "sg_uf"
        )
        for input_df in (rows, perturbed_input_df)
    )
    assert not np.allclose(perturbed.final_share, result.final_share)
    assert np.allclose(perturbed.projected_share, result.projected_share)


def test_section_profile_is_robust_to_missing_and_duplicate_rows(spark):
    def build_bulletin(section_no, *candidate_votes):
        shared_fields = dict(nr_secao=section_no, qt_comparecimento=100)
        return [
            ballot(**shared_fields, nr_votavel=n, qt_votos=votes)
            for n, votes in candidate_votes
        ]

    rows = [
        *build_bulletin("whole", (11, 50), (22, 30), (33, 20)),
        *build_bulletin("damaged", (11, 50), (11, 50), (33, 20)),
    ]
    votes_df = select_presidential_votes(make_input_df(spark, "ballot_rows", rows))
    field = Field.of(votes_df)
    prior_shares = dict(field.numbers.collect())
    for profile in field.profile_sections(merge_vote_rows(votes_df)).collect():
        shares = {
            n: profile.shares_1t.get(n, 0) + profile.usual_weight * prior_shares[n]
            for n in prior_shares
        }
        assert shares == pytest.approx({"11": 0.5, "22": 0.3, "33": 0.2})
        assert profile.voters_1t == pytest.approx(100)


def test_forecasts_are_robust_to_missing_and_duplicate_rows(
    spark, sample_dir, tmp_path
):
    # Deliberately corrupt the sample: drop about 11% of the rows and duplicate about 5%.
    rng = np.random.default_rng(0)
    draw_copy_count = partial(rng.choice, [0, 1, 2], p=[0.11, 0.84, 0.05])
    corrupted_rows = [
        copy
        for row in read_parquet_rows(sample_dir, "ballot_rows")
        for copy in [row] * draw_copy_count()
    ]
    data_dir = write_data_dir(tmp_path, ballot_rows=corrupted_rows)
    ballots_df = read_table(spark, data_dir, "ballot_rows")

    share_metrics = forecasts.forecast_runoff_share(ballots_df).accuracy.first()
    assert share_metrics.model_score <= 0.8 * share_metrics.baseline_score
    assert (
        forecasts.forecast_leader_flips(ballots_df).accuracy.first().model_score >= 0.7
    )
    projections = to_indexed_pandas(
        forecasts.project_from_early_returns(ballots_df), "sg_uf"
    )
    weights = (
        plain.pivot_by_section(plain.get_presidential_votes(data_dir), 2)
        .groupby("sg_uf")
        .sum()
    )
    errors = (projections.projected_share - projections.final_share).abs()
    assert np.average(errors, weights=weights.sum(axis=1)[projections.index]) <= 0.015


def test_clusters_have_low_inertia_and_exact_summaries(rows, votes):
    clustering = clusters.cluster_profiles(rows)
    result = to_indexed_pandas(clustering.sections)
    profiles = plain.compute_vote_shares(plain.pivot_by_section(votes, 1))
    assert list(result.index) == list(profiles.index)
    centroids = profiles.groupby(result.cluster_no).mean()
    assert list(centroids.index) == list(range(6))

    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.allclose(
        result.squared_distance, distances[range(len(result)), result.cluster_no]
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.95
    assert (
        result.squared_distance.sum()
        <= ((profiles - profiles.mean()) ** 2).sum().sum() / 4
    )
    for cluster_no, size, mean_profile in clustering.clusters.collect():
        assert size == (result.cluster_no == cluster_no).sum()
        assert mean_profile == pytest.approx(
            centroids.loc[cluster_no][lambda shares: shares > 0].to_dict()
        )


def test_sections_with_minor_candidate_votes_form_separate_clusters(spark):
    votes = {
        section_no: {11: 150 + section_no % 3, 22: 150 - section_no % 3}
        for section_no in range(5_000)
    }
    votes |= {
        section_no: {11: 125, 22: 125, 30 + section_no % 3: 50}
        for section_no in range(5_000, 5_075)
    }
    records = (
        (section_no, *entry)
        for section_no, counts in votes.items()
        for entry in counts.items()
    )
    rows = [
        ballot(nr_secao=section_no, nr_votavel=n, qt_votos=count)
        for section_no, n, count in records
    ]
    result = to_indexed_pandas(
        clusters.cluster_profiles(make_input_df(spark, "ballot_rows", rows)).sections
    )
    profiles = pd.DataFrame(votes).T.fillna(0) / 300
    assert (
        result.squared_distance.sum()
        <= 0.02 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize(
    ("query", "column", "greatest"),
    [
        ("predict_section_runoff_share", "predicted_share", 1),
        ("predict_section_flips", "flip_probability", 1),
        ("predict_runoff_abstention", "predicted_rate", 1),
        ("project_result_from_early_returns", "projected_share", 1),
        ("cluster_section_profiles", "squared_distance", 2),
    ],
)
def test_messy_input_yields_values_in_valid_range(
    spark, messy_dir, query, column, greatest
):
    values = QUERIES[query](spark, messy_dir).toArrow()[column].to_pandas()
    assert len(values) > 0
    assert values.between(0, greatest).all()


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert QUERIES[query](spark, empty_dir).collect() == []
