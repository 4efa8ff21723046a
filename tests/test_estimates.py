"""Tests for sketches, sampling and inferred flows against exact counts and brute-force results."""

import math
from functools import partial

import numpy as np
import pytest

from tallyframe.models import flows, queries, sampling, sketches, transfers
from tallyframe.sources.tables import read_table, read_tables
from tests.support import plain_votes as plain
from tests.support.builders import ballot, make_input_df
from tests.support.checks import run_sql, collect_sorted_tuples
from tests.support.plain_votes import KEY, to_indexed_pandas


@pytest.fixture(params=["sample", "messy"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_reach_is_exact_at_low_cardinality(spark, filled_dir):
    candidate_key = ["sg_uf", "cd_cargo_pergunta", "nr_votavel"]
    votes = plain.get_expected_table("typed_ballots", filled_dir)
    votes = votes.dropna(subset=[*KEY, "nm_municipio"]).query(
        "cd_cargo_pergunta in (6, 7) and nr_turno == 1 and qt_votos > 0"
        " and ds_tipo_votavel == 'Nominal'"
    )
    expected = (
        votes.assign(box=votes.nr_zona + "/" + votes.nr_secao)
        .groupby(candidate_key)
        .agg({"qt_votos": "sum", "box": "nunique", "nm_municipio": "nunique"})
    )
    result = to_indexed_pandas(
        queries.approx_candidate_reach(spark, filled_dir), candidate_key
    )
    assert (
        result.reset_index().values.tolist() == expected.reset_index().values.tolist()
    )


def test_reach_is_within_tolerance_at_high_cardinality_and_ignores_duplicates(spark):
    template_df = make_input_df(
        spark, "ballot_rows", [ballot(cd_cargo_pergunta=6)]
    ).drop("nr_secao")
    ballots_df = template_df.selectExpr(
        "*", "explode(CAST(sequence(1, 50000) AS ARRAY<STRING>)) AS nr_secao"
    )
    original = sketches.estimate_candidate_reach(ballots_df).first()
    duplicated = sketches.estimate_candidate_reach(
        ballots_df.union(ballots_df).repartition(5)
    ).first()
    assert (
        original.section_estimate
        == duplicated.section_estimate
        == pytest.approx(50_000, rel=0.05)
    )
    assert (original.votes, duplicated.votes) == (500_000, 1_000_000)


@pytest.mark.parametrize("folder", ["large_dir", "messy_dir"])
def test_turnout_quantile_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ballots = plain.get_expected_table("typed_ballots", data_dir)
    ballots = ballots.query(
        "nr_turno in (1, 2) and qt_aptos > 0 and qt_comparecimento >= 0"
    )
    sections = ballots.groupby([*KEY, "nr_turno"])[
        ["qt_comparecimento", "qt_aptos"]
    ].max()
    turnouts = (100 * sections.qt_comparecimento / sections.qt_aptos).groupby(
        ["sg_uf", "nr_turno"]
    )

    result = collect_sorted_tuples(queries.approx_turnout_quantiles(spark, data_dir))
    assert len(result) == 5 * turnouts.ngroups
    for state, round_no, percentile, count, turnout in result:
        group = turnouts.get_group((state, round_no))
        ranks = np.arange((group < turnout).sum(), (group <= turnout).sum()) + 1
        assert count == len(group)
        assert np.abs(ranks - count * percentile / 100).min() <= count / 100 + 1


def test_audit_sample_is_stratified_by_state(spark, filled_dir):
    strata = (
        run_sql("FROM polling_sections", filled_dir)
        .to_pandas()
        .groupby("sg_uf")
        .registered
    )
    sample = to_indexed_pandas(
        queries.audit_sample_sections(spark, filled_dir), "section_id"
    )
    stratum_sizes = strata.size()
    sample_sizes = np.ceil(strata.size() / 20)
    assert sample.groupby("sg_uf").size().to_dict() == sample_sizes.to_dict()
    assert np.allclose(sample.groupby("sg_uf").weight.sum(), stratum_sizes)
    standard_error = math.sqrt(
        (
            stratum_sizes * (stratum_sizes - sample_sizes) * strata.var() / sample_sizes
        ).sum()
    )
    assert (
        abs(sample.weight @ sample.registered - strata.sum().sum())
        <= 4 * standard_error
    )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    sections_df = read_table(spark, sample_dir, "polling_sections")
    sample = collect_sorted_tuples(sampling.draw_audit_sample(sections_df, seed=8))
    assert (
        collect_sorted_tuples(
            sampling.draw_audit_sample(sections_df.repartition(5), seed=8)
        )
        == sample
    )
    assert (
        len(
            set(collect_sorted_tuples(sampling.draw_audit_sample(sections_df, seed=9)))
            & set(sample)
        )
        < 20
    )


@pytest.mark.parametrize(
    ("folder", "shard_size"), [("sample_dir", 2_048), ("large_dir", 512)]
)
def test_swing_intervals_match_reference_bootstrap(spark, request, folder, shard_size):
    data_dir = request.getfixturevalue(folder)
    ballots_df = read_table(spark, data_dir, "ballot_rows")
    votes = plain.get_presidential_votes(data_dir)
    compute_intervals = partial(sampling.swing_intervals, sections_per_task=shard_size)
    result = to_indexed_pandas(compute_intervals(ballots_df), "sg_uf")
    assert result.equals(
        to_indexed_pandas(compute_intervals(ballots_df.repartition(3)), "sg_uf")
    )

    leader = plain.get_first_round_leader(votes)
    rng = np.random.default_rng(0)
    first_round, second_round = plain.align_rounds(votes)
    assert (
        result.section_count.to_dict() == first_round.groupby("sg_uf").size().to_dict()
    )
    for state, count, swing, low, high in result.itertuples():
        weights = np.vstack(
            [np.ones(count), rng.multinomial(count, [1 / count] * count, 4_000)]
        )
        first_shares, second_shares = (
            100
            * (weights @ round_votes[leader].to_numpy())
            / (weights @ round_votes.to_numpy().sum(axis=1))
            for round_votes in (first_round.loc[state], second_round.loc[state])
        )
        assert swing == pytest.approx(second_shares[0] - first_shares[0])
        bounds = np.percentile(second_shares - first_shares, [2.5, 97.5])
        if count < 30:
            assert np.isnan([low, high]).all()
        else:
            assert np.abs(bounds - [low, high]).max() <= np.ptp(bounds) / 4


@pytest.mark.parametrize("shard_size", [5_000, 7])
def test_opposite_swings_do_not_cancel_within_a_resample(spark, shard_size):
    runoff_votes = [400, 0, *[200] * 198]
    rows = [
        ballot(
            nr_secao=section_no,
            nr_turno=round_no,
            nr_votavel=candidate_no,
            qt_votos=votes,
        )
        for section_no, leader_votes in enumerate(runoff_votes)
        for round_no, counts in [
            (1, (200, 200)),
            (2, (leader_votes, 400 - leader_votes)),
        ]
        for candidate_no, votes in zip((11, 22), counts)
    ]
    ballots_df = make_input_df(spark, "ballot_rows", rows)
    intervals_df = sampling.swing_intervals(ballots_df, sections_per_task=shard_size)
    # Each draw of either outlier section shifts the swing by 0.25 percentage points.
    assert intervals_df.first()[1:] == (200, 0, -0.75, 0.75)


def assert_transfer_rates_match_reference(result_df, data_dir, iterations):
    first_round, second_round = plain.align_rounds(
        plain.get_presidential_votes(data_dir)
    )
    expected = {}
    for state in first_round.index.unique("sg_uf"):
        x, y = (
            round_votes.loc[state].loc[:, lambda votes: votes.any()]
            for round_votes in (first_round, second_round)
        )
        rates = np.ones((x.shape[1], y.shape[1]))
        for _ in range(iterations):
            predicted_flows = x.to_numpy()[:, :, None] * rates
            source_shares = predicted_flows / np.maximum(
                predicted_flows.sum(axis=1, keepdims=True), 1e-300
            )
            transfer_counts = (source_shares * y.to_numpy()[:, None, :]).sum(axis=0)
            rates = transfer_counts / transfer_counts.sum(axis=1, keepdims=True)
        for (i, j), rate in np.ndenumerate(rates):
            expected[state, x.columns[i], y.columns[j]] = rate if rate >= 1e-9 else 0
    assert to_indexed_pandas(
        result_df, result_df.columns[:3]
    ).transfer_rate.to_dict() == pytest.approx(expected)


def test_transfer_rates_match_reference(spark, filled_dir):
    assert_transfer_rates_match_reference(
        queries.vote_transfer_matrix(spark, filled_dir), filled_dir, 100
    )


def test_transfer_rates_match_reference_when_state_spans_multiple_tasks(
    spark, sample_dir
):
    ballots_df = read_table(spark, sample_dir, "ballot_rows")
    rates_df = transfers.estimate_transfer_matrix(ballots_df, sections_per_task=80)
    assert_transfer_rates_match_reference(rates_df, sample_dir, 100)


def test_each_distributed_iteration_runs_a_single_job(spark, sample_dir):
    ballots_df = read_table(spark, sample_dir, "ballot_rows")
    tracker = spark.sparkContext.statusTracker()
    last_job_ids = []
    for iterations in (1, 2, 6):
        transfers.estimate_transfer_matrix(ballots_df, iterations, sections_per_task=80)
        last_job_ids.append(max(tracker.getJobIdsForGroup()))
    # With adaptive query execution, each shuffle would run as a separate job.
    assert np.diff(last_job_ids, 2) == 4


def test_voter_flows_recover_simulated_ground_truth(spark):
    # Simulate an election with known source-to-target transfer rates.
    sources = ["11", "22", "33", "abstained"]
    targets = ["11", "22", "abstained"]
    rates = [[0.9, 0.05, 0.05], [0.05, 0.9, 0.05], [0.2, 0.6, 0.2], [0.1, 0.1, 0.8]]
    rng = np.random.default_rng(1)
    rows = []
    ground_truth = {}
    for section_no in map(str, range(500)):
        flow_counts = rng.multinomial(
            rng.multinomial(400, rng.dirichlet([1.5] * 4)), rates
        )
        ground_truth |= {
            (section_no, sources[i], targets[j]): n
            for (i, j), n in np.ndenumerate(flow_counts)
        }
        for round_no, choices, counts in (1, sources, flow_counts.sum(1)), (
            2,
            targets,
            flow_counts.sum(0),
        ):
            bulletin = dict(
                nr_secao=section_no, nr_turno=round_no, qt_abstencoes=counts[-1]
            )
            candidate_votes = zip(choices[:-1], counts)
            rows += [
                ballot(**bulletin, nr_votavel=n, qt_votos=votes)
                for n, votes in candidate_votes
            ]

    sections_df = make_input_df(spark, "polling_sections", [])
    flows_df = flows.estimate_voter_flows(
        make_input_df(spark, "ballot_rows", rows), sections_df, sections_per_task=100
    )
    result = to_indexed_pandas(flows_df, ["nr_secao", "from_choice", "to_choice"])
    result["truth"] = result.index.map(ground_truth)

    assert result.truth.sum() == 500 * 400
    assert not result.unaccounted_voters.any()
    for margin in ("from_choice", "to_choice"):
        marginal_totals = result.groupby(["nr_secao", margin])[
            ["voters", "truth"]
        ].sum()
        assert np.allclose(marginal_totals.voters, marginal_totals.truth, atol=0.01)
    assert (result.voters - result.truth).abs().mean() < 2
    assert result.truth.between(result.voters_low, result.voters_high).mean() > 0.9


def test_voter_flow_estimates_are_within_reported_intervals(spark, filled_dir):
    flows_df = queries.infer_section_voter_flows(spark, filled_dir)
    result = to_indexed_pandas(flows_df, [*KEY, "from_choice", "to_choice"])
    assert len(result) > 0
    assert result.voters.between(result.voters_low, result.voters_high).all()
    assert (result[["voters_low", "standard_error"]] >= 0).all(axis=None)
    assert result.margin_error.max() < 0.01


def test_unconverged_flows_report_marginal_total_error(spark, sample_dir):
    tables = read_tables(spark, sample_dir, "ballot_rows", "polling_sections")
    assert (
        flows.estimate_voter_flows(*tables, max_scalings=1)
        .selectExpr("max(margin_error)")
        .first()[0]
        > 1
    )
