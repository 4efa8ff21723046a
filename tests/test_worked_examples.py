"""Test reports against each other and against hand-computed results for tiny synthetic elections."""

from functools import partial

import pytest

from tallyframe.catalog import QUERIES
from tests.support.builders import at, ballot, make_message, section, write_data_dir
from tests.support.checks import collect_sorted_tuples

EARLIER = "26/10/2025 18:00:00"
LATER = "26/10/2025 19:00:00"


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query, **tables: QUERIES[query](
        spark, write_data_dir(tmp_path, **tables)
    )


def test_abstention_counts_each_section_once_using_max_counters(result_of):
    counters = [
        (1, 1, 100, 10),
        (1, 1, 100, 20),
        (1, 1, 90, 20),
        (2, 1, 300, 60),
        (2, 1, 300, -5),
    ]
    counters += [(1, 2, 100, 40), (2, 2, 300, 90), (3, 2, 100, 20)]
    rows = [
        ballot(nr_secao=s, nr_turno=n, qt_aptos=e, qt_abstencoes=a)
        for s, n, e, a in counters
    ]
    result_df = result_of("abstention_swing", ballot_rows=[*rows, ballot(sg_uf="BB")])
    assert collect_sorted_tuples(result_df) == [
        ("AA", 400, 500, 80, 150, 20.0, 30.0, 10.0)
    ]


def test_seats_are_allocated_by_largest_quotient(result_of):
    # Quotients: party 1 has 90, 45, 30; party 2 has 60, 30; party 3 has 30.
    votes = [(1, 101, 20), (1, 102, 50), (2, 201, 30), (2, 202, 30), (3, 301, 30)]
    make_deputy_ballot = partial(ballot, cd_cargo_pergunta=6)
    rows = [
        make_deputy_ballot(nr_partido=party, nr_votavel=n, qt_votos=count)
        for party, n, count in votes
    ]
    rows.append({**rows[0], "ds_tipo_votavel": "Legenda", "nr_votavel": "1"})
    units = [dict(sg_uf="AA", federal_seats=5, state_seats=9)]
    result_df = result_of(
        "allocate_deputy_seats", ballot_rows=rows, federal_units=units
    )
    assert collect_sorted_tuples(result_df.drop("sg_uf", "cd_cargo_pergunta")) == [
        (1, "1", 90, "102"),
        (2, "2", 60, "201"),
        (3, "1", 90, "101"),
        (4, "1", 90, None),
        (5, "2", 60, "202"),
    ]


def test_race_is_called_once_margin_exceeds_remaining_voters(result_of):
    # After two sections the margin only equals the 100 remaining voters. The retransmission is ignored.
    transmissions = [
        (1, [("11", 70), ("22", 10)]),
        (2, [("11", 40), ("95", 50)]),
        (1, [("11", 99)]),
    ]
    transmissions.append((3, [("22", 30)]))
    feed = [
        make_message(n, *transmission, received_at=at(minutes=n))
        for n, transmission in enumerate(transmissions)
    ]
    sections = [section(1), section(2), section(3), section(4, sg_uf="BB")]
    call_times_df = result_of(
        "runoff_call_times", bulletin_feed=feed, polling_sections=sections
    )
    assert collect_sorted_tuples(call_times_df) == [
        ("AA", at(minutes=3), "11", 70, 0),
        ("ALL", None, None, None, None),
        ("BB", None, None, None, None),
    ]


def test_swing_decomposes_into_preference_and_turnout_effects(result_of):
    # Section 1 goes from 80% to 90% and from half of the votes to a quarter; section 2 stays at 40%.
    bulletins = {
        (1, 1): (80, 20),
        (2, 1): (40, 60),
        (1, 2): (90, 10),
        (2, 2): (120, 180),
    }
    rows = [
        ballot(
            nr_secao=section_no,
            nr_turno=round_no,
            nr_votavel=candidate_no,
            qt_votos=votes,
        )
        for (section_no, round_no), counts in bulletins.items()
        for candidate_no, votes in zip((11, 22), counts)
    ]
    [(_, *effects)] = collect_sorted_tuples(
        result_of("swing_decomposition", ballot_rows=rows)
    )
    assert effects == pytest.approx([2, 52.5 - 60, 0.375 * 10, 0.25 * (40 - 85)])


def test_retransmissions_report_changed_dropped_and_added_lines(result_of):
    lines = [
        (EARLIER, 11, 10),
        (EARLIER, 22, 5),
        (EARLIER, 33, 2),
        ("26/10/2025 18:30:00", 22, 9),
    ]
    lines += [(LATER, 11, 12), (LATER, 22, 5), (LATER, 44, 1), ("soon", 22, 8)]
    rows = [
        ballot(dt_bu_recebido=received_at, nr_votavel=n, qt_votos=votes)
        for received_at, n, votes in lines
    ]
    changes_df = result_of("resent_bulletin_changes", ballot_rows=rows)
    assert collect_sorted_tuples(
        changes_df.select("nr_votavel", "first_votes", "last_votes", "difference")
    ) == [
        ("11", 10, 12, 2),
        ("33", 2, None, -2),
        ("44", None, 1, 1),
    ]


def test_latest_transmission_without_presidential_rows_retracts_earlier_rows(result_of):
    rows = [
        ballot(nr_secao=s, nr_turno=n, dt_bu_recebido=EARLIER)
        for s in (1, 2)
        for n in (1, 2)
    ]
    rows.append(
        ballot(nr_secao=2, nr_turno=2, cd_cargo_pergunta=3, dt_bu_recebido=LATER)
    )
    certified_df = result_of("certified_scorecard", ballot_rows=rows)
    assert collect_sorted_tuples(certified_df.select("votes_1t", "votes_2t")) == [
        (20, 10)
    ]
    flows_df = result_of("infer_section_voter_flows", ballot_rows=rows)
    assert collect_sorted_tuples(flows_df.select("nr_secao").distinct()) == [("1",)]


def test_recount_overturns_race_and_excludes_void_votes_from_ranking(result_of):
    rows = [ballot(nr_votavel=11, qt_votos=10), ballot(nr_votavel=22, qt_votos=8)]
    rows.append(ballot(nr_votavel=" 96", ds_tipo_votavel="Nulo", qt_votos=50))
    key_fields = dict(
        sg_uf="AA", nr_zona="1", nr_secao="1", nr_turno=1, cd_cargo_pergunta=1
    )
    recounts = [
        dict(
            key_fields,
            correction_id=v,
            issued_at=at(),
            change_kind="set",
            nr_votavel=n,
            qt_votos=v,
        )
        for n, v in [("22", 13), (" 96", 60)]
    ]
    impact_df = result_of(
        "recount_impact_on_races", ballot_rows=rows, ballot_corrections=recounts
    )
    assert collect_sorted_tuples(impact_df) == [(1, "ALL", 1, "11", "22", 2, 3, True)]


def test_pre_recount_margins_match_race_outcomes(spark, data_dir):
    impact_df = QUERIES["recount_impact_on_races"](spark, data_dir)
    outcomes_df = QUERIES["race_outcomes"](spark, data_dir)
    race_keys = impact_df.columns[:3]
    assert collect_sorted_tuples(
        impact_df.select(*race_keys, "leader_before", "margin_before")
    ) == collect_sorted_tuples(
        outcomes_df.selectExpr(*race_keys, "leader", "leader_votes - runner_up_votes")
    )
