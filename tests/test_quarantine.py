"""Test row quarantine output using deliberately corrupted synthetic rows."""

from tallyframe.audits.rows import ACCEPTED, QUARANTINE, quarantine_rows
from tallyframe.schema import NUMERIC_COLUMNS
from tallyframe.sinks.parquet import open_table
from tests.support.builders import ballot, make_input_df
from tests.support.checks import assert_same_rows


def test_casts_accepted_rows_and_quarantines_rejected_rows_unchanged(spark, tmp_path):
    valid_row = ballot(nr_turno=" 02", qt_votos="+7")
    rejected_by_verdict = {
        "missing_key": ballot(nr_zona="", nr_turno="3"),
        "bad_round": ballot(nr_turno="2º", cd_cargo_pergunta=None),
        "bad_office": ballot(cd_cargo_pergunta=None, qt_votos=" -1"),
        "bad_counter": ballot(qt_abstencoes="12,0"),
    }
    ballots_df = make_input_df(
        spark, "ballot_rows", [valid_row, valid_row, *rejected_by_verdict.values()]
    )

    summary_df = quarantine_rows(ballots_df, str(tmp_path))

    typed_row = valid_row | {name: int(valid_row[name]) for name in NUMERIC_COLUMNS}
    assert_same_rows(open_table(spark, tmp_path / ACCEPTED), [typed_row, typed_row])
    expected_quarantined = [
        dict(row, verdict=verdict) for verdict, row in rejected_by_verdict.items()
    ]
    assert_same_rows(open_table(spark, tmp_path / QUARANTINE), expected_quarantined)
    assert sum(row.row_count for row in summary_df.collect()) == 6
