"""Tests for deduplicating bulletins to their latest transmission with bounded partition sizes."""

import re

import pytest

from tallyframe.operators import skew
from tallyframe.operators.sendings import deduplicate_bulletins
from tests.support.builders import ballot, make_input_df
from tests.support.checks import (
    assert_same_rows,
    get_physical_plan,
    count_shuffled_rows,
    get_expected_rows,
)

LATER_TIMESTAMP = "05/10/2025 19:00:00"
EDGE_CASE_ROWS = [
    ballot(qt_votos=99),
    ballot(nr_votavel=22),
    ballot(nr_votavel=33, dt_bu_recebido=None),
    ballot(dt_bu_recebido=LATER_TIMESTAMP, qt_votos=3),
    ballot(dt_bu_recebido=LATER_TIMESTAMP, nr_turno="01", qt_votos=" 4"),
    ballot(nr_secao=2, dt_bu_recebido=None),
    ballot(nr_secao=2, dt_bu_recebido="31/02/2025 18:00:00", qt_votos=12),
    ballot(nr_secao=3),
    ballot(nr_secao=3, dt_bu_recebido=LATER_TIMESTAMP, qt_votos=-1),
    ballot(nr_secao=3, dt_bu_recebido=LATER_TIMESTAMP, nr_votavel=None),
    ballot(nr_secao=4),
    ballot(nr_secao=4, dt_bu_recebido=LATER_TIMESTAMP, cd_cargo_pergunta=3),
    ballot(sg_uf=None),
    ballot(sg_uf=""),
]


@pytest.mark.parametrize("lines, tasks", [(400, 80), (800, 160)])
def test_partition_count_scales_with_input_before_aggregation(
    spark, monkeypatch, lines, tasks
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    ballots_df = make_input_df(
        spark, "ballot_rows", [ballot(nr_secao=n) for n in range(lines)]
    )
    plan = get_physical_plan(deduplicate_bulletins(ballots_df))
    tasks = max(tasks, spark.sparkContext.defaultParallelism)
    assert re.findall(r"hashpartitioning\(.*nr_turno#\d+, (\d+)\)", plan) == [
        str(tasks)
    ]
    assert plan.rindex(") Exchange") < plan.index(") HashAggregate")


def test_skewed_bulletin_is_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    rows = [ballot(qt_votos=n) for n in range(2000)] + [ballot(nr_secao=2)] * 2
    latest_df = deduplicate_bulletins(
        make_input_df(spark, "ballot_rows", rows).coalesce(2)
    )
    assert count_shuffled_rows(latest_df) < 10
    assert sorted(row.qt_votos for row in latest_df.collect()) == [10, 1999]


@pytest.mark.parametrize(
    "rows, task_rows, broadcast_bytes",
    [
        ([], skew.ROWS_PER_TASK, skew.BROADCAST_BYTES),
        (EDGE_CASE_ROWS * 2, skew.ROWS_PER_TASK, skew.BROADCAST_BYTES),
        (EDGE_CASE_ROWS * 2, 5, 0),
    ],
    ids=["empty", "odd", "odd, crowded and joined by shuffle"],
)
def test_deduplication_matches_reference_on_edge_cases(
    spark, monkeypatch, empty_dir, rows, task_rows, broadcast_bytes
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", task_rows)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    expected = get_expected_rows("latest_bulletin_facts", empty_dir, ballot_rows=rows)
    assert_same_rows(
        deduplicate_bulletins(make_input_df(spark, "ballot_rows", rows)), expected
    )
