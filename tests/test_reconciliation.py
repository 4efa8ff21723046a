"""Test reconciliation of feed messages with bulletin rows, keeping partition sizes bounded."""

import re

import pytest

from tallyframe.audits.bulletins import find_feed_mismatches
from tallyframe.operators import skew
from tests.support.builders import ballot, make_input_df, make_message, section
from tests.support.checks import get_physical_plan, collect_sorted_tuples


@pytest.mark.parametrize("lines, entries", [(200, 3), (400, 3), (3, 400)])
def test_vote_aggregation_partition_count_scales_with_larger_input(
    spark, monkeypatch, lines, entries
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    ballot_row = ballot(
        nr_zona=1, nr_secao=1, nr_turno=2, nr_votavel=10, qt_votos=2**31 - 1
    )
    mismatches_df = find_feed_mismatches(
        make_input_df(spark, "ballot_rows", [ballot_row] * lines),
        make_input_df(
            spark, "bulletin_feed", [make_message(1, 1, [("10", 1)] * entries)]
        ),
        make_input_df(spark, "polling_sections", [section(1)]),
    )
    plan = get_physical_plan(mismatches_df)
    expected_partitions = max(
        max(lines, entries) // 10, spark.sparkContext.defaultParallelism
    )
    assert re.findall(r"hashpartitioning\(.*nr_votavel#\d+, (\d+)\)", plan) == [
        str(expected_partitions)
    ]
    assert plan.rindex(") Exchange") < plan.index(") HashAggregate")
    total_votes = lines * (2**31 - 1)
    assert collect_sorted_tuples(mismatches_df) == [
        (1, 2, "10", entries, total_votes, total_votes - entries)
    ]
