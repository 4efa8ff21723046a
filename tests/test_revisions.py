"""Test stored tables against repeated, batched and interrupted corrections and file loads."""

import random

import pytest

from tallyframe.plans.revisions import CorrectedVotesTable, DeliveredFactsTable
from tallyframe.sources.tables import read_table
from tallyframe.specifications import build_specification_sql
from tests.support.builders import (
    at,
    ballot,
    build_csv_bytes,
    make_input_df,
    read_parquet_rows,
    write_uncommitted_output,
)
from tests.support.checks import assert_matches_sql, collect_sorted_tuples


def test_merge_is_independent_of_correction_order_and_batching(
    spark, messy_dir, tmp_path
):
    corrections = read_parquet_rows(messy_dir, "ballot_corrections")
    random.Random(3).shuffle(corrections)
    for batch in (corrections[:70], corrections[70:], corrections[:100]):
        votes_table = CorrectedVotesTable(spark, str(tmp_path))
        votes_table.create(read_table(spark, messy_dir, "ballot_rows"))
        votes_table.merge(make_input_df(spark, "ballot_corrections", batch))
    assert_matches_sql(
        votes_table.read(), build_specification_sql("corrected_votes"), messy_dir
    )


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, messy_dir, tmp_path
):
    votes_table = CorrectedVotesTable(spark, str(tmp_path))
    votes_table.create(read_table(spark, messy_dir, "ballot_rows"))
    write_uncommitted_output(spark.range(3), f"{tmp_path}/version-00000001")
    assert collect_sorted_tuples(votes_table.read().select("origin").distinct()) == [
        ("kept",)
    ]
    votes_table.merge(read_table(spark, messy_dir, "ballot_corrections"))
    assert_matches_sql(
        votes_table.read(), build_specification_sql("corrected_votes"), messy_dir
    )


@pytest.fixture
def stored_facts(spark, tmp_path):
    rows = [
        ballot(nr_secao=1),
        ballot(nr_secao=1, nm_votavel="BIA"),
        ballot(nr_secao=2),
    ]
    facts_table = DeliveredFactsTable(spark, str(tmp_path))
    facts_table.create(make_input_df(spark, "ballot_rows", rows))
    return facts_table


def build_raw_files(spark, *files):
    """Build a raw_files DataFrame from (name, day, rows) tuples."""
    rows = [
        dict(
            file_name=name, modified_at=at(days=day), content=build_csv_bytes(file_rows)
        )
        for name, day, file_rows in files
    ]
    return make_input_df(spark, "raw_files", rows)


def collect_bulletins(facts_table):
    return collect_sorted_tuples(
        facts_table.bulletins().select("nr_secao", "file_name", "row_count", "votes")
    )


def test_latest_file_replaces_entire_bulletin_idempotently(spark, stored_facts):
    files_df = build_raw_files(
        spark,
        (
            "old.csv",
            1,
            [ballot(nr_secao=1, qt_votos=1), ballot(nr_secao=3, qt_votos=3)],
        ),
        ("new.csv", 2, [ballot(nr_secao=1, qt_votos=7)]),
    )
    for _ in range(2):
        stored_facts.load(files_df)
        assert collect_bulletins(stored_facts) == [
            ("1", "new.csv", 1, 7),
            ("2", None, 1, 10),
            ("3", "old.csv", 1, 3),
        ]


def test_late_arriving_file_does_not_overwrite_newer_data(spark, stored_facts):
    stored_facts.load(
        build_raw_files(spark, ("new.csv", 2, [ballot(nr_secao=1, qt_votos=7)]))
    )
    older_rows = [ballot(nr_secao=section_no, qt_votos=3) for section_no in (1, 2)]
    stored_facts.load(build_raw_files(spark, ("old.csv", 1, older_rows)))
    assert collect_bulletins(stored_facts) == [
        ("1", "new.csv", 1, 7),
        ("2", "old.csv", 1, 3),
    ]


def test_interrupted_load_preserves_existing_bulletins(spark, stored_facts, tmp_path):
    write_uncommitted_output(
        stored_facts.read().limit(1), f"{tmp_path}/version-00000001"
    )
    assert collect_bulletins(stored_facts) == [("1", None, 2, 20), ("2", None, 1, 10)]
