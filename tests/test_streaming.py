"""Test that streaming results are independent of order, batching, restarts and mid-batch failures."""

import random
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.sinks.commits import CommitLog, KeyedTable
from tallyframe.sources.archives import Landing
from tallyframe.sources.tables import read_table, stream_table
from tallyframe.streaming.facts import ArchiveIngest, LiveScorecard
from tallyframe.streaming.monitoring import (
    ArrivalWindows,
    ReportingProgress,
    TransmissionBursts,
)
from tallyframe.streaming.replay import replay
from tallyframe.streaming.tallies import LiveTally, RoundPairs
from tests.support.builders import (
    make_arrow_table,
    at,
    ballot,
    build_csv_bytes,
    make_input_df,
    make_message,
    section,
    write_files,
    build_zip_bytes,
)
from tests.support.checks import collect_sorted_tuples

SPEC_NAMES = {
    LiveScorecard: "runoff_scorecard",
    LiveTally: "live_tally",
    RoundPairs: "round_pairs",
    ArrivalWindows: "arrival_windows",
    ReportingProgress: "reporting_progress",
    TransmissionBursts: "transmission_bursts",
}


class StreamingJobHarness:
    """Write each batch to an input directory and restart the job from its persisted state."""

    def __init__(self, spark, base_dir, job_type, *job_args):
        self.new_job = lambda: job_type(spark, str(base_dir / "job"), *job_args)
        self._table = job_type.input_table
        self._inbox = base_dir / "inbox"
        self._inbox.mkdir()

    def deliver(self, *rows):
        file_index = len(list(self._inbox.iterdir()))
        pq.write_table(
            make_arrow_table(self._table, rows), self._inbox / f"{file_index}.parquet"
        )
        job = self.new_job()
        job.catch_up(stream_table(job.spark, self._inbox, self._table))
        return job.read()

    def deliver_and_crash(self, *rows):
        """Deliver a batch and fail the job immediately after its first new commit."""
        original_commit = CommitLog.commit

        def commit_then_fail(log, batch_df, version):
            is_new = version not in log.versions()
            result = original_commit(log, batch_df, version)
            if is_new:
                raise ConnectionError("made-up outage")
            return result

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(CommitLog, "commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                self.deliver(*rows)


@pytest.fixture
def frequent_snapshots(monkeypatch):
    """Lower the KeyedTable snapshot interval so that three batches trigger a snapshot."""
    patched_init = partialmethod(KeyedTable.__init__, snapshot_every=2)
    monkeypatch.setattr(KeyedTable, "__init__", patched_init)


@pytest.mark.parametrize("job_type", [LiveTally, ReportingProgress, TransmissionBursts])
def test_late_message_does_not_scan_unrelated_history(
    spark, tmp_path, monkeypatch, job_type
):
    sections_df = make_input_df(spark, "polling_sections", map(section, range(5_000)))
    job_args = [sections_df] * (job_type is ReportingProgress)
    harness = StreamingJobHarness(spark, tmp_path, job_type, *job_args)
    harness.deliver(*(make_message(n, n, [("11", 1)]) for n in range(5_000)))

    original_read = CommitLog.read
    original_store = job_type.store
    rows_read = []

    def counting_read(log, versions):
        rows_read.append(original_read(log, versions).count())
        return original_read(log, versions)

    def counting_store(job, batch_df, batch_id):
        rows_read.append(batch_df.persist().count())
        original_store(job, batch_df, batch_id)
        batch_df.unpersist()

    monkeypatch.setattr(CommitLog, "read", counting_read)
    monkeypatch.setattr(job_type, "store", counting_store)
    harness.deliver(make_message(5_000, 7, [("22", 1)], revision=2, received_at=at()))
    assert 0 < sum(rows_read) < 1_300


def test_out_of_order_message_moves_completion_time_earlier(spark, tmp_path):
    sections_df = make_input_df(spark, "polling_sections", [section(1), section(9_000)])
    harness = StreamingJobHarness(spark, tmp_path, ReportingProgress, sections_df)
    harness.deliver(make_message(1, 1, received_at=at(minutes=5)))
    harness.deliver(make_message(2, 9_000, received_at=at(minutes=9)))
    progress_df = harness.deliver(make_message(3, 9_000, received_at=at(minutes=2)))
    assert collect_sorted_tuples(progress_df.drop("sg_uf", "nm_municipio")) == [
        (1, 2, 0, 200, None),
        (2, 2, 2, 0, at(minutes=5)),
    ]


def test_retransmission_retracts_superseded_votes(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveTally)
    first_message = make_message(1, 1, [("11", 5), ("11", 2), ("22", 1)])
    assert collect_sorted_tuples(harness.deliver(first_message)) == [
        ("AA", 2, "11", 7, 1),
        ("AA", 2, "22", 1, 1),
    ]
    assert (
        collect_sorted_tuples(
            harness.deliver(make_message(2, 1, None, revision=2), first_message)
        )
        == []
    )


def test_round_pairs_handle_out_of_order_rounds_and_retractions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, RoundPairs)
    assert harness.deliver(make_message(1, 1, [("11", 9)])).count() == 0
    first_round = make_message(
        2, 1, [("11", 4), ("33", 1)], nr_turno=1, received_at=at(days=-21)
    )
    assert collect_sorted_tuples(harness.deliver(first_round).drop("paired_at")) == [
        (1, "11", 4, 9, 5)
    ]
    assert harness.deliver(make_message(3, 1, [("22", 9)], revision=2)).count() == 0


def test_late_message_merges_two_bursts(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, TransmissionBursts)
    assert (
        harness.deliver(
            make_message(1, 1), make_message(2, 1, sent_at=at(minutes=30))
        ).count()
        == 2
    )
    merged_df = harness.deliver(
        make_message(3, 2, sent_at=at(minutes=15)), make_message(1, 1)
    )
    assert collect_sorted_tuples(merged_df) == [("AA", at(), at(minutes=30), 3, 2)]


def test_highest_archive_key_takes_precedence_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_archive_row(name, content):
        return dict(object_key=f"landing/{name}.zip", modified_at=at(), content=content)

    def build_ballot_zip(votes):
        return build_zip_bytes(("x.csv", build_csv_bytes([ballot(qt_votos=votes)])))

    harness = StreamingJobHarness(spark, tmp_path, ArchiveIngest)
    harness.deliver(
        make_archive_row("b", build_ballot_zip(2)),
        make_archive_row("z", build_ballot_zip(9)[:-5]),
    )
    harness.deliver_and_crash(make_archive_row("c", build_ballot_zip(3)))
    assert collect_sorted_tuples(harness.new_job().read()) == [
        ("x.csv", "landing/b.zip", 1, 2)
    ]
    loaded_df = harness.deliver(make_archive_row("a", build_ballot_zip(1)))
    assert collect_sorted_tuples(loaded_df) == [("x.csv", "landing/c.zip", 1, 3)]
    assert collect_sorted_tuples(harness.new_job().damaged().select("object_key")) == [
        ("landing/z.zip",)
    ]


def test_failed_folder_batch_is_retried_with_its_original_archives(
    spark, tmp_path, monkeypatch
):
    def ingest_archive(name):
        archive = build_zip_bytes((f"{name}.csv", build_csv_bytes([ballot()])))
        store_dir = write_files(tmp_path / "store", {f"landing/{name}.zip": archive})
        job.catch_up_with_folder(Landing.from_folder(spark, store_dir))

    job = ArchiveIngest(spark, str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tallyframe.streaming.facts.standing_rows", lambda *_: 1 / 0)
        ingest_archive("a")
    ingest_archive("b")
    assert collect_sorted_tuples(job.read().select("member_name", "row_count")) == [
        ("a.csv", 1),
        ("b.csv", 1),
    ]


def test_multi_file_table_is_replayed_in_place_exactly_once(spark, tmp_path):
    table_dir = tmp_path / "bulletin_feed.parquet"
    table_dir.mkdir()
    for n in range(3):
        pq.write_table(
            make_arrow_table(table_dir.stem, [make_message(n, n, [("11", 1)])]),
            table_dir / f"part-{n}",
        )
    job = LiveTally(spark, str(tmp_path / "job"))
    for _ in range(2):
        assert collect_sorted_tuples(replay(job, str(tmp_path), batches=3)) == [
            ("AA", 2, "11", 3, 3)
        ]
    assert len(list(Path(job.folder, "tally").iterdir())) == 3
    assert not Path(job.folder, "inbox").exists()


def test_job_leaves_session_config_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    StreamingJobHarness(spark, tmp_path, ArrivalWindows).deliver(make_message(1, 1))
    assert spark.conf.getAll == original_conf
