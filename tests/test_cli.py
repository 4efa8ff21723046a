"""CLI tests using a synthetic object store with one valid archive and one truncated archive."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from tallyframe.catalog import QUERIES
from tallyframe.cli import main
from tests.support.builders import (
    make_arrow_table,
    ballot,
    build_csv_bytes,
    make_message,
    write_files,
    build_zip_bytes,
)

SCORECARD_ROW = "|AA|ANA|10|30|100.00|100.00|0.00|20|"


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that checks the exit status and returns the output without spaces."""

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).replace(" ", "")

    return run_command


@pytest.fixture
def store(tmp_path):
    archive = build_zip_bytes(
        ("a.csv", build_csv_bytes([ballot(), ballot(nr_turno=2, qt_votos=30)]))
    )
    return write_files(
        tmp_path / "store", {"landing/a.zip": archive, "landing/b.zip": b"PK"}
    )


def test_pipeline_commands_run_end_to_end(run, store, tmp_path):
    raw_dir, published_dir, export_path = (
        tmp_path / name for name in ("raw", "published", "export")
    )
    assert "2objects" in run("list", store)
    assert SCORECARD_ROW in run("dry-run", store)
    assert "1damagedarchives" in run("expand", store, raw_dir)
    assert SCORECARD_ROW in run("publish", raw_dir, published_dir)
    assert "|facts|14|2|1|" in run(
        "show", published_dir, "--tables", "facts", "--rows", 1
    )
    assert "Dif.%VotosUF" in run("export", published_dir, export_path)
    assert "alreadyexists" in run("export", published_dir, export_path, status=1)
    assert SCORECARD_ROW in run("explore", raw_dir, tmp_path / "explored")


def test_scheduled_run_supports_bigint_vote_type(spark, run, store, tmp_path):
    published_dir = tmp_path / "published"
    assert SCORECARD_ROW in run(
        "run", store, tmp_path / "raw", published_dir, "--vote-type", "bigint"
    )
    assert ("votes_diff", "bigint") in spark.read.parquet(
        f"{published_dir}/scorecard"
    ).dtypes


def test_show_reports_error_for_missing_table(run, tmp_path):
    assert "nocompletetable" in run("show", tmp_path, status=1)


def test_lists_queries_and_writes_query_results(spark, run, messy_dir, tmp_path):
    assert len(run("queries").splitlines()) == len(QUERIES)
    run("query", "tally_round2", messy_dir, "--target", tmp_path / "tally", "--rows", 1)
    assert spark.read.parquet(str(tmp_path / "tally")).count() > 1


def test_stream_resumes_from_checkpoint(run, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {})
    for n in (1, 2):
        pq.write_table(
            make_arrow_table("bulletin_feed", [make_message(n, n, [("11", 5)])]),
            f"{input_dir}/{n}",
        )
        assert f"|AA|2|11|{5 * n}|{n}|" in run(
            "stream", "live-tally", input_dir, tmp_path / "job"
        )
    assert "--sections" in run(
        "stream", "reporting-progress", input_dir, tmp_path / "p", status=1
    )


def test_stream_reads_archives_directly_from_landing_dir(run, store, tmp_path):
    output = run("stream", "archive-ingest", f"{store}/landing", tmp_path / "job")
    assert "|a.csv|landing/a.zip|2|40|" in output


def test_stream_handles_hidden_and_empty_archives(run, store, tmp_path, caplog):
    def build_archive(name, votes):
        return build_zip_bytes((name, build_csv_bytes([ballot(qt_votos=votes)])))

    command = (
        "stream",
        "archive-ingest",
        f"{store}/landing",
        tmp_path / "job",
        "--batch-files",
        3,
    )
    write_files(
        store, {"landing/_c.zip": build_archive("c.csv", 3), "landing/d.zip": b""}
    )
    assert "|c.csv|landing/_c.zip|1|3|" in run(*command)
    assert "landing/d.zip" in caplog.text
    write_files(store, {"landing/d.zip": build_archive("d.csv", 4)})
    output = run(*command)
    assert (
        "|d.csv|landing/d.zip|1|4|" in output and "|c.csv|landing/_c.zip|1|3|" in output
    )


def test_running_stream_ingests_new_archives(run, tmp_path, monkeypatch):
    input_dir = write_files(tmp_path / "landing", {})
    job_dir = tmp_path / "job"

    def write_archive_then_stop(query):
        write_files(
            input_dir,
            {"a.zip": build_zip_bytes(("a.csv", build_csv_bytes([ballot()])))},
        )
        while query.isActive and not any(job_dir.glob("facts/*/_SUCCESS")):
            time.sleep(0.1)
        query.stop()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", write_archive_then_stop)
    output = run("stream", "archive-ingest", input_dir, job_dir, "--every", "1 second")
    assert "|a.csv|landing/a.zip|1|10|" in output


def test_audit_includes_hidden_and_empty_files(run, tmp_path):
    output = run(
        "audit",
        write_files(tmp_path, {"_b.csv": b"X", ".c.csv": b"Y", "empty.csv": b""}),
    )
    assert (
        "|_b.csv|1|" in output and "|.c.csv|1|" in output and "|empty.csv|0|" in output
    )


def test_loads_are_appended_and_compacted(run, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"a.csv": build_csv_bytes([ballot()])})
    for _ in range(2):
        run("append", raw_dir, tmp_path / "facts")
    assert "|1|AA|2|20|1|" in run("compact", tmp_path / "facts")


def test_raw_dir_can_be_audited_loaded_and_queried(run, tmp_path):
    valid_csv = build_csv_bytes([ballot(nr_turno=2)])
    raw_dir = write_files(
        tmp_path / "raw",
        {"a.csv": valid_csv, "b (1).csv": valid_csv, "c.csv": b"X\n1;2"},
    )
    header_mismatches, ragged_lines, duplicate_files = (
        run("audit", raw_dir).strip().split("\n\n")
    )
    assert "|c.csv|1|" in header_mismatches and "a.csv" not in header_mismatches
    assert "|c.csv|2|2|1|1;2|" in ragged_lines
    assert "|b(1).csv|" in duplicate_files
    run("load", raw_dir, tmp_path / "data")
    assert "|AA|ANA|20|" in run("query", "tally_round2", tmp_path / "data")
