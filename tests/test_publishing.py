"""Test the jobs that turn landing archives into published tables, using synthetic files on disk."""

import io
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from tallyframe.plans.landing import extract_archives
from tallyframe.sinks.files import AtomicFileWriter
from tallyframe.sinks.parquet import write_table
from tallyframe.sources.archives import Landing
from tallyframe.sources.tables import read_table
from tests.support.builders import (
    ballot,
    make_input_df,
    write_files,
    build_zip_bytes,
    build_zip_with_bad_checksum,
)
from tests.support.checks import snapshot_files, collect_sorted_tuples

SPEC_NAMES = {"facts": "presidential_facts", "scorecard": "runoff_scorecard"}


def build_two_round_ballots(votes, **overrides):
    return [ballot(nr_turno=n, qt_votos=votes * n, **overrides) for n in (1, 2)]


def read_file_contents(directory):
    return {name: content for name, (_, content) in snapshot_files(directory).items()}


@pytest.fixture
def published(tmp_path):
    return str(tmp_path / "published")


def test_extraction_deduplicates_members_and_reports_corrupt_archives(
    spark, tmp_path, caplog
):
    archives = {
        "in/a.zip": build_zip_bytes(
            ("x.csv", b"old"), ("sub/y.tsv", b"\xff\r\n"), ("note.txt", b"")
        ),
        "in/b.zip": build_zip_bytes(
            ("x.csv", b"first"), ("x.csv", b"last"), ("../out.csv", b"")
        ),
        "in/c.zip": build_zip_with_bad_checksum(
            ("x.csv", b"damaged"), ("z.csv", b"damaged")
        ),
    }
    landing = Landing.from_folder(
        spark, write_files(tmp_path / "store", archives), "in"
    )
    for _ in range(2):
        result = extract_archives(landing, f"{tmp_path}/target/raw/", [".csv", ".tsv"])
        written = read_file_contents(tmp_path / "target/raw")
        assert written == {"x.csv": b"last", "sub/y.tsv": b"\xff\r\n"}
        assert {entry.name for entry in (tmp_path / "target").iterdir()} == {
            "raw",
            "raw.history",
        }
    assert collect_sorted_tuples(result.files.drop("sha256")) == [
        ("sub/y.tsv", "in/a.zip", 3),
        ("x.csv", "in/b.zip", 4),
    ]
    assert collect_sorted_tuples(result.damaged.select("object_key")) == [("in/c.zip",)]
    assert "in/c.zip" in caplog.text


def test_extraction_recovers_from_task_failures_during_copy(
    spark, tmp_path, monkeypatch
):
    original_stage = AtomicFileWriter.stage
    original_place = AtomicFileWriter.place
    marker_dir = write_files(tmp_path / "deaths", {})

    def flaky_stage(writer, source):
        if TaskContext.get().attemptNumber() > 0:
            return original_stage(writer, source)
        Path(marker_dir, "staging").touch()
        chunks = [source.read(2)]
        return original_stage(writer, SimpleNamespace(read=lambda size: chunks.pop()))

    def flaky_place(writer, staged_file, name):
        result = original_place(writer, staged_file, name)
        if TaskContext.get().attemptNumber() == 0:
            Path(marker_dir, "placing").touch()
            raise ConnectionError("made-up outage")
        return result

    monkeypatch.setattr(AtomicFileWriter, "stage", flaky_stage)
    monkeypatch.setattr(AtomicFileWriter, "place", flaky_place)
    files = {f"{n}.csv": b"whole %d" % n for n in range(20)}
    archives = {
        f"landing/{name}.zip": build_zip_bytes((name, data))
        for name, data in files.items()
    }
    landing = Landing.from_folder(spark, write_files(tmp_path / "store", archives))
    assert extract_archives(landing, str(tmp_path / "raw")).files.count() == len(files)
    assert read_file_contents(tmp_path / "raw") == files
    assert set(snapshot_files(marker_dir)) == {"staging", "placing"}


def build_landing(spark, **archives):
    rows = [
        dict(object_key=f"landing/{name}.zip", content=data)
        for name, data in archives.items()
    ]
    return Landing.from_table(make_input_df(spark, "landing_objects", rows))


def test_unusual_member_names_are_reported_as_written_or_conflicting(spark, tmp_path):
    names = ["./a.csv", "a.csv/b.csv", "sub//c.csv", "x" * 300 + ".csv", "theirs/d.csv"]
    raw_dir = write_files(tmp_path / "raw", {"theirs": b"keep me"})
    result = extract_archives(
        build_landing(spark, a=build_zip_bytes(*((n, b"1") for n in names))), raw_dir
    )
    written = {
        name for (name,) in collect_sorted_tuples(result.files.select("file_name"))
    }
    assert written == set(snapshot_files(raw_dir)) - {"theirs"} > {"a.csv", "sub/c.csv"}
    assert collect_sorted_tuples(result.clashing.select("member_name")) == [
        (names[1],),
        (names[4],),
    ]
