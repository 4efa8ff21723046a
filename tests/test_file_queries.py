"""Tests for raw file and archive queries against standard-library reference implementations."""

import hashlib
from collections import defaultdict

import pytest

from tallyframe.audits import queries as audits
from tallyframe.plans import queries as plans
from tallyframe.schema import BULLETIN_KEY, RAW_COLUMNS, SECTION_KEY
from tallyframe.streaming import queries as streaming
from tests.support import plain_files as plain
from tests.support.builders import read_parquet_rows
from tests.support.checks import assert_same_rows


def get_expected_loaded_members(data_dir):
    files = plain.extract_data_files(data_dir).items()
    return {
        name: (key, plain.parse(content))
        for name, (key, content) in files
        if "/" not in name
    }


def test_stream_archive_ingest(spark, data_dir):
    expected = []
    for name, (key, rows) in get_expected_loaded_members(data_dir).items():
        facts = [row for row in rows if plain.parse_int(row["cd_cargo_pergunta"]) == 1]
        votes = plain.total(plain.parse_int(row["qt_votos"]) for row in facts)
        expected += [
            dict(member_name=name, object_key=key, row_count=len(facts), votes=votes)
        ]
    members_with_facts = [member for member in expected if member["row_count"]]
    assert_same_rows(
        streaming.stream_archive_ingest(spark, data_dir), members_with_facts
    )


def test_archive_integrity_audit(spark, data_dir):
    archives = plain.read_landing_archives(data_dir)
    last_key_by_member = {
        name: key for key, members in archives.items() for name, _ in members or []
    }
    expected = []
    for key, members in archives.items():
        csv_members = [
            (name, content) for name, content in members or [] if name.endswith(".csv")
        ]
        counts = dict(
            member_count=len(members or []),
            csv_members=len(csv_members),
            csv_bytes=sum(len(content) for _, content in csv_members),
            shadowed_members=sum(
                last_key_by_member[name] != key for name, _ in csv_members
            ),
        )
        counts = dict.fromkeys(counts) if members is None else counts
        expected.append(dict(object_key=key, damaged=members is None, **counts))
    assert_same_rows(audits.archive_integrity_audit(spark, data_dir), expected)


def test_raw_header_audit(spark, data_dir):
    expected_columns = [name.upper() for name in RAW_COLUMNS]
    expected = []
    for file in read_parquet_rows(data_dir, "raw_files"):
        header_line, *data_lines = plain.split_lines(file["content"])
        header = plain.split_fields(header_line)
        column_positions = [
            expected_columns.index(name) for name in header if name in expected_columns
        ]
        expected.append(
            dict(
                file_name=file["file_name"],
                column_count=len(header),
                missing_columns=[
                    name for name in expected_columns if name not in header
                ],
                extra_columns=[name for name in header if name not in expected_columns],
                reordered=column_positions != sorted(column_positions),
                data_lines=sum(map(bool, data_lines)),
            )
        )
    assert_same_rows(audits.raw_header_audit(spark, data_dir), expected)


def test_quarantine_ragged_lines(spark, data_dir):
    def count_fields(line):
        return 1 + sum(
            unquoted_text.count(";") for unquoted_text in line.split('"')[::2]
        )

    expected = []
    for file in read_parquet_rows(data_dir, "raw_files"):
        lines = plain.split_lines(file["content"])
        expected += [
            dict(
                file_name=file["file_name"],
                line_no=line_no,
                field_count=count_fields(line),
                header_count=count_fields(lines[0]),
                line_text=line,
            )
            for line_no, line in enumerate(lines, start=1)
            if line and count_fields(line) != count_fields(lines[0])
        ]
    assert_same_rows(audits.quarantine_ragged_lines(spark, data_dir), expected)


def test_replace_redelivered_bulletins(spark, data_dir):
    def summarize_bulletins(rows, file_name):
        votes_by_bulletin = defaultdict(list)
        for row in rows:
            key = (
                *(row[name] for name in SECTION_KEY),
                plain.parse_int(row["nr_turno"]),
            )
            is_presidential = plain.parse_int(row["cd_cargo_pergunta"]) == 1
            if is_presidential and key[-1] in (1, 2) and None not in key:
                votes_by_bulletin[key].append(plain.parse_int(row["qt_votos"]))
        return {
            key: dict(
                file_name=file_name, row_count=len(counts), votes=plain.total(counts)
            )
            for key, counts in votes_by_bulletin.items()
        }

    summaries = summarize_bulletins(read_parquet_rows(data_dir, "ballot_rows"), None)
    files = read_parquet_rows(data_dir, "raw_files")
    for file in sorted(
        files, key=lambda file: (file["modified_at"], file["file_name"])
    ):
        summaries |= summarize_bulletins(
            plain.parse(file["content"]), file["file_name"]
        )
    expected = [
        dict(zip(BULLETIN_KEY, key), **summary) for key, summary in summaries.items()
    ]
    assert_same_rows(plans.replace_redelivered_bulletins(spark, data_dir), expected)
