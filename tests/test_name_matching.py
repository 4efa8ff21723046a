"""Tests for fuzzy name matching against a brute-force comparison with every eligible candidate."""

from collections import Counter, defaultdict

from tallyframe.audits.queries import match_names_to_register
from tests.support.builders import read_parquet_rows
from tests.support.checks import collect_sorted_tuples
from tests.support.plain_files import parse_int
from tests.support.plain_text import edit_distance, normalize_name


def test_unregistered_names_match_nearest_candidate_by_edit_distance(spark, data_dir):
    register = defaultdict(dict)
    for row in read_parquet_rows(data_dir, "candidates"):
        register[row["cd_cargo_pergunta"], row["sg_uf"]][row["candidate_id"]] = row[
            "ballot_name"
        ]
    name_counts = Counter(
        (parse_int(row["cd_cargo_pergunta"]), row["sg_uf"], row["nm_votavel"])
        for row in read_parquet_rows(data_dir, "ballot_rows")
        if row["ds_tipo_votavel"] == "Nominal"
    )

    expected = []
    for (office, state, name), row_count in name_counts.items():
        candidates = register[office, state] | register[office, None]
        if None in (office, state, name) or name in candidates.values():
            continue
        scored_matches = [
            (edit_distance(normalize_name(name), normalize_name(ballot_name)), key)
            for key, ballot_name in candidates.items()
        ]
        distance, candidate_id = min(
            (match for match in scored_matches if match[0] <= 2), default=(None, None)
        )
        expected.append((office, state, name, row_count, candidate_id, distance))

    assert collect_sorted_tuples(match_names_to_register(spark, data_dir)) == sorted(
        expected, key=repr
    )
