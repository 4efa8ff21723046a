"""Tests for boilerplate removal based on the number of distinct sites containing each line."""

from pyspark.sql import functions as F

from tallyframe.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpus import documents, make_edge_case_rows, rows_equal_unordered


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (0, "menu\nfirst\n\nhouse style\npair", "a"),
        (1, "house style\n  menu\t\r\nmenu", "a"),
        (2, "house style\n\nhouse style", "a"),
        (3, "menu", "b"),
        (4, "pair\n\nmenu\nMenu", "c"),
        (5, "menu\npair", None),
        (5, "menu\npair", None),
        (None, "pair\nmenu", None),
    ]
    cleaned = remove_boilerplate(documents(spark, rows), min_sites=3)
    assert rows_equal_unordered(
        cleaned.select(
            "doc_id", "text", "n_lines", "n_removed", "removed_lines"
        ).collect(),
        [
            (0, "first\n\nhouse style\npair", 5, 1, [0]),
            (1, "house style", 3, 2, [1, 2]),
            (2, "house style\n\nhouse style", 3, 0, []),
            (3, "", 1, 1, [0]),
            (4, "pair\n\nMenu", 4, 1, [2]),
            (5, "pair", 2, 1, [0]),
            (5, "pair", 2, 1, [0]),
            (None, "pair", 2, 1, [1]),
        ],
    )


def test_falls_back_to_exact_counts_near_threshold(spark):
    # Line `n` appears on `n` distinct sites, and a 256-register sketch has about 6% error.
    occurrences = spark.range(1, 900).selectExpr(
        "id AS line", "explode(sequence(1, id)) AS n"
    )
    occurrences = occurrences.withColumn("site", F.xxhash64("line", "n"))
    actual = find_boilerplate_lines(occurrences, min_sites=400, sketch_bits=8).collect()
    assert sorted(row.line for row in actual) == list(range(400, 900))
    assert all(row.sites == row.line for row in actual if row.exact)
    assert any(row.sites != row.line for row in actual if not row.exact)


def test_removes_many_lines_from_one_document(spark):
    docs = documents(spark, [(0, "menu\nown\n" * 100_000, "a"), (1, "menu", "b")])
    assert (
        remove_boilerplate(docs, min_sites=2).orderBy("doc_id").first().text
        == "own\n" * 100_000
    )


def test_preserves_edge_case_rows_and_extra_columns(odd_docs):
    cleaned = remove_boilerplate(odd_docs, min_sites=2)
    rows = cleaned.select(
        "doc_id", "text", "n_removed", "key", "site", "_work"
    ).collect()
    assert rows_equal_unordered(
        rows,
        [(i, text, 0, "mine", "mine", "mine") for i, text, _ in make_edge_case_rows()],
    )


def test_empty_input(no_docs):
    assert remove_boilerplate(no_docs).collect() == []
