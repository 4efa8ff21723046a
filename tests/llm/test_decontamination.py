"""Tests for benchmark contamination detection against a brute-force sliding window search."""

import re

import pytest

from tallyframe.llm.decontamination import find_contamination
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
)

RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def positional_match_ratio(item_window, doc_window):
    width = min(4, len(item_window))
    offsets = range(len(item_window) - width + 1)
    return sum(
        item_window[i : i + width] == doc_window[i : i + width] for i in offsets
    ) / len(offsets)


def reference_contamination(doc_id, text, items, containment=1.0):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (i, split_words(t)) for i, t in items if split_words(t)
    ):
        for window in (
            item_words[i : i + 10] for i in range(max(len(item_words) - 9, 1))
        ):
            for start in range(len(words) - len(window) + 1):
                if (
                    positional_match_ratio(window, words[start : start + len(window)])
                    >= containment
                ):
                    matched_positions.update(range(start, start + len(window)))
                    item_ids.add("" if item_id is None else str(item_id))
    return (
        doc_id,
        len(words),
        sorted(matched_positions),
        sorted(item_ids),
        bool(matched_positions),
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("containment", [1.0, 0.4])
def test_matches_brute_force_search(spark, containment):
    question = generate_text("question", 25)
    stem = generate_text("stem", 12)
    items = [
        (10, question),
        (9, f"{stem} one"),
        (100, f"{stem} two"),
        (9, f"{stem} one"),
    ]
    items += [(1, "Zebra"), (2, "red, FOX!"), (3, "É a b c d e")]
    items += [(4, None), (5, "?!"), (None, "owl")]
    items += [(6, "la " * 12)]
    texts = [
        f"{generate_text(0, 30)} {question.upper().replace('É', 'é').replace('Ü', 'ü')}. {generate_text(1, 9)}",
        "_".join(question.split()[3:13]),
        " ".join(question.split()[3:12]),
        " ".join(reversed(question.split())),
        replace_random_words(question, 1, 3),
        f"{stem} three {stem} two",
        "a zebra, zebras and an owl",
        "red\nfox red",
        "é a b c d e É a b c d",
        "x É a b c d e",
        "la " * 9,
        "la " * 30,
    ]
    docs = documents(spark, texts)
    actual = find_contamination(docs, benchmark(spark, items), containment=containment)
    expected = [
        reference_contamination(*row, items, containment) for row in enumerate(texts)
    ]
    assert rows_equal_unordered(actual.select(*RESULT_COLUMNS).collect(), expected)


def test_edge_case_rows(spark, odd_docs):
    suffixes = [
        (i, " ".join(text.split()[-10:]))
        for i, (_, text, _) in enumerate(make_edge_case_rows())
        if text
    ]
    items = [suffixes[index] for index in (1, 2, 4, 6, 8)]
    actual = find_contamination(odd_docs, benchmark(spark, items))
    expected = [
        (*reference_contamination(doc_id, text, items), "mine")
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert rows_equal_unordered(
        actual.select(*RESULT_COLUMNS, "words").collect(), expected
    )


def test_empty_tables(spark, no_docs):
    assert find_contamination(no_docs, benchmark(spark, [(1, "a b")])).collect() == []
    actual = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert rows_equal_unordered(
        actual.select(*RESULT_COLUMNS).collect(), [(0, 2, [], [], False)]
    )
