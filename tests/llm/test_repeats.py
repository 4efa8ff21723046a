"""Tests for exact substring deduplication against brute-force substring counts."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import phrases, queries
from tallyframe.llm.arrays import flatten_binary
from tallyframe.llm.repeats import remove_repeats
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    load_sample_rows,
)

RESULT_COLUMNS = (
    "doc_id",
    "n_bytes",
    "n_removed",
    "size(spans)",
    "sha2(kept_bytes, 256)",
)
PASSAGES_EXPR = "transform(shared_passages, run -> array(run.start, run.end))"


def reference_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text, *_ in rows]
    hashes_by_doc = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    hash_counts = Counter(h for hashes in hashes_by_doc for h in hashes)
    for (doc_id, *_), text, hashes in zip(rows, texts, hashes_by_doc):
        removed_mask = bytearray(len(text))
        for start in (i for i, h in enumerate(hashes) if hash_counts[h] > 1):
            removed_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask))
        yield doc_id, len(text), sum(removed_mask), num_spans, sha256(
            kept_bytes
        ).hexdigest()


def reference_shared_passages(rows, words):
    texts = [(text or "").encode() for _, text, *_ in rows]
    word_matches = [list(re.finditer(rb"\S+", text)) for text in texts]
    windows_by_doc = [
        [(a.start(), b.end()) for a, b in zip(matches, matches[words - 1 :])]
        for matches in word_matches
    ]
    doc_frequency = Counter(
        w
        for t, windows in zip(texts, windows_by_doc)
        for w in {t[a:b] for a, b in windows}
    )
    for text, windows in zip(texts, windows_by_doc):
        shared_mask = bytearray(len(text))
        for start, end in windows:
            if doc_frequency[text[start:end]] > 1:
                shared_mask[start:end] = b"\1" * (end - start)
        yield [list(run.span()) for run in re.finditer(b"\1+", shared_mask)]


def reference_dedup_with_passages(rows, length, words):
    return [
        (*row, spans)
        for row, spans in zip(
            reference_substring_dedup(rows, length),
            reference_shared_passages(rows, words),
        )
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.randoms(use_true_random=True), st.sampled_from([2, 5, 64]), st.integers(32, 90)
)
def test_sorts_substrings_lexicographically(rng, spacing, length):
    motifs = [bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 60))) for _ in range(4)]
    texts = [b"".join(rng.choices(motifs, k=12)).ljust(length, b"\0") for _ in range(5)]
    data, offsets = flatten_binary(pa.array(texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrases, "TRIGGER_SPACING", spacing)
        positions, equals_next = phrases.sort_substrings(data, offsets, length)
    actual = [data[start : start + length].tobytes() for start in positions]
    assert actual == sorted(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    assert equals_next.tolist() == [a == b for a, b in zip(actual, actual[1:])]


@pytest.mark.parametrize("length, block_bytes", [(400, 2**19), (400, 1500), (50, 700)])
def test_deduplication_matches_brute_force(spark, length, block_bytes):
    rng = random.Random(length)
    passage = generate_text("passage", 90)
    article = generate_text("article", 900)
    at_threshold, too_short = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (length, length - 1)
    )
    texts = [
        f"{generate_text(seed, 70)} {passage} {generate_text(-seed, 70)}"
        for seed in range(1, 60)
    ]
    texts += [
        article,
        replace_random_words(article, 1, 12),
        replace_random_words(article, 2, 40),
        passage * 2,
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        too_short,
        too_short,
    ]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "ab" * 3000,
        "é" * 900,
        generate_text("copy", 99),
    ]
    # Two halves that would count as a duplicate if substrings could cross document boundaries.
    full_text = "".join(rng.choices("ijklmnop", k=length + 20))
    texts += [
        generate_text("copy", 99),
        full_text,
        full_text[: length // 2],
        full_text[length // 2 :],
    ]
    actual = remove_repeats(documents(spark, texts), length, block_bytes).selectExpr(
        *RESULT_COLUMNS
    )
    assert rows_equal_unordered(
        actual.collect(), reference_substring_dedup(list(enumerate(texts)), length)
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = reference_dedup_with_passages(
        load_sample_rows(sample_dir, "documents", "doc_id", "text"), 400, 51
    )
    expected = [
        (*row, len(spans), sum(end - start for start, end in spans))
        for *row, spans in rows
    ]
    assert rows_equal_unordered(
        queries.repeated_passages(spark, sample_dir).collect(), expected
    )


def test_query_reports_shared_passages_too_short_to_remove(spark, tmp_path):
    at_threshold, too_short = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {at_threshold} two",
        f"three {at_threshold} four",
        f"five {too_short} six",
        f"seven {too_short} eight",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    actual = [
        (row.n_removed, row.n_shared_passages, row.n_shared_bytes) for row in rows
    ]
    assert actual == [(0, 1, len(at_threshold))] * 2 + [(0, 0, 0)] * 2


@pytest.mark.parametrize(
    "words, block_bytes", [(51, 2**19), (51, 1500), (51, 1), (6, 700)]
)
def test_shared_passages_match_brute_force(spark, words, block_bytes):
    passage = generate_text("passage", words)
    article = generate_text("article", 600)
    unshared = generate_text("own", 70)
    letters = " ".join(random.Random(words).choices("abcdefgh", k=words))
    texts = [
        f"{generate_text(seed, 30)}\n{passage}\t{generate_text(-seed, 30)}"
        for seed in range(1, 30)
    ]
    texts += [
        article,
        replace_random_words(article, 1, 12),
        f"{passage} {passage}",
        f"{unshared} {unshared}",
    ]
    texts += [
        letters,
        f"one {letters}",
        f"x{letters}",
        letters[2:],
        letters.replace(" ", "  "),
    ]
    texts += [f" {'é ' * words}\n"] * 2 + ["la " * 900, "la " * words, "li " * 900]
    # A word window of exactly 400 bytes has the same fingerprint as the matching 400-byte substring.
    texts += [("o " * (words - 1)).ljust(400, "p")]
    actual = remove_repeats(
        documents(spark, texts), 400, block_bytes, report_words=words
    )
    expected = reference_dedup_with_passages(list(enumerate(texts)), 400, words)
    assert rows_equal_unordered(
        actual.selectExpr(*RESULT_COLUMNS, PASSAGES_EXPR).collect(), expected
    )


def test_shared_passages_on_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = remove_repeats(odd_docs, report_words=51).selectExpr(
        *RESULT_COLUMNS, PASSAGES_EXPR
    )
    assert rows_equal_unordered(
        actual.collect(), reference_dedup_with_passages(make_edge_case_rows(), 400, 51)
    )
    assert remove_repeats(no_docs, report_words=51).collect() == []


def test_drops_partial_utf8_characters_from_text(spark):
    # Each pair of accented letters shares a UTF-8 byte, which is removed with the duplicate span.
    passage = generate_text("passage", 60)
    cleaned = remove_repeats(documents(spark, [f"aé{passage}éb", f"cũ{passage}èd"]))
    rows = cleaned.orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["ab", "cd"]
    assert rows[0].kept_bytes == b"a\xc3\xa9b"


def test_edge_case_rows(odd_docs):
    cleaned = remove_repeats(odd_docs)
    assert rows_equal_unordered(
        cleaned.selectExpr(*RESULT_COLUMNS).collect(),
        reference_substring_dedup(make_edge_case_rows(), 400),
    )
    assert rows_equal_unordered(
        cleaned.filter("doc_id = 1").select("text", "key").collect(), [(None, "mine")]
    )


def test_empty_input(no_docs):
    assert remove_repeats(no_docs).collect() == []
