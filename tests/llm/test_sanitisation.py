"""Tests for PII detection and sanitisation. All names, addresses and numbers are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from math import log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import queries
from tallyframe.llm.identifiers import IDENTIFIER_KINDS, find_mentions
from tallyframe.llm.key_filter import BloomFilter, apply_bloom_filter
from tallyframe.llm.sanitisation import find_revealing_terms, sanitise
from tallyframe.llm.words import hash_words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    load_sample_rows,
)


def passes_luhn(digits):
    doubled = (
        int(d) * (1 + position % 2) for position, d in enumerate(reversed(digits))
    )
    return sum(int(d) for value in doubled for d in str(value)) % 10 == 0


def reference_pii_mentions(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda v, d: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v, d: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v, d: 12 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


FRAGMENTS = [
    *"a_@.-+ (0",
    "255.",
    "256.",
    "00001",
    "4111 1111",
    "+1 555",
    "x@y.z",
    "1.2.3.4",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=16).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_mentions(text.encode()) == reference_pii_mentions(text)


def test_find_mentions_runs_in_linear_time_on_long_input():
    assert find_mentions(b"a" * 10**6 + b" @ " + b"1" * 10**6 + b".1.1.1") == []


def test_personal_data_reports_all_identifiers_with_code_point_offsets(
    spark, sample_dir
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in load_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = sorted(reference_pii_mentions(text), key=lambda span: span[0])
        expected = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        row = rows_by_id.pop(doc_id)
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("term")
        ] == expected
        assert reference_pii_mentions(row.sanitised_text) == []
    assert not rows_by_id


def test_revealing_terms_are_generalised_or_removed_in_all_documents(spark):
    texts = [
        f"{generate_text(n, 9)} write to Marwick, Quoxley at mq@example.org"
        for n in range(20)
    ]
    texts += [f"{generate_text(n, 9)} write to the market" for n in range(20, 400)]
    texts += [
        f"{generate_text(n, 3)} Faraway {generate_text(-n, 25)} +1 555 010 0199"
        for n in range(400, 410)
    ]
    texts += ["Copyton lives at 192.0.2.7"] * 30 + [
        "É: “MARWICK” met Quoxley at the market"
    ]
    docs_df = documents(spark, texts)
    terms_df = find_revealing_terms(docs_df)
    self_information = log(len(texts) / 20)
    disclosure = pytest.approx((self_information + log(20 / 21)) / self_information)
    assert sorted(
        (row.generalisable, row.disclosure) for row in terms_df.collect()
    ) == [
        (False, disclosure),
        (False, pytest.approx(1)),
        (True, disclosure),
    ]
    rows = sanitise(docs_df, terms_df).orderBy("doc_id").collect()
    assert rows[0].text == f"{generate_text(0, 9)} write to Ma*, [REMOVED] at [EMAIL]"
    assert [row.text for row in rows[20:400]] == texts[20:400]
    assert (
        rows[400].text
        == f"{generate_text(400, 3)} [REMOVED] {generate_text(-400, 25)} [PHONE]"
    )
    assert rows[-2].text == "Copyton lives at [IP]"
    assert rows[-1].text == "É: “MA*” met [REMOVED] at the market"
    assert [tuple(span) for span in rows[-1].spans] == [
        ("term", 4, 11),
        ("term", 17, 24),
    ]


@pytest.mark.parametrize("max_disclosure", [0.95, 0.6])
def test_term_entity_cooccurrence_is_counted_at_document_level(spark, max_disclosure):
    # Synthetic messages. In two out of three, the surname is far from the sender's address.
    texts = [
        f"surname{round(n**0.5)} {generate_text(n, 300 if n % 3 else 2)} p{round(n**0.5)}@example.org"
        for n in range(150)
    ]
    texts += [f"{generate_text(-n, 40)} surname{n % 40}" for n in range(1, 48)] + texts[
        20:24
    ]
    texts += [
        f"twins {generate_text(n, 50)} a@example.org b@example.org"
        for n in range(200, 203)
    ]
    entity_index = defaultdict(set)
    term_index = defaultdict(set)
    for n, text in enumerate(texts):
        for word in text.encode().split():
            (entity_index if b"@" in word else term_index)[word].add(n)
    expected = {}
    for term, term_docs in zip(
        hash_words(list(term_index)).tolist(), term_index.values()
    ):
        for entity_docs in entity_index.values():
            if len({texts[n] for n in term_docs & entity_docs}) >= 3:
                disclosure = 1 + log(
                    len(term_docs & entity_docs) / len(term_docs),
                    len(texts) / len(entity_docs),
                )
                if disclosure > expected.get(term, max_disclosure):
                    expected[term] = disclosure
    terms_df = find_revealing_terms(documents(spark, texts), max_disclosure).select(
        "term", "disclosure"
    )
    assert len(expected) > 5 and dict(terms_df.collect()) == pytest.approx(expected)


def test_overlapping_identifiers_are_reported_separately_and_redacted_once(spark):
    docs_df = documents(spark, ["😀 4111111111111111@192.0.2.1 é"])
    row = sanitise(docs_df, find_revealing_terms(docs_df)).first()
    assert row.text == "😀 [EMAIL] é"
    assert [tuple(s) for s in row.spans] == [
        ("email", 2, 28),
        ("card", 2, 18),
        ("ip", 19, 28),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(5000).selectExpr("xxhash64(id)")
    bloom = BloomFilter.broadcast(keys_df).value
    assert bloom.may_hold(keys_df.toArrow().column(0).to_numpy()).all()
    assert (
        bloom.may_hold(np.random.default_rng(0).integers(-(2**63), 2**63, 9999)).mean()
        < 0.01
    )
    probe_df = spark.range(500_000).selectExpr("xxhash64(id) AS hash")
    assert 5000 <= apply_bloom_filter(probe_df, "hash", keys_df).count() < 5010


def test_sanitise_preserves_edge_case_rows(odd_docs):
    sanitised_df = sanitise(odd_docs, find_revealing_terms(odd_docs)).select(
        "doc_id", "text", "spans", "key"
    )
    assert rows_equal_unordered(
        sanitised_df.collect(),
        [(i, text, [], "mine") for i, text, _ in make_edge_case_rows()],
    )


def test_sanitise_handles_empty_input(no_docs):
    assert sanitise(no_docs, find_revealing_terms(no_docs)).collect() == []
