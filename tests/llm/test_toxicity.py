"""Tests for maximal-scoring segments and for toxicity scoring on held-out documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm import queries
from tallyframe.llm.lexicon import Lexicon
from tallyframe.llm.segments import ChanceScores, maximal_segments
from tallyframe.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    load_sample_rows,
)

LABELS_SCHEMA = "doc_id BIGINT, label INT"
# Synthetic insults.
INSULT = "Grobnik, SNARFÖ grobnik"


def reference_maximal_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    before = reference_maximal_segments(scores[:start], offset)
    after = reference_maximal_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end, total), *after]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores
    )


def test_p_values_are_calibrated_across_lengths():
    rng = np.random.default_rng(0)
    lengths = np.tile([200, 2000], 1500)
    max_scores = np.array(
        [max(s for *_, s in maximal_segments(rng.normal(-2, 2, n))) for n in lengths]
    )
    null_model = ChanceScores.fit(max_scores, lengths)
    for length in (200, 2000):
        assert (
            0.03
            < (null_model.p_values(max_scores[lengths == length], length) < 0.05).mean()
            < 0.08
        )


def test_classifies_held_out_documents(spark, large_dir):
    labels = dict(load_sample_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).collect()
    label_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    y_true, y_pred = np.array(label_pairs).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.01
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 60)} {INSULT * (n % 5 == 0)} {generate_text(-n, 60)}"
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    return fit_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text('a', 9000)} {INSULT} {generate_text('b', 9000)} “{INSULT}”"
    row = score_toxicity(documents(spark, [text]), model).first()
    assert row.toxicity > 0.9
    assert [text.encode()[p.start : p.end].decode() for p in row.passages] == [
        INSULT
    ] * 2


def test_stem_generalises_to_unseen_word_forms(spark):
    def generate_insults(seed):
        return " ".join(
            f"grobnik{suffix}" for suffix in generate_text(f"endings {seed}", 3).split()
        )

    texts = [
        f"{generate_text(n, 60)} {generate_insults(n) * (n % 5 == 0)}"
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    unseen_df = documents(
        spark,
        [
            f"{generate_text('a', 60)} {generate_insults('new')}",
            f"{generate_text('b', 60)} grotto",
        ],
    )
    scored_df = score_toxicity(
        unseen_df, fit_toxicity(documents(spark, texts), labels_df)
    )
    assert dict(scored_df.selectExpr("doc_id", "toxicity > 0.3").collect()) == {
        0: True,
        1: False,
    }


def generate_ideographs(seed, count):
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5000), k=count))
    )


# Embed synthetic insults in the middle of a paragraph without spaces, or at the end of a long word.
def paragraph(n, toxic):
    return f"{generate_ideographs(n, 30 + n % 17)}{'魑魅魍魎' * toxic}{generate_ideographs(-n - 1, 30)}。"


def compound(n, toxic):
    return f"{generate_text(n, 60)} x{'ö' * 31}{'ögrobnik' if toxic else 'öblume'}"


@pytest.mark.parametrize(
    "text_of, insult", [(paragraph, "魑魅魍魎"), (compound, "grobnik")]
)
def test_detects_insult_inside_long_unsegmented_text(spark, text_of, insult):
    texts = [text_of(n, n % 5 == 0) for n in range(240)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    docs_df = documents(spark, texts)
    scored_df = score_toxicity(
        docs_df.filter("doc_id >= 200"), fit_toxicity(docs_df, labels_df)
    )
    toxic = scored_df.filter("toxicity > 0.3").collect()
    assert sorted(row.doc_id for row in toxic) == list(range(200, 240, 5))
    for row in toxic:
        assert any(
            insult in row.text.encode()[p.start : p.end].decode() for p in row.passages
        )


def test_cjk_punctuation_is_a_word_boundary(spark, model):
    text = f"{generate_text('a', 60)}，grobnik、snarfö。{generate_text('b', 60)}"
    row = score_toxicity(documents(spark, [text]), model).first()
    assert [text.encode()[p.start : p.end].decode() for p in row.passages] == [
        "grobnik、snarfö"
    ]


def test_learns_all_significant_words_and_warns_when_truncated(spark):
    # Synthetic insults with more than 50,000 distinct prefixes.
    insults = [f"{n:04}{'grobnik' * 4}" for n in range(2000)]
    benign_text = " ".join(f"{n:04}blume" for n in range(2000))
    docs_df = documents(
        spark,
        [f"{benign_text if n % 5 else ' '.join(insults)} x{n}" for n in range(60)],
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(60)], LABELS_SCHEMA
    )
    learned_tokens = fit_toxicity(docs_df, labels_df).lexicon.tokens
    assert (
        len(learned_tokens) == len(insults)
        and b"".join(learned_tokens).decode().split() == insults
    )
    with pytest.warns(RuntimeWarning, match="keeps 100 of"):
        assert (
            0
            < len(fit_toxicity(docs_df, labels_df, max_tokens=100).lexicon.tokens)
            <= 100
        )


def test_lexicon_keeps_stem_only_when_multiple_forms_are_discriminative():
    counts = {
        **{b"gr": (900, 118), b"grob": (0, 18), b"groba ": (0, 9), b"grobo ": (0, 9)},
        **{b"mild": (9000, 2000), b"snar": (0, 9), b"snarf": (0, 9), b"snarf ": (0, 9)},
    }
    tokens = np.array(list(counts))
    totals = np.array([90_000, 10_000])
    lexicon = Lexicon.of(
        tokens, np.array(list(counts.values())), totals, prior=1, price=10
    )
    assert lexicon.tokens.tolist() == [b"grob", b"snarf "]
    assert np.sign(lexicon.log_odds).tolist() == [1, 1, -1]


def test_edge_case_rows_are_not_toxic(odd_docs, model):
    scored_df = score_toxicity(odd_docs, model).selectExpr(
        "doc_id", "toxicity < 0.1", "passages", "key"
    )
    assert rows_equal_unordered(
        scored_df.collect(),
        [(doc_id, True, [], "mine") for doc_id, *_ in make_edge_case_rows()],
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(4, 0), (5, 0), (6, 0)]])
def test_model_without_positive_labels_predicts_non_toxic(spark, odd_docs, labels):
    model = fit_toxicity(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert all(
        0 <= row.toxicity < 0.3 for row in score_toxicity(odd_docs, model).collect()
    )


def test_score_toxicity_handles_empty_input(no_docs, model):
    assert score_toxicity(no_docs, model).collect() == []
