"""Tests for lattice likelihoods against brute-force enumeration of all segmentations."""

from collections import Counter
from math import log10, prod
from zlib import crc32

import numpy as np
import pytest

from tallyframe.llm import queries
from tallyframe.llm.lattice import Vocabulary
from tallyframe.llm.likelihood import fit_language_model, score_likelihood
from tallyframe.llm.tables import tokenizer_file
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal_unordered,
    load_sample_rows,
)

SMALL_VOCABULARY = Vocabulary.of(
    {b" ": -2, b" a": -1, b"a": -1, b"ab": -2, b"bab": -3, b"b": -2, b"z": -9}
)


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word_bytes[len(piece) :])
            )


def score_segmentations(word, probabilities):
    return [
        (piece_ids, prod(probabilities[piece_ids]))
        for piece_ids in enumerate_segmentations(b" " + word)
    ]


def split_words(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("common_words", [0, 2, 1000])
def test_training_and_scoring_sum_over_all_segmentations(spark, common_words):
    training = ["abab ABAB a", "bab\taab é", ""]
    texts = ["abab a a", "ababab É baba", None]
    model = fit_language_model(
        documents(spark, training), SMALL_VOCABULARY, passes=1, prior_pieces=5
    )
    piece_counts = 5 * SMALL_VOCABULARY.probabilities
    for segmentations in (
        score_segmentations(word, SMALL_VOCABULARY.probabilities)
        for t in training
        for word in split_words(t)
    ):
        for piece_ids, weight in segmentations:
            np.add.at(
                piece_counts,
                piece_ids,
                weight / sum(weight for _, weight in segmentations),
            )
    piece_probs = piece_counts / piece_counts.sum()
    eos_prob = 4 / 11
    assert np.exp(model.log_probabilities) == pytest.approx(piece_probs)

    rows = sorted(
        score_likelihood(documents(spark, texts), model, common_words).collect()
    )
    expected = [
        log10(
            eos_prob
            * prod(
                (1 - eos_prob) * sum(w for _, w in score_segmentations(x, piece_probs))
                for x in split_words(t)
            )
        )
        for t in texts
    ]
    assert [row.score for row in rows] == pytest.approx(expected)
    assert [(row.n_tokens, row.n_known) for row in rows] == [(4, 4), (4, 1), (1, 1)]


def test_query_counts_only_training_documents(spark, sample_dir):
    texts = load_sample_rows(sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {doc_id: [*split_words(text), None] for doc_id, text in texts}
    held_out = {
        doc_id for doc_id in tokens_by_doc if crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for i, tokens in tokens_by_doc.items()
        if i not in held_out
        for token in tokens
    )
    total = counts.total()
    for row in queries.language_model_scores(spark, sample_dir).collect():
        token_counts = [counts[token] for token in tokens_by_doc.pop(row.doc_id)]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        base_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-12) and row.score < 0
    assert not tokens_by_doc


def test_training_favours_unseen_text_in_same_language(spark):
    vocabulary = Vocabulary.from_file(tokenizer_file("piece_bpe_32k.model"))
    training = documents(spark, [generate_text(seed, 400) for seed in range(50)])
    # The second text is the first one reversed.
    unseen = documents(
        spark, [generate_text("new", 200), generate_text("new", 200)[::-1]]
    )
    models = (fit_language_model(training, vocabulary, passes) for passes in (0, 2))
    before, after = (
        score_likelihood(unseen, m).orderBy("doc_id").collect() for m in models
    )
    assert (
        after[0].score > 0.6 * before[0].score and after[0].score > 0.6 * after[1].score
    )


def test_edge_case_rows(odd_docs):
    rows = score_likelihood(
        odd_docs, fit_language_model(odd_docs, SMALL_VOCABULARY, passes=1)
    ).collect()
    expected = [
        (doc_id, *[len(split_words(text)) + 1] * 2)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert rows_equal_unordered([row[:3] for row in rows], expected)
    assert np.isfinite([row.score for row in rows]).all()


def test_empty_input(spark, no_docs):
    untrained = fit_language_model(no_docs, SMALL_VOCABULARY)
    assert score_likelihood(no_docs, untrained).collect() == []
    assert score_likelihood(documents(spark, ["a b"]), untrained).first()[1:4] == (
        3,
        0,
        0.0,
    )
