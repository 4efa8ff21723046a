"""Text likelihood under a subword unigram model, marginalized over all segmentations.

The pieces and their initial weights come from an existing vocabulary, which is never modified. The
weights are then adapted to the corpus by expectation maximization (EM) over its word counts. Pieces
do not cross word boundaries, so a text's lattice is a chain of word lattices, and the forward pass
runs once per distinct word. Frequent words are scored by a broadcast lookup and the rest by a join,
which keeps hot keys from skewing that join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    sizes_to_offsets,
    iter_chunks,
    to_list_column,
    text_slices,
)
from tallyframe.llm.lattice import Lattice, Vocabulary
from tallyframe.llm.rows import text_bytes
from tallyframe.llm.sharing import share
from tallyframe.llm.words import tokenize_on_whitespace
from tallyframe.workspace import materialize

# A lattice uses about 200 times the memory of its input words.
_LATTICE_BYTES = 2**18
# Larger chunks pre-aggregate more words, so fewer partial counts are emitted.
_COUNTED_BYTES = 8 * 2**20
_COMMON_WORD_BYTES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, training word counts (`word` and `count` columns) and corpus totals."""

    vocabulary: Broadcast
    log_probabilities: np.ndarray
    word_counts: DataFrame
    texts: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        """The number of training tokens: all words plus one end-of-text token per text."""
        return self.words + self.texts

    @property
    def end_probability(self) -> float:
        """The smoothed probability that the next token is the end-of-text token."""
        return (self.texts + 1) / (self.tokens + 2)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _COUNTED_BYTES):
        words = tokenize_on_whitespace(chunk["text"])
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )


def _expected_piece_counts(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    log_probabilities: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(log_probabilities))
    for batch in batches:
        for rows in text_slices(batch["word"], _LATTICE_BYTES):
            lattice = Lattice(batch["word"][rows], vocabulary.value)
            counts += lattice.expected_uses(
                log_probabilities, batch["count"][rows].to_numpy()
            )
    yield pa.record_batch(
        {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
    )


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passes: int = 2,
    prior_pieces: float = 10_000,
) -> LanguageModel:
    """Count the words in `docs` and adapt the vocabulary's weights over `passes` EM iterations.

    The initial weights act as a prior of `prior_pieces` pseudo-counts, so none falls to zero.
    With no passes or no words they are used unchanged. Duplicate rows are counted each time.
    """
    word_counts = materialize(
        docs.select(text_bytes().alias("text"))
        .mapInArrow(_count_words, "word BINARY, count BIGINT")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    vocab_broadcast = share(docs.sparkSession, vocabulary)
    log_probabilities = np.log(vocabulary.probabilities)
    for _ in range(passes):
        e_step = partial(
            _expected_piece_counts,
            vocabulary=vocab_broadcast,
            log_probabilities=log_probabilities,
        )
        partial_counts = word_counts.mapInArrow(e_step, "piece BIGINT, uses DOUBLE")
        totals = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_counts = prior_pieces * vocabulary.probabilities
        piece_counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
        log_probabilities = np.log(piece_counts / piece_counts.sum())
    n_words, n_distinct = word_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    return LanguageModel(
        vocab_broadcast,
        log_probabilities,
        word_counts,
        docs.count(),
        n_words,
        n_distinct,
    )


def _with_word_scores(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute `known`, `log_count` and `likelihood` for each (`word`, `count`) row."""
    vocabulary = model.vocabulary
    log_probabilities = model.log_probabilities

    def compute_log_likelihoods(word_batch: pa.Array) -> pa.Array:
        chunk_scores = [
            Lattice(word_batch[rows], vocabulary.value).log_likelihoods(
                log_probabilities
            )
            for rows in text_slices(word_batch, _LATTICE_BYTES)
        ]
        return pa.array(np.concatenate(chunk_scores) / log(10))

    return words.select(
        "word",
        F.expr("double(count > 0) AS known"),
        F.expr("log10(count + 1) AS log_count"),
        F.arrow_udf(compute_log_likelihoods, "double")("word").alias("likelihood"),
    )


def _most_frequent_words(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Return up to `max_words` short words above a count cutoff taken from a coarse histogram."""
    word_counts = word_counts.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
    bucket = F.floor(16 * F.log2("count"))
    histogram = sorted(word_counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (row[0] for row, total in zip(histogram, running_totals) if total > max_words),
        -1,
    )
    return word_counts.filter(bucket > cutoff)


def _sum_word_scores(
    docs: DataFrame, model: LanguageModel, max_broadcast_words: int
) -> DataFrame:
    """Return `doc_id`, `n_words` and the summed word scores for each input row."""
    score_cols = ("known", "log_count", "likelihood")
    common_words = _most_frequent_words(model.word_counts, max_broadcast_words)
    common_scores = share(
        docs.sparkSession,
        _with_word_scores(common_words, model).toArrow().combine_chunks(),
    )

    def sum_common_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _COUNTED_BYTES // 2):
            words = tokenize_on_whitespace(chunk["text"])
            indices = (
                pc.index_in(words.vocabulary, common_scores.value["word"])
                .fill_null(-1)
                .to_numpy()
            )
            doc_indices = words.owners()
            is_rare = (indices < 0)[words.codes]
            columns = {"doc_id": chunk["doc_id"], "n_words": np.diff(words.bounds)}
            for name in score_cols:
                values = np.append(common_scores.value[name], 0.0)[indices][words.codes]
                columns[name] = np.bincount(doc_indices, values, len(chunk)).astype(
                    float
                )
            rare_tokens = words.vocabulary.take(words.codes[is_rare])
            columns["rare"] = to_list_column(
                rare_tokens, sizes_to_offsets(is_rare)[words.bounds]
            )
            yield pa.record_batch(columns)

    score_fields = ", ".join(f"{name} DOUBLE" for name in score_cols)
    schema = f"doc_id BIGINT, n_words BIGINT, {score_fields}, rare ARRAY<BINARY>"
    partial_sums = materialize(
        docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
        .mapInArrow(sum_common_scores, schema)
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_occurrences = partial_sums.select("row_no", F.explode("rare").alias("word"))
    rare_words = (
        rare_occurrences.select("word")
        .distinct()
        .join(model.word_counts, "word", "left")
    )
    rare_scores = materialize(_with_word_scores(rare_words.fillna({"count": 0}), model))
    return (
        partial_sums.drop("rare")
        .unionByName(
            rare_occurrences.join(rare_scores, "word"), allowMissingColumns=True
        )
        .groupBy("row_no")
        .agg(
            F.max("doc_id").alias("doc_id"),
            *(F.sum(c).alias(c) for c in ("n_words", *score_cols)),
        )
    )


def score_likelihood(
    docs: DataFrame, model: LanguageModel, max_broadcast_words: int = 200_000
) -> DataFrame:
    """Compute each text's log10 probability under the model as `score`.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token;
    a null or blank text has only that token. Returns one row per input row, with only `doc_id`,
    `n_tokens`, `n_known` (tokens seen in training), `score` and `base_score` (a word-frequency
    baseline with add-one smoothing). `max_broadcast_words` caps the size of the broadcast lookup
    table and does not affect the result.
    """
    n_words = F.col("n_words")
    has_end_token = int(model.texts > 0)
    log_normalizer = log10(model.tokens + model.distinct_words + has_end_token + 1)
    base_score = (
        F.col("log_count") + log10(model.texts + 1) - (n_words + 1) * log_normalizer
    )
    length_score = n_words * log10(1 - model.end_probability) + log10(
        model.end_probability
    )
    return _sum_word_scores(docs, model, max_broadcast_words).select(
        "doc_id",
        (n_words + 1).alias("n_tokens"),
        (F.col("known").cast("bigint") + has_end_token).alias("n_known"),
        base_score.alias("base_score"),
        (F.col("likelihood") + length_score).alias("score"),
    )
