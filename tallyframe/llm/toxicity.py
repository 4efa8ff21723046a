"""Toxic passage detection using maximum-scoring segments.

Each token is scored by its log-odds of appearing in a toxic versus a clean document, with Dirichlet
priors. A linear scan finds all maximal segments, so one insult is not diluted by a long text. An
extreme value distribution over clean texts determines which segments are significant, and their
summed surprisal is calibrated to a probability. Both are fitted on out-of-fold scores.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.llm.arrays import iter_chunks, matrix_to_list_column, text_slices
from tallyframe.llm.learning import fit_logistic, sample_labelled_texts, sigmoid
from tallyframe.llm.lexicon import Lexicon, token_gains, word_tokens
from tallyframe.llm.rows import text_bytes, with_struct_fields
from tallyframe.llm.segments import ChanceScores
from tallyframe.llm.sharing import share
from tallyframe.llm.words import tokenize_word_pieces
from tallyframe.workspace import materialize

_FOLDS = 4
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct(
    {"toxicity": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


def _excess_surprisal(
    null_dist: ChanceScores, significance: float, scores: np.ndarray, length: int
) -> float:
    """Sum the surprisal above the significance threshold over a text's segments."""
    excesses = null_dist.surprise(scores, length) + np.log(-np.log1p(-significance))
    return float(excesses[excesses > 0].sum())


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters for toxicity scoring. Model size is bounded by the lexicon size."""

    lexicon: Lexicon
    chance: ChanceScores
    significance: float
    slope: float
    intercept: float

    def findings(self, texts: pa.Array) -> Iterator[tuple[float, list[tuple]]]:
        """Yield the toxicity probability and significant passages of each text."""
        words = tokenize_word_pieces(texts)
        for text_idx, segments in enumerate(self.lexicon.scan(words)):
            start, end = words.bounds[text_idx : text_idx + 2]
            offset = words.text_bounds[text_idx]
            scores = np.array([score for _, _, score in segments])
            passages = [
                (
                    words.starts[start + a] - offset,
                    words.ends[start + b - 1] - offset,
                    score,
                    p,
                )
                for (a, b, score), p in zip(
                    segments, self.chance.p_values(scores, end - start)
                )
                if p < self.significance
            ]
            surprisal = _excess_surprisal(
                self.chance, self.significance, scores, end - start
            )
            yield sigmoid(self.slope * surprisal + self.intercept), passages


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency by fold and class. The empty token holds the totals."""
    for chunk in iter_chunks(batches):
        words = tokenize_word_pieces(chunk["text"])
        tokens, text_ids, token_ids = words.presences(word_tokens(words))
        bins = (2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy())[text_ids]
        counts = np.bincount(
            token_ids * 2 * _FOLDS + bins, minlength=len(tokens) * 2 * _FOLDS
        )
        counts = counts.reshape(-1, 2 * _FOLDS)
        with_totals = matrix_to_list_column(np.vstack([counts.sum(axis=0), counts]))
        yield pa.record_batch({"token": [b"", *tokens.tolist()], "counts": with_totals})


def _token_counts(examples: DataFrame) -> DataFrame:
    """Aggregate `counts` per word, then roll them up to every word prefix."""
    sum_counts = F.array(*(F.sum(F.col("counts")[i]) for i in range(2 * _FOLDS))).alias(
        "counts"
    )
    return (
        examples.mapInArrow(_count_words, "token BINARY, counts ARRAY<BIGINT>")
        .groupBy("token")
        .agg(sum_counts)
        .withColumn(
            "size", F.expr("explode(sequence(least(length(token), 1), length(token)))")
        )
        .groupBy(F.expr("substring(token, 1, size) AS token"))
        .agg(sum_counts)
    )


def _counts_per_lexicon(counts: np.ndarray) -> list[np.ndarray]:
    """Return the clean and toxic counts with each fold held out, followed by the overall counts."""
    by_fold = np.asarray(counts, np.int64).reshape(-1, _FOLDS, 2)
    overall = by_fold.sum(axis=1)
    return [*(overall - by_fold[:, fold] for fold in range(_FOLDS)), overall]


def _significant_tokens(
    counts_df: DataFrame, totals: list[np.ndarray], penalty: float
) -> DataFrame:
    """Keep tokens with a positive penalized gain in any lexicon, and add their maximum `gain`."""

    def filter_by_gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.array(batch["token"].to_pylist(), bytes)
            counts = _counts_per_lexicon(pc.list_flatten(batch["counts"]))
            gain = np.max(
                [token_gains(tokens, *stats, penalty) for stats in zip(counts, totals)],
                axis=0,
            )
            yield batch.append_column("gain", pa.array(gain)).filter(gain > 0)

    return counts_df.mapInArrow(
        filter_by_gain, "token BINARY, counts ARRAY<BIGINT>, gain DOUBLE"
    )


def _fit_lexicons(
    examples: DataFrame, max_tokens: int | None, prior: float
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples."""
    is_total = F.length("token") == 0
    toxic_count = sum(F.col("counts")[2 * fold + 1] for fold in range(_FOLDS))
    counts_df = materialize(_token_counts(examples).where(is_total | (toxic_count > 1)))
    totals = [
        matrix[0]
        for matrix in _counts_per_lexicon(counts_df.where(is_total).first()["counts"])
    ]
    # The penalty grows with the sample size, since more tokens can look significant by chance.
    penalty = 2 * np.log(examples.count() + 1)
    significant_df = _significant_tokens(counts_df.where(~is_total), totals, penalty)
    if max_tokens is not None and (count := significant_df.count()) > max_tokens:
        message = (
            f"max_tokens keeps {max_tokens} of {count} significant words and stems"
        )
        warnings.warn(message, RuntimeWarning, stacklevel=3)
        significant_df = significant_df.orderBy(F.desc("gain"), "token").limit(
            max_tokens
        )
    token_table = significant_df.toArrow().sort_by("token")
    tokens = np.array(token_table["token"].to_pylist(), bytes)
    counts = _counts_per_lexicon(pc.list_flatten(token_table["counts"]))
    return [Lexicon.of(tokens, *stats, prior, penalty) for stats in zip(counts, totals)]


def _score_out_of_fold_segments(
    examples: DataFrame, lexicons: list[Lexicon]
) -> pa.Table:
    """Collect each example's `label`, `length` and out-of-fold segment `scores`."""
    shared_lexicons = share(examples.sparkSession, lexicons)
    scores_type = pa.list_(pa.float32())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for fold in np.unique(chunk["fold"]):
                rows = chunk.filter(chunk["fold"].to_numpy() == fold)
                words = tokenize_word_pieces(rows["text"])
                scores = [
                    [s for _, _, s in segments]
                    for segments in shared_lexicons.value[fold].scan(words)
                ]
                columns = {
                    "length": np.diff(words.bounds),
                    "scores": pa.array(scores, scores_type),
                }
                yield pa.record_batch(
                    {"key": rows["key"], "label": rows["label"], **columns}
                )

    schema = "key BINARY, label INT, length BIGINT, scores ARRAY<FLOAT>"
    return examples.mapInArrow(score_batches, schema).toArrow().sort_by("key")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_tokens: int | None = None,
    prior: float = 1.0,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents labelled toxic (1) or clean (0).

    `labels` has `doc_id` and `label`; see `sample_labelled_texts` for edge cases. The lexicon is
    selected from all words and stems significantly associated with toxicity, each smoothed with
    `prior` pseudo-counts. If there are more than `max_tokens`, only those with the highest gain are
    considered and a warning is issued. A passage is significant if its p-value, relative to clean
    texts of the same length, is below `significance`. With no examples, the model always predicts 0.
    """
    examples = sample_labelled_texts(docs, labels, max_examples).withColumn(
        "fold", F.pmod(F.xxhash64("key"), F.lit(_FOLDS))
    )
    if examples.isEmpty():
        empty_lexicon = Lexicon(np.zeros(0, bytes), np.zeros(1))
        return ToxicityModel(
            empty_lexicon, ChanceScores(1.0, 0.0), significance, 0.0, -np.inf
        )
    *fold_lexicons, lexicon = _fit_lexicons(examples, max_tokens, prior)
    out_of_fold = _score_out_of_fold_segments(examples, fold_lexicons)
    label, length, scores = (
        out_of_fold[name].to_numpy() for name in ("label", "length", "scores")
    )
    max_scores = np.array([text_scores.max(initial=0) for text_scores in scores])
    null_dist = ChanceScores.fit(max_scores[label == 0], length[label == 0])
    surprisal = np.array(
        [
            [_excess_surprisal(null_dist, significance, *example)]
            for example in zip(scores, length)
        ]
    )
    (slope,), intercept = fit_logistic(surprisal, label)
    return ToxicityModel(
        lexicon, null_dist, significance, max(float(slope), 0.0), intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability that a document is toxic, and its significant `passages`.

    Each passage has `start` and `end` UTF-8 byte offsets, `log_odds` and `p_value`. Scoring reads
    only the text and needs no shuffle. All texts without a significant passage, including null and
    empty ones, get the same low probability.
    """
    shared_model = share(docs.sparkSession, model)

    def score(texts: pa.Array) -> pa.Array:
        results = [
            result
            for rows in text_slices(texts)
            for result in shared_model.value.findings(texts[rows])
        ]
        return pa.array(results, _RESULT_TYPE)

    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    score_udf = F.arrow_udf(score, from_arrow_type(_RESULT_TYPE)).asNondeterministic()
    return with_struct_fields(docs, score_udf(text_bytes()))
