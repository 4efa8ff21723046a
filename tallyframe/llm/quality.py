"""Document quality scoring that combines a text classifier with site-level priors.

A logistic classifier scores each text from surface features alone. Its predicted probabilities are
summed by path and by host to give Beta posteriors for the fraction of good documents. Each path is
shrunk towards its host, and each host towards the corpus, with the shrinkage strength estimated
from the between-group variance (empirical Bayes). The path's leave-one-out posterior serves as the
document's prior, which is then updated with the document's own evidence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    run_start_mask,
    iter_chunks,
    flatten_binary,
    matrix_to_list_column,
    offsets_to_parent_indices,
    text_slices,
)
from tallyframe.llm.learning import base_rate, fit_logistic, sample_labelled_texts
from tallyframe.llm.rows import text_bytes
from tallyframe.llm.words import tokenize_on_whitespace
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.workspace import materialize


def _byte_class(byte: bytes) -> int:
    """Classify as lowercase/non-ASCII, uppercase, digit, newline, space, punctuation or other."""
    is_letter = byte.islower() or not byte.isascii()
    class_flags = [
        is_letter,
        byte.isupper(),
        byte.isdigit(),
        byte == b"\n",
        byte.isspace(),
    ]
    return [*class_flags, byte in b".,;:?'\"()-", True].index(True)


_BYTE_CLASSES = np.array([_byte_class(bytes([byte])) for byte in range(256)], np.uint8)
_CLASS_COUNT = int(_BYTE_CLASSES.max()) + 1
_FEATURE_COUNT = _CLASS_COUNT + 4
# Clamp the prior weight (pseudo-count) to between one and a million documents.
_PRIOR_WEIGHT_BOUNDS = (1.0, 1e6)


def surface_features(texts: pa.Array) -> np.ndarray:
    """Extract character class, word repetition, word count and word length features per text."""
    data, offsets = flatten_binary(texts)
    bins = offsets_to_parent_indices(offsets) * _CLASS_COUNT + _BYTE_CLASSES[data]
    class_counts = np.bincount(bins, minlength=len(texts) * _CLASS_COUNT).reshape(
        -1, _CLASS_COUNT
    )
    words = tokenize_on_whitespace(texts)
    text_indices = words.owners()
    word_keys = text_indices << 32 | words.codes
    n_bytes = np.diff(offsets).clip(1)
    n_words = np.diff(words.bounds).clip(1)
    adjacent_repeats, repeats = (
        np.bincount(text_indices[~run_start_mask(keys)], minlength=len(texts))
        for keys in (word_keys, np.sort(word_keys))
    )
    ratios = np.column_stack(
        [class_counts / n_bytes[:, None], adjacent_repeats / n_words, repeats / n_words]
    )
    return np.column_stack(
        [np.sqrt(ratios), np.log(n_words), np.log(n_bytes / n_words)]
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression parameters and the base rate of good documents in the training set."""

    weights: np.ndarray
    intercept: float
    base_rate: float


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        features = matrix_to_list_column(surface_features(chunk["text"]))
        yield chunk.select(["key", "label"]).append_column("features", features)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train a classifier on up to `max_examples` documents labelled good (1) or poor (0).

    `labels` has `doc_id` and `label` columns; see `sample_labelled_texts` for edge cases. With no
    training examples, the model predicts 0.5 for every document.
    """
    examples = (
        sample_labelled_texts(docs, labels, max_examples)
        .mapInArrow(_example_features, "key BINARY, label INT, features ARRAY<DOUBLE>")
        .toArrow()
        .sort_by("key")
    )
    if not len(examples):
        return QualityModel(np.zeros(_FEATURE_COUNT), 0.0, 0.5)
    features = np.stack(examples["features"].to_numpy())
    label = examples["label"].to_numpy()
    # Floor the scale so a feature with low variance in the sample cannot dominate at inference.
    mean = features.mean(axis=0)
    scale = features.std(axis=0).clip(0.1)
    weights, intercept = fit_logistic((features - mean) / scale, label)
    return QualityModel(
        weights / scale, intercept - mean / scale @ weights, base_rate(label)
    )


def url_host(url: Column) -> Column:
    """Return the lowercase URL host without a leading `www.`, or null if parsing fails."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _estimate_prior_weight(groups: DataFrame, mean: float, variance: float) -> float:
    """Estimate the parent rate's prior weight, in documents, by the method of moments.

    Each group has a document count `n` and an expected good count `good`, plus the same totals for
    its parent. The variance of group rates beyond sampling noise is the variance of the Beta prior.
    """
    ss_between, dof, leverage = groups.selectExpr(
        "sum(n * pow(good / n - parent_good / parent_n, 2))",
        "sum(1 - n / parent_n)",
        "sum(n - n * (n / parent_n))",
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if ss_between is None or leverage <= dof or ss_between <= variance * dof:
        return max_weight
    prior_variance = (ss_between - variance * dof) / (leverage - dof)
    return min(max(mean * (1 - mean) / prior_variance - 1, min_weight), max_weight)


def _with_site_priors(scored: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n", "good", "squares")]
    doc_stats = scored.selectExpr(
        "site", "1L AS n", "vote AS good", "vote * vote AS squares"
    )
    paths = materialize(doc_stats.groupBy("site").agg(*sums)).withColumn(
        "top", F.struct("site.host")
    )
    hosts = broadcast_if_small(paths.groupBy("top").agg(*sums))
    count, n_good, sum_squares = (total or 0 for total in paths.agg(*sums).first())
    rate = (n_good + 1) / (count + 2)
    variance = max(sum_squares - n_good * n_good / max(count, 1), 0) / max(count - 1, 1)

    host_groups = hosts.withColumns(
        {"parent_n": F.lit(max(count, 1)), "parent_good": F.lit(n_good)}
    )
    path_groups = paths.join(
        hosts.selectExpr("top", "n AS parent_n", "good AS parent_good"), "top"
    )
    host_weight, path_weight = (
        _estimate_prior_weight(g, rate, variance) for g in (host_groups, path_groups)
    )
    # Use leave-one-out priors to avoid double counting evidence: the host prior excludes the
    # current path, and the path prior excludes the current document.
    host_prior = (F.expr("parent_good - good") + host_weight * rate) / (
        F.expr("parent_n - n") + host_weight
    )
    path_prior = (F.expr("good - vote") + path_weight * F.col("host_prior")) / (
        F.expr("n - 1") + path_weight
    )
    site_stats = path_groups.select("site", "n", "good", host_prior.alias("host_prior"))
    return scored.join(broadcast_if_small(site_stats), "site").withColumn(
        "path_prior", path_prior
    )


def score_quality(
    docs: DataFrame, model: QualityModel, host: Column | str, path: Column | str
) -> DataFrame:
    """Estimate the probability that each document is good, given its text, host and path.

    Returns only `doc_id`, `host`, `path`, `evidence` (the text's log likelihood ratio),
    `host_prior` and `path_prior` (expected fractions of good documents), and the posterior
    `quality`. A null host or path forms its own group, null text is treated as empty, and duplicate
    rows are each counted. Texts are read once and never shuffled.
    """

    def predict_log_odds(texts: pa.Array) -> pa.Array:
        features = [surface_features(texts[rows]) for rows in text_slices(texts)]
        return pa.array(np.vstack(features) @ model.weights + model.intercept)

    scored = materialize(
        docs.select(
            "doc_id", host, path, F.arrow_udf(predict_log_odds, "double")(text_bytes())
        )
        .toDF("doc_id", "host", "path", "log_odds")
        .selectExpr("doc_id", "struct(host, path) AS site", "log_odds")
    )
    evidence = F.col("log_odds") - log(model.base_rate / (1 - model.base_rate))
    prior = F.greatest(F.lit(1e-9), F.least("path_prior", F.lit(1 - 1e-9)))
    return _with_site_priors(
        scored.withColumn("vote", _sigmoid(F.col("log_odds")))
    ).select(
        "doc_id",
        "site.*",
        evidence.alias("evidence"),
        "host_prior",
        "path_prior",
        _sigmoid(evidence + _logit(prior)).alias("quality"),
    )
