"""Bounded sampling of labelled documents, and fitting of small models on those samples."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.rows import digest, text_bytes
from tallyframe.workspace import materialize

_NEWTON_STEPS = 200


def bounded_sample(df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Return the `size` rows whose unique keys have the smallest hashes. Scans `df` twice.

    Prefilters to about twice `size` rows, to bound the input of the final top-k task.
    """
    key_hash = F.xxhash64(key_col)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct texts by id hash, with their `key` and `label`.

    `labels` has `doc_id` and `label` columns. Null ids and labels other than 0 and 1 are ignored,
    and conflicting labels resolve to 1. If several texts share an id, only one is used.
    """
    valid_labels = (
        labels.selectExpr("doc_id", "int(label) AS label")
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return materialize(
        docs.select("doc_id", text_bytes().alias("text"))
        .join(
            F.broadcast(bounded_sample(valid_labels, "doc_id", max_examples)), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy(digest(F.col("text")).alias("key"))
        .agg(F.first("text").alias("text"), F.max("label").alias("label"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def base_rate(labels: np.ndarray) -> float:
    """Return the fraction of positive labels, Laplace-smoothed so that it is never 0 or 1."""
    return float((labels.sum() + 1) / (len(labels) + 2))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression by damped Newton steps and return (weights, intercept)."""
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.append(np.full(features.shape[1], l2_penalty), 0.01)

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(len(penalty))
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ weights)
        gradient = design.T @ (probabilities - labels) + penalty * weights
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            return weights[:-1], float(weights[-1])
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError("the logistic regression did not converge")
