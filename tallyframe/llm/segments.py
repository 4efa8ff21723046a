"""Find high-scoring segments of a sequence and estimate their statistical significance."""

from dataclasses import dataclass

import numpy as np


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, end and sum of every maximal scoring segment in linear time (Ruzzo-Tompa).

    These are the highest-scoring segment and, recursively, the highest to its left and right.
    """
    prefix_sums = np.append(0.0, np.cumsum(scores))
    edges = np.flatnonzero(np.diff(scores > 0, prepend=False, append=False))
    positive_runs = zip(
        edges.reshape(-1, 2).tolist(), prefix_sums[edges].reshape(-1, 2).tolist()
    )
    # Entries: start, end, their prefix sums, index of the nearest earlier entry with a lower start sum.
    segments: list[tuple[int, int, float, float, int]] = []
    for (start, end), (start_sum, end_sum) in positive_runs:
        prev_index = len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index][2] >= start_sum:
                prev_index = segments[prev_index][4]
            if prev_index < 0 or segments[prev_index][3] >= end_sum:
                break
            start, _, start_sum, _, back_pointer = segments[prev_index]
            del segments[prev_index:]
            prev_index = back_pointer
        segments.append((start, end, start_sum, end_sum, prev_index))
    return [
        (start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in segments
    ]


@dataclass(frozen=True)
class ChanceScores:
    """Null distribution of segment scores in benign text (Karlin-Altschul statistics).

    A text of `n` tokens has an expected `n * exp(log_rate - decay * s)` segments scoring at least
    `s`, so its maximum score follows a Gumbel distribution.
    """

    decay: float
    log_rate: float

    @classmethod
    def fit(cls, max_scores: np.ndarray, lengths: np.ndarray) -> "ChanceScores":
        """Fit an exponential peaks-over-threshold model to the per-text maximum scores.

        The threshold is above typical single-token scores, which say nothing about the tail. The
        decay is estimated from the median excess, so it is robust to a few wrong labels. One
        pseudo-observation adds the theoretical prior that true log-odds decay at rate 1.
        """
        positive_scores = max_scores[max_scores > 0]
        threshold = (
            max(np.quantile(max_scores, 0.9), np.median(positive_scores))
            if len(positive_scores)
            else 0.0
        )
        excesses = positive_scores[positive_scores > threshold] - threshold
        decay = np.log(2) / np.median(np.append(excesses, np.log(2)))
        exceedance_rate = ((positive_scores >= threshold).sum() + 1) / (
            lengths.sum() + 1
        )
        return cls(float(decay), float(np.log(exceedance_rate) + decay * threshold))

    def surprise(self, scores: np.ndarray, length: int) -> np.ndarray:
        """Return the negative log E-value of each score for a benign text of `length` tokens."""
        return self.decay * scores - self.log_rate - np.log(max(length, 1))

    def p_values(self, scores: np.ndarray, length: int) -> np.ndarray:
        """Return the probability that a benign text of `length` has a segment reaching each score."""
        return -np.expm1(-np.exp(np.minimum(-self.surprise(scores, length), 50)))
