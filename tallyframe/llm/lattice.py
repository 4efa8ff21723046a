"""Lattices of all possible segmentations of words into subword pieces."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyframe.llm.arrays import (
    run_start_mask,
    flatten_binary,
    offsets_to_parent_indices,
)


def _load_piece_scores(model_file: str | Path) -> dict[bytes, float]:
    """Load the non-special pieces of a SentencePiece model with their log weights.

    A unigram model stores log-probabilities. A BPE model stores negated ranks, which are
    converted to weights using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in piece_ids])
    if (scores == scores.round()).all():
        scores = -np.log1p(np.minimum(-scores, len(model)))
    return {
        model.id_to_piece(i).replace("▁", " ").encode(): s
        for i, s in zip(piece_ids, scores)
    }


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces, their probabilities and a lookup trie. A space marks the start of a word."""

    pieces: list[bytes]
    probabilities: np.ndarray
    # Trie transitions, encoded as 256 * node + byte. Transition `i` leads to node `i + 1`.
    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, log_weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary of pieces that can occur in lowercase words, with byte fallback."""
        usable = {
            p: w for p, w in log_weights.items() if p == p.lower() and b" " not in p[1:]
        }
        min_log_weight = min(usable.values(), default=0.0)
        usable = {bytes([byte]): min_log_weight for byte in range(256)} | usable
        weights = np.exp(np.array(list(usable.values())) - max(usable.values()))
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(usable)}
        prefixes = {
            piece[:length] for piece in usable for length in range(len(piece) + 1)
        }
        nodes = {
            p: node
            for node, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        transitions = np.array([256 * nodes[p[:-1]] + p[-1] for p in nodes if p])
        piece_at = np.array([piece_ids.get(prefix, -1) for prefix in nodes])
        return cls(list(usable), weights / weights.sum(), transitions, piece_at)

    @classmethod
    def from_file(cls, model_file: str | Path) -> "Vocabulary":
        """Load the vocabulary of a SentencePiece model, weighted by its scores."""
        return cls.of(_load_piece_scores(model_file))

    def matches(self, data: np.ndarray, limits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the starts, ends and ids of pieces in `data` that end by `limits[start]`."""
        starts = ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        transitions = pa.array(self.steps)
        while len(starts):
            indices = (
                pc.index_in(256 * nodes + data[ends], transitions)
                .fill_null(-1)
                .to_numpy()
            )
            nodes = indices.astype(np.int64) + 1
            ends = ends + 1
            piece_ids = self.piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield np.stack([starts[matched], ends[matched], piece_ids[matched]])
            active = np.flatnonzero((nodes > 0) & (ends < limits[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]


class Lattice:
    """Segmentation lattices for a batch of words. Nodes are byte boundaries; edges are pieces."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = flatten_binary(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        parent_indices = offsets_to_parent_indices(offsets)
        starts, ends, piece_ids = np.hstack(
            list(vocabulary.matches(data, offsets[parent_indices + 1]))
        )
        word_indices = parent_indices[starts]
        depths = ends - offsets[word_indices]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._words = word_indices[order]
        self._pieces = piece_ids[order]
        # A word of n bytes has n + 1 nodes.
        self._tails, self._heads = (
            starts[order] + self._words,
            ends[order] + self._words,
        )
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))
        layer_offsets = [
            *np.flatnonzero(run_start_mask(depths[order])).tolist(),
            len(order),
        ]
        self._layers = [slice(*bounds) for bounds in pairwise(layer_offsets)]

    def _sweep(self, log_weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return the log of the total weight of paths to each node, or from it if `backward`."""
        sources, targets = (
            (self._heads, self._tails) if backward else (self._tails, self._heads)
        )
        log_sums = np.full(self._lasts[-1] + 1, -np.inf)
        log_sums[self._lasts if backward else self._firsts] = 0
        for edges in reversed(self._layers) if backward else self._layers:
            np.logaddexp.at(
                log_sums, targets[edges], log_sums[sources[edges]] + log_weights[edges]
            )
        return log_sums

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over segmentations."""
        return self._sweep(log_probabilities[self._pieces])[self._lasts]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by `word_counts`."""
        log_weights = log_probabilities[self._pieces]
        log_alpha = self._sweep(log_weights)
        log_beta = self._sweep(log_weights, backward=True)
        log_joint = log_alpha[self._tails] + log_weights + log_beta[self._heads]
        edge_counts = (
            np.exp(log_joint - log_alpha[self._lasts][self._words])
            * word_counts[self._words]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))
