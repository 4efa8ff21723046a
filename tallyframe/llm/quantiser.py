"""An inverted index of unit vectors with product-quantised residuals (Jégou, Douze and Schmid).

Each inverted list's centroid concatenates one centroid from each half of the dimensions (the
inverted multi-index of Babenko and Lempitsky), so a few thousand centroids yield the millions of
lists needed for a very large table.
"""

from dataclasses import dataclass

import numpy as np

_CODEWORDS = 256
_LLOYD_STEPS = 8
_ROWS_PER_MATMUL = 1024


def _offset_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _ROWS_PER_MATMUL + 1)
    return np.concatenate(
        [_offset_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _fit_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run a few k-means iterations, initialised from the first points.

    Poorly converged centroids slow down the search but do not change its results.
    """
    centres = np.unique(points[:n_clusters], axis=0)
    for _ in range(_LLOYD_STEPS):
        nearest = _nearest_centroids(points, centres)
        sums = np.column_stack([np.bincount(nearest, column) for column in points.T])
        sizes = np.bincount(nearest)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _split_subvectors(vectors: np.ndarray, count: int) -> list[np.ndarray]:
    return np.array_split(vectors, min(count, vectors.shape[1]), axis=1)


def _squared_margins(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and a lower bound on its squared distance to each cell.

    A Voronoi cell lies beyond the hyperplane halfway between its centroid and the nearest one.
    """
    distances = _offset_distances(points, centres)
    nearest = distances.argmin(axis=1)
    sq_gaps = _offset_distances(centres[nearest], centres) + (
        centres[nearest] ** 2
    ).sum(axis=1, keepdims=True)
    return nearest, (distances - distances.min(axis=1, keepdims=True)) ** 2 / (
        4 * sq_gaps.clip(1e-12)
    )


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids for each half of the dimensions and a codebook per residual subspace."""

    halves: list[np.ndarray]
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, centres: int, subspaces: int) -> "Quantiser":
        """Train on a randomly ordered sample, producing up to `centres` squared inverted lists."""
        halves = [
            _fit_centroids(half, centres) for half in _split_subvectors(sample, 2)
        ]
        subsample = zip(_split_subvectors(sample[: 32 * _CODEWORDS], 2), halves)
        residuals = np.hstack(
            [
                half - centroids[_nearest_centroids(half, centroids)]
                for half, centroids in subsample
            ]
        )
        return cls(
            halves,
            [
                _fit_centroids(part, _CODEWORDS)
                for part in _split_subvectors(residuals, subspaces)
            ],
        )

    def _fitted(self, vectors: np.ndarray) -> np.ndarray:
        """Truncate or zero-pad vectors to the index dimension; neither increases distances."""
        dim = sum(centres.shape[1] for centres in self.halves)
        return np.pad(vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))])

    def _residual_parts(
        self, vectors: np.ndarray, list_ids: np.ndarray | int
    ) -> list[np.ndarray]:
        centre_ids = np.unravel_index(
            list_ids, [len(centres) for centres in self.halves]
        )
        centroids = np.hstack(
            [centres[ids] for centres, ids in zip(self.halves, centre_ids)]
        )
        return _split_subvectors(self._fitted(vectors) - centroids, len(self.codebooks))

    def assign(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, ...]:
        """Return each vector's assigned list id, then the row indices and list ids to probe.

        A list is probed if its cell may lie within the search radius `reach` of the vector.
        """
        list_ids = probe_ids = np.zeros(len(vectors), np.int64)
        rows = np.arange(len(vectors))
        slack = np.full(len(vectors), reach**2)
        for half, centres in zip(
            _split_subvectors(self._fitted(vectors), 2), self.halves
        ):
            nearest, margins = _squared_margins(half, centres)
            remaining = slack[:, None] - margins[rows]
            probe, centre = np.nonzero(remaining >= 0)
            list_ids = list_ids * len(centres) + nearest
            probe_ids = probe_ids[probe] * len(centres) + centre
            rows = rows[probe]
            slack = remaining[probe, centre]
        return list_ids, rows, probe_ids

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and L2 reconstruction error."""
        codes, squared_errors = [], 0
        for part, codebook in zip(
            self._residual_parts(vectors, list_ids), self.codebooks
        ):
            codes.append(_nearest_centroids(part, codebook))
            squared_errors += ((part - codebook[codes[-1]]) ** 2).sum(axis=1)
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_errors)

    def distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances between a list's encoded vectors and exact queries.

        Uses one lookup table per subspace.
        """
        squared = np.zeros((len(codes), len(queries)), np.float32)
        parts = self._residual_parts(queries, list_id)
        for part, codebook, column in zip(parts, self.codebooks, codes.T):
            table = _offset_distances(codebook, part) + (codebook**2).sum(
                axis=1, keepdims=True
            )
            squared += table.astype(np.float32)[column]
        return np.sqrt(squared.clip(0))
