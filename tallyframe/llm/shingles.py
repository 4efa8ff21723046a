"""Build word shingle sets and compute exact pairwise overlaps for small groups of them."""

import numpy as np
import pyarrow as pa

from tallyframe.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    run_start_mask,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
)
from tallyframe.llm.words import hash_words, tokenize_on_whitespace

_SHINGLES_PER_MATMUL = 2048


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    A text with fewer than `width` words yields a single shingle, and one with no words yields none.
    """
    words = tokenize_on_whitespace(texts)
    word_hashes = hash_words(words.entries()).view(np.uint64)[words.codes]
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text still forms one full shingle.
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], width), 0)
    window_hashes = padded[:-width].copy()
    for step in range(1, width):
        window_hashes = window_hashes * GOLDEN_RATIO_64 + padded[step : step - width]
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(
        window_hashes[concat_ranges(sizes_to_offsets(word_counts + width)[:-1], sizes)]
    )
    offsets = sizes_to_offsets(sizes)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]


def count_pairwise_overlaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. The diagonal is not meaningful."""
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_parent_indices(offsets)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((len(offsets) - 1,) * 2, np.int32)
    block_starts = np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_MATMUL))
    for block_rows, block_columns in zip(
        np.split(rows, block_starts)[1:], np.split(columns, block_starts)[1:]
    ):
        incidence = np.zeros(
            (len(counts), block_columns[-1] - block_columns[0] + 1), np.float32
        )
        incidence[block_rows, block_columns - block_columns[0]] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts
