"""Executor-side helpers for finding word-level passages shared by multiple texts.

A window is a fixed number of consecutive words, including the whitespace between them, compared
byte for byte. Windows go through the same `repeats` pipeline as fixed-length substrings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from tallyframe.llm.arrays import run_start_mask, flatten_binary, concat_ranges, mix64
from tallyframe.llm.phrases import TRIGGER_BYTES
from tallyframe.llm.words import find_whitespace_token_spans

# This many words always span more bytes than a single rolling hash covers.
MINIMIZER_WORDS = 6


def _window_start_indices(
    starts: np.ndarray, offsets: np.ndarray, words: int
) -> np.ndarray:
    """Return the index of the first word of each window that does not cross a text boundary."""
    word_offsets = np.searchsorted(starts, offsets)
    return concat_ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - words + 1, 0)
    )


def find_candidate_windows(
    texts: pa.Array,
    hashes: np.ndarray,
    unique_spans: tuple[np.ndarray, np.ndarray],
    words: int,
) -> tuple[np.ndarray, ...]:
    """Return the index, minimizer, start and end of each window containing no unique phrase."""
    starts, ends, offsets = find_whitespace_token_spans(texts)
    indices = _window_start_indices(starts, offsets, words)
    unique_starts, unique_ends = unique_spans
    end_limits = np.append(unique_ends, offsets[-1] + 1)[
        np.searchsorted(unique_starts, starts[indices])
    ]
    indices = indices[ends[indices + words - 1] < end_limits]
    if not len(indices):
        return indices, hashes[:0], indices, indices
    overlap = MINIMIZER_WORDS - 1
    shingles = mix64(hashes[starts[:-overlap]]) + hashes[ends[overlap:] - TRIGGER_BYTES]
    minimizers = sliding_window_view(shingles, words - overlap)[indices].min(axis=1)
    return indices, minimizers, starts[indices], ends[indices + words - 1]


def match_windows(block: pa.RecordBatch, words: int) -> Iterator[pa.RecordBatch]:
    """Yield spans shared by texts in a block, then candidate windows for cross-block matching."""
    raw = flatten_binary(block["text"])[0].tobytes()
    starts, ends, offsets = find_whitespace_token_spans(block["text"])
    word_indices = _window_start_indices(starts, offsets, words)
    starts, ends = starts[word_indices], ends[word_indices + words - 1]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    shifts = block["start"].to_numpy() - offsets[:-1]

    def build_spans(
        firsts: np.ndarray, lasts: np.ndarray, fingerprints: pa.Array
    ) -> pa.RecordBatch:
        rows = text_indices[firsts]
        span = {
            "start": starts[firsts] + shifts[rows],
            "end": ends[lasts] + shifts[rows],
        }
        return pa.record_batch(
            {"key": block["key"].take(rows), **span, "fingerprint": fingerprints}
        )

    digests = [
        xxh3_128_digest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    fingerprints = pa.array(digests, pa.binary())
    codes = fingerprints.dictionary_encode().indices.to_numpy()
    indices = np.arange(len(codes))
    first_seen = np.full(len(codes), len(codes))
    last_seen = np.zeros(len(codes), np.int64)
    np.minimum.at(first_seen, codes, indices)
    np.maximum.at(last_seen, codes, indices)
    first_seen = first_seen[codes]
    last_seen = last_seen[codes]

    # Identical windows are ordered by text key, so comparing the first and last occurrence is
    # enough to detect multiple keys.
    keys = block["key"].dictionary_encode().indices.to_numpy()[text_indices]
    is_shared = (keys[first_seen] != keys[last_seen]) | np.asarray(block["copied"])[
        text_indices
    ]
    run_starts = np.flatnonzero(
        run_start_mask(is_shared) | run_start_mask(text_indices)
    )
    run_ends = np.append(run_starts[1:], len(is_shared)) - 1
    run_starts = run_starts[is_shared[run_starts]]
    run_ends = run_ends[is_shared[run_ends]]
    yield build_spans(run_starts, run_ends, pa.nulls(len(run_starts), pa.binary()))

    minimizers = block["minimizer"].to_numpy()
    is_boundary = (minimizers == minimizers[0]) | (minimizers == minimizers[-1])
    candidates = indices[
        is_boundary[text_indices]
        & (~is_shared | (indices == first_seen) | (indices == last_seen))
    ]
    yield build_spans(candidates, candidates, fingerprints.take(candidates))
