"""Suffix sorting for blocks of repetitive text using prefix-free parsing.

A trigger is an eight-byte window whose rolling hash falls below a threshold, and a phrase extends
from one trigger to the end of the next. No phrase suffix is a prefix of a longer one, so two text
suffixes are ordered by their phrase suffixes, with ties broken by the phrases that follow. Sorting
the suffixes of the distinct phrases (the dictionary) and of the phrase sequence (the parse)
therefore sorts the suffixes of the text.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyframe.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    distinct,
    flatten_binary,
    concat_ranges,
)

TRIGGER_BYTES = 8
TRIGGER_SPACING = 64
_COMPARED_BYTES = 32


def _windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read the eight bytes at each position as an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(TRIGGER_BYTES, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1).astype(np.uint64)


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the eight-byte window at each position."""
    return (_windows(data, "<") + np.uint64(1)) * GOLDEN_RATIO_64


def find_triggers(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigger's position and the index of the text that contains it."""
    positions = np.flatnonzero(hashes < np.uint64(2**64 // TRIGGER_SPACING))
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + TRIGGER_BYTES <= offsets[text_indices + 1]
    return positions[in_bounds], text_indices[in_bounds]


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the distance from each position to the end of its segment."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _suffix_ranks(
    keys: np.ndarray, lengths: np.ndarray, prefix_len: int, depth: int
) -> np.ndarray:
    """Rank suffixes by prefix doubling, leaving ties beyond `depth` symbols unresolved.

    `keys` orders the suffixes by their first `prefix_len` symbols. Each pass doubles the prefix
    length for the suffixes that are still tied.
    """
    ranks = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while True:
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        old_ranks = ranks[tied]
        ranks[tied] = (
            old_ranks
            + _run_starts(is_run_start)
            - _run_starts(run_start_mask(old_ranks))
        )
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        tied = tied[lengths[tied] >= prefix_len]
        if prefix_len >= depth or not len(tied):
            return ranks
        shift = min(prefix_len, depth - prefix_len)
        shifted_ranks = (ranks.take(tied + shift, mode="clip") + 1) * (
            lengths[tied] > shift
        )
        keys = ranks[tied] * (len(ranks) + 1) + shifted_ranks
        prefix_len += shift


def _lexicographic_ranks(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    lengths = _suffix_lengths(offsets)
    # Pack up to seven bytes plus their count, so the end of a phrase sorts before a zero byte.
    prefix_lengths = np.minimum(lengths, 7).astype(np.uint64)
    unused_bits = np.uint64(64) - prefix_lengths * np.uint64(8)
    keys = _windows(data, ">") >> unused_bits << unused_bits | prefix_lengths
    return _suffix_ranks(keys, lengths, 7, depth)


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes for each pair of adjacent strings."""
    padded = np.concatenate([data, np.zeros(_COMPARED_BYTES, np.uint8)])
    windows = sliding_window_view(padded, _COMPARED_BYTES)
    max_lcp = np.minimum(sizes[:-1], sizes[1:])
    lcp = np.zeros(len(max_lcp), np.int64)
    active = np.arange(len(max_lcp))
    while len(active):
        matched_len = lcp[active]
        equal = (
            windows[starts[active] + matched_len]
            == windows[starts[active + 1] + matched_len]
        )
        all_equal = equal.all(axis=1)
        lcp[active] += np.where(all_equal, _COMPARED_BYTES, equal.argmin(axis=1))
        active = active[all_equal & (lcp[active] < max_lcp[active])]
    return np.minimum(lcp, max_lcp)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries, building a sparse table one level at a time."""
    minima = np.zeros(len(starts), values.dtype)
    pending = np.arange(len(starts))
    width = 1
    while len(pending):
        is_covered = ends[pending] - starts[pending] <= 2 * width
        ready = pending[is_covered]
        pending = pending[~is_covered]
        minima[ready] = np.minimum(values[starts[ready]], values[ends[ready] - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def sort_substrings(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all substrings of `length` bytes. Each text must be at least that long.

    Returns their positions in lexicographic order and a mask of whether each equals the next.
    """
    starts = distinct(
        np.concatenate([offsets[:-1], find_triggers(rolling_hashes(data), offsets)[0]])
    )
    parse_offsets = np.searchsorted(starts, offsets)
    text_ends = np.repeat(offsets[1:], np.diff(parse_offsets))
    next_starts = np.append(starts[1:], len(data))
    ends = np.minimum(next_starts + TRIGGER_BYTES, text_ends)
    raw = data.tobytes()
    phrases = [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    parse = pa.array(phrases, pa.binary()).dictionary_encode()

    dictionary, entry_offsets = flatten_binary(parse.dictionary)
    dictionary_ranks = _lexicographic_ranks(dictionary, entry_offsets, length)
    entry_starts = entry_offsets[parse.indices.to_numpy()]
    parse_ranks = _suffix_ranks(
        dictionary_ranks[entry_starts], _suffix_lengths(parse_offsets), 1, length
    )
    parse_order = np.argsort(parse_ranks)
    inverse_order = np.append(np.argsort(parse_order), 0)
    prefix_lengths = np.minimum(text_ends - starts, length)
    parse_lcp = _common_prefix_lengths(
        data, starts[parse_order], prefix_lengths[parse_order]
    )

    counts = np.maximum(np.minimum(next_starts, text_ends - length + 1) - starts, 0)
    positions = concat_ranges(starts, counts)
    phrase_indices = np.repeat(np.arange(len(starts)), counts)
    suffix_ranks = dictionary_ranks[positions + (entry_starts - starts)[phrase_indices]]
    order = np.argsort(suffix_ranks * len(starts) + inverse_order[phrase_indices + 1])
    positions = positions[order]
    phrase_indices = phrase_indices[order]

    equals_next = ~run_start_mask(suffix_ranks[order])[1:]
    cross_phrase = np.flatnonzero(
        equals_next & (ends[phrase_indices] - positions < length)[:-1]
    )
    left = phrase_indices[cross_phrase]
    right = phrase_indices[cross_phrase + 1]
    lcp = _range_minima(parse_lcp, inverse_order[left + 1], inverse_order[right + 1])
    equals_next[cross_phrase] = (
        next_starts[left] + lcp >= positions[cross_phrase] + length
    )
    return positions, equals_next
