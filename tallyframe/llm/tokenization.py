"""Batch-encode texts into token ids using a `tokenizers` file."""

import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyframe.llm.arrays import sizes_to_offsets, concat_ranges
from tallyframe.llm.words import tokenize_on_whitespace

_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 2_000
# Pre-tokenization options, starting with the one that yields the fewest distinct words.
_SPLITTINGS = (
    {"lower": True, "marks": b".,"},
    {"lower": False, "marks": b".,"},
    {"lower": False},
)
# UTF-8 lead bytes of U+0300 to U+037F.
_COMBINING_ACCENT = r"[\xCC\xCD]"
_PROBE = " It's  ONE,\ttwo.\r\nAnd\v3.5,000\fÉ. e.g., www.example.com (so).., end.'s "


class Encoder:
    """Caching encoder that matches the tokenizer's output, without adding special tokens.

    A tokenizer that drops whitespace encodes each word independently, and may also ignore case and
    split off punctuation; a probe text detects which applies. Token ids are then stored per word in
    a bounded cache, so most of a corpus is encoded by lookup. Broadcast the encoder so that
    executors do not need the tokenizer file and the cache persists across tasks.
    """

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._needs_case = "|".join([_COMBINING_ACCENT, *map(re.escape, added_tokens)])
        probe = pa.array([" ".join([_PROBE, *added_tokens])], pa.binary())
        expected_ids, _ = self._encode_texts(probe)
        compatible_options = (
            s
            for s in _SPLITTINGS
            if np.array_equal(self._look_up(probe, s)[0], expected_ids)
        )
        self._splitting = next(compatible_options, None)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary column of texts into a flat array of token ids and per-text offsets."""
        if self._splitting is None:
            return self._encode_texts(texts)
        return self._look_up(texts, self._splitting)

    def _look_up(
        self, texts: pa.Array, split_options: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        words = tokenize_on_whitespace(texts, **split_options)
        # Tokenizers match added tokens and compose accents before lowercasing, so preserve case.
        if pc.match_substring_regex(words.vocabulary, self._needs_case).true_count:
            words = tokenize_on_whitespace(texts, **split_options | {"lower": False})
        slots = self._slots_of(words.vocabulary)
        starts = self._bounds[slots]
        sizes = (self._bounds[slots + 1] - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], sizes)],
            sizes_to_offsets(sizes)[words.bounds],
        )

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since common words tend to be seen first."""
        self._words = self._words[: _CACHED_WORDS // 2]
        self._bounds = self._bounds[: len(self._words) + 1]
        self._ids = self._ids[: self._bounds[-1]]

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache slots of the distinct `words`, encoding and caching any misses."""
        if len(self._words) > _CACHED_WORDS:
            self._forget_newer_half()
        input_indices = pc.index_in(self._words, words)
        slots = np.full(len(words), -1)
        slots[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        cache_misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(cache_misses))
        ids, sizes = self._encode_words(
            [w.decode(errors="replace") for w in cache_misses.to_pylist()]
        )
        self._ids = np.concatenate([self._ids, ids])
        self._bounds = np.concatenate(
            [self._bounds, self._bounds[-1] + np.cumsum(sizes)]
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        return slots

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(sizes, start + np.array(encoded.word_ids, np.int64), 1)
        return np.array(ids, "<u4"), sizes

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), sizes_to_offsets(
            [len(token_ids) for token_ids in ids]
        )
