"""Vectorized tokenization of text batches, so Python code only handles the distinct words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyframe.llm.arrays import (
    to_binary_column,
    sizes_to_offsets,
    distinct,
    flatten_binary,
    offsets_to_parent_indices,
    concat_ranges,
)

_SPACE = ord(" ")
_EVERY_BYTE = [bytes([byte]) for byte in range(256)]
_IS_ALPHANUMERIC = np.array([byte.isalnum() for byte in _EVERY_BYTE])

# Translation tables that turn separators into spaces.
_WHITESPACE_TO_SPACE = b"".join(
    b" " if byte.isspace() else byte for byte in _EVERY_BYTE
)
_ALPHANUMERIC_LOWER = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower()
    for byte in _EVERY_BYTE
)
# UTF-8 lead byte and length for U+0080 to U+00BF and U+2000 to U+2FFF (punctuation and symbols).
_WIDE_SEPARATORS = {0xC2: 2, 0xE2: 3}
# Sorted, half-open code point ranges. All encode to three bytes in UTF-8.
_CJK_PUNCTUATION = (
    *(
        (0x3000, 0x3005),
        (0x3008, 0x3021),
        (0x3030, 0x3031),
        (0x30FB, 0x30FC),
        (0xFE10, 0xFE1A),
    ),
    *(
        (0xFE30, 0xFE70),
        (0xFF01, 0xFF10),
        (0xFF1A, 0xFF21),
        (0xFF3B, 0xFF41),
        (0xFF5B, 0xFF66),
    ),
)
# Thai, Lao and Tibetan; Myanmar; Khmer; kana and Han; compatibility Han; half-width kana.
_UNSPACED_SCRIPTS = (
    *((0x0E00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800)),
    *((0x3005, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFFA0)),
)
_PIECE_BYTES = 32
_PIECE_LETTERS = 3


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text `i` spans words `bounds[i]` to `bounds[i + 1]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    # Byte offsets into the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray
    text_bounds: np.ndarray

    def entries(self) -> list[bytes]:
        """Return the vocabulary as a list."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return offsets_to_parent_indices(self.bounds)

    def presences(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given a key per vocabulary entry, return the unique keys and unique (text, key) index pairs."""
        unique_keys, key_ids = np.unique(keys, return_inverse=True)
        pairs = distinct(self.owners() << 32 | key_ids[self.codes])
        return unique_keys, pairs >> 32, pairs & 0xFFFFFFFF


def _find_word_spans(
    data: np.ndarray, *splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = data != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[np.concatenate(splits)] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _dictionary_encode_words(
    word_bytes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    text_bounds: np.ndarray,
) -> Words:
    encoded = to_binary_column(
        word_bytes, sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts,
        ends,
        text_bounds,
    )


def _split(
    data: np.ndarray, text_bounds: np.ndarray, *extra_splits: np.ndarray
) -> Words:
    return _dictionary_encode_words(
        data[data != _SPACE],
        *_find_word_spans(data, text_bounds, *extra_splits),
        text_bounds,
    )


def _find_chars_in_ranges(
    data: np.ndarray, code_ranges: tuple[tuple[int, int], ...]
) -> np.ndarray:
    """Return the start offsets of three-byte UTF-8 characters in the given code point ranges."""
    offsets = np.flatnonzero(data[:-2] & 0xF0 == 0xE0)
    first, second, third = (data[offsets + i].astype(np.int32) for i in range(3))
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    in_range = np.searchsorted(np.ravel(code_ranges), code_points, "right") % 2 == 1
    return offsets[in_range & (second & 0xC0 == 0x80) & (third & 0xC0 == 0x80)]


def _translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_binary(texts)
    return np.frombuffer(bytearray(data).translate(table), np.uint8), bounds


def find_whitespace_token_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the token starts, token ends and text offsets."""
    data, bounds = _translate_bytes(texts, _WHITESPACE_TO_SPACE)
    return *_find_word_spans(data, bounds), bounds


def tokenize_on_whitespace(
    texts: pa.Array, lower: bool = True, marks: bytes = b""
) -> Words:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters by default.

    Any byte in `marks` also starts a new word when it follows an ASCII letter or digit.
    """
    data, bounds = _translate_bytes(
        texts, _WHITESPACE_TO_SPACE.lower() if lower else _WHITESPACE_TO_SPACE
    )
    mark_offsets = (np.flatnonzero(data == mark) for mark in marks)
    return _split(
        data,
        bounds,
        *(offsets[_IS_ALPHANUMERIC[data[offsets - 1]]] for offsets in mark_offsets),
    )


def _strip_punctuation(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = _translate_bytes(texts, _ALPHANUMERIC_LOWER)
    for lead_byte, length in _WIDE_SEPARATORS.items():
        offsets = np.flatnonzero(data == lead_byte)
        data.put(
            concat_ranges(offsets, np.full(len(offsets), length)), _SPACE, mode="clip"
        )
    data[_find_chars_in_ranges(data, _CJK_PUNCTUATION)[:, None] + np.arange(3)] = _SPACE
    return data, bounds


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize into runs of letters and digits, dropping punctuation."""
    return _split(*_strip_punctuation(texts))


def tokenize_word_pieces(texts: pa.Array) -> Words:
    """Tokenize into short alphanumeric word pieces that together cover every letter.

    Long words are split at character boundaries about every 32 bytes. In scripts without spaces a
    word can start anywhere, so each character starts an overlapping n-gram of up to three characters.
    """
    data, bounds = _strip_punctuation(texts)
    char_offsets = _find_chars_in_ranges(data, _UNSPACED_SCRIPTS)
    starts, ends = _find_word_spans(data, bounds, char_offsets, char_offsets + 3)

    long_words = np.flatnonzero(ends - starts > _PIECE_BYTES)
    split_counts = (ends[long_words] - starts[long_words] - 1) // _PIECE_BYTES
    word_ids = np.repeat(long_words, split_counts)
    splits = (
        starts[word_ids]
        + concat_ranges(np.ones_like(split_counts), split_counts) * _PIECE_BYTES
    )
    # Back up to a character boundary; UTF-8 allows up to three continuation bytes.
    for _ in range(3):
        splits -= data[splits] & 0xC0 == 0x80
    starts = np.insert(starts, word_ids + 1, splits)
    ends = np.insert(ends, word_ids, splits)

    ngram_ids = np.searchsorted(starts, char_offsets)
    next_offsets = np.setdiff1d(char_offsets, bounds)
    for _ in range(_PIECE_LETTERS - 1):
        ends[ngram_ids] += 3 * np.isin(ends[ngram_ids], next_offsets)
    word_bytes = data[
        concat_ranges(starts, ends - starts) if len(char_offsets) else data != _SPACE
    ]
    return _dictionary_encode_words(word_bytes, starts, ends, bounds)


def lowercase_vocabulary(words: Words) -> list[bytes]:
    """Return the vocabulary with Unicode-aware lowercasing applied."""
    return b" ".join(words.entries()).decode(errors="replace").lower().encode().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )
