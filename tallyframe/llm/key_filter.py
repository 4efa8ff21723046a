"""A size-bounded Bloom filter for dropping non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.sharing import share

# Caps the filter at 16 MB. Excess keys cause more false positives, which the subsequent join drops.
_MAX_WORDS = 2**21
# A key's low bits select one 64-bit word, and each shift selects a bit to set in that word.
_SHIFTS = (40, 46, 52, 58)


def _bit_mask_sql(key_col: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(({key_col} >> {shift}) & 63))" for shift in _SHIFTS
    )


def _build_filter_words(keys_df: DataFrame, num_words: int) -> DataFrame:
    by_word = keys_df.toDF("key").groupBy(F.expr(f"key & {num_words - 1} AS word_no"))
    return by_word.agg(F.expr(f"bit_or({_bit_mask_sql('key')}) AS bits"))


def apply_bloom_filter(df: DataFrame, key_col: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose 64-bit hash `key_col` may be in the single-column `keys_df`.

    `df` is not shuffled.
    """
    filter_df = F.broadcast(_build_filter_words(keys_df, _MAX_WORDS))
    condition = F.expr(
        f"word_no = ({key_col} & {_MAX_WORDS - 1}) AND (({_bit_mask_sql(key_col)}) & ~bits) = 0"
    )
    return df.join(filter_df, condition, "left_semi")


@dataclass(frozen=True)
class BloomFilter:
    """A NumPy-backed version of the filter, for hashes computed inside Python tasks."""

    words: np.ndarray

    @classmethod
    def broadcast(cls, keys_df: DataFrame) -> Broadcast:
        """Build and broadcast a filter from a single-column DataFrame, which is scanned twice."""
        num_words = min(1 << keys_df.count().bit_length(), _MAX_WORDS)
        nonzero_words = _build_filter_words(keys_df, num_words).toArrow()
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["word_no"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return share(keys_df.sparkSession, cls(words))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask, where False means the key is definitely absent."""
        masks = np.bitwise_or.reduce([1 << (keys >> shift & 63) for shift in _SHIFTS])
        return self.words[keys & len(self.words) - 1] & masks == masks
