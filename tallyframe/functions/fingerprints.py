"""Row hashes for detecting duplicates without shuffling wide rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.parsing import quote_identifier


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two null-safe 64-bit hashes of the given columns.

    Among a trillion distinct rows, the probability of any collision on both is about 1 in 10^15.
    """
    # Spark's hash functions skip nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    hash_inputs = ", ".join(
        f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL"
        for name in columns
    )
    return [
        F.expr(f"xxhash64({salt}, {hash_inputs}) AS fingerprint_{salt}")
        for salt in (1, 2)
    ]
