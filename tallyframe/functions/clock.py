"""UTC-aligned time bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp_column: str, bucket_seconds: int) -> Column:
    """Return the number of whole `bucket_seconds` intervals between the epoch and a timestamp."""
    return F.expr(f"floor(unix_seconds({timestamp_column}) / {bucket_seconds})")
