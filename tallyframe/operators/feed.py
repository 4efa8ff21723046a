"""Deduplicate election-night feed messages and filter their vote entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ranking import latest_per_group

FEED_BULLETIN_KEY = ("section_id", "nr_turno")
MESSAGE_ORDER = ("revision", "message_id")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message per section and round, by highest revision and then highest ID."""
    return latest_per_group(feed, FEED_BULLETIN_KEY, MESSAGE_ORDER)


def filter_valid_entries(entries_column: str) -> Column:
    """Filter a message's entries to those with a ballot number and a non-negative vote count."""
    return F.filter(
        entries_column,
        lambda entry: entry.nr_votavel.isNotNull() & (entry.qt_votos >= 0),
    )
