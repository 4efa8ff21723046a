"""Streaming vote tallies from the election-night feed, using the latest message per bulletin."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ballots import aggregate_per_round
from tallyframe.operators.feed import (
    FEED_BULLETIN_KEY,
    MESSAGE_ORDER,
    filter_valid_entries,
)
from tallyframe.schema import BOTH_ROUNDS
from tallyframe.sinks.commits import KeyedTable
from tallyframe.streaming.job import StatefulJob
from tallyframe.streaming.sections import reduce_by_section_with_state

_ENTRIES_TYPE = "ARRAY<STRUCT<nr_votavel: STRING, qt_votos: INT>>"


def _deduplicate_messages(messages: pd.DataFrame) -> pd.DataFrame:
    sorted_messages = messages.sort_values(list(MESSAGE_ORDER))
    return sorted_messages.drop_duplicates(list(FEED_BULLETIN_KEY), keep="last")


class LiveTally(StatefulJob):
    """Maintains vote and reporting section counts per federal state, round and ballot number.

    The state store holds the latest message for each bulletin. Each batch updates the previous
    tally by adding new messages and subtracting superseded ones, without reading any other data.
    """

    SCHEMA = "sg_uf STRING, nr_turno INT, nr_votavel STRING, votes BIGINT, section_count BIGINT"
    input_table = "bulletin_feed"
    input_columns = (*FEED_BULLETIN_KEY, *MESSAGE_ORDER, "sg_uf", "entries")
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._tally = self._snapshots("tally", self.SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = stream_df.withColumn(
            "entries", F.to_json(filter_valid_entries("entries"))
        )
        return reduce_by_section_with_state(messages_df, _deduplicate_messages)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Count each section once per ballot number, on that number's first entry.
        is_first_entry = (
            "array_position(entries.nr_votavel, entry.nr_votavel) = entry_no + 1"
        )
        deltas_df = (
            batch_df.withColumn("entries", F.from_json("entries", _ENTRIES_TYPE))
            .selectExpr("*", "posexplode(entries) AS (entry_no, entry)")
            .selectExpr(
                "sg_uf",
                "nr_turno",
                "entry.nr_votavel",
                "sign * entry.qt_votos AS votes",
                f"if({is_first_entry}, sign, 0L) AS section_count",
            )
        )
        tally_df = (
            self._tally.read_last(before=batch_id)
            .unionByName(deltas_df)
            .groupBy("sg_uf", "nr_turno", "nr_votavel")
            .agg(
                F.sum("votes").alias("votes"),
                F.sum("section_count").alias("section_count"),
            )
        )
        self._tally.commit(tally_df.where("section_count > 0"), batch_id)

    def read(self) -> DataFrame:
        return self._tally.read_last()


class RoundPairs(StatefulJob):
    """Pairs each section's latest messages from both rounds to compute the swing per ballot number.

    The state store holds one message per section and round, with no expiry. Each batch upserts only
    the affected sections that have both rounds. Each of these also gets a tombstone row with a null
    ballot number, so its earlier pairs are removed even if a resent bulletin leaves it with none.
    """

    SCHEMA = """
        section_id BIGINT, nr_votavel STRING, votes_1t BIGINT, votes_2t BIGINT, votes_diff BIGINT,
        paired_at TIMESTAMP"""
    input_table = "bulletin_feed"
    input_columns = (*FEED_BULLETIN_KEY, *MESSAGE_ORDER, "received_at", "entries")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._pairs = KeyedTable(self._log("pairs", self.SCHEMA), ["section_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        message = F.struct(*MESSAGE_ORDER, "received_at", "entries")
        latest_aggs = [
            F.max(F.when(F.col("nr_turno") == n, message)).alias(f"round{n}")
            for n in BOTH_ROUNDS
        ]
        return (
            stream_df.where(f"nr_turno IN {BOTH_ROUNDS}")
            .groupBy("section_id")
            .agg(*latest_aggs)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        pairs_df = (
            batch_df.where("round1 IS NOT NULL AND round2 IS NOT NULL")
            .selectExpr(
                "section_id",
                "greatest(round1.received_at, round2.received_at) AS paired_at",
                "stack(3, 1, round1.entries, 2, round2.entries, NULL, NULL) AS (nr_turno, entries)",
            )
            .select("*", F.inline_outer(filter_valid_entries("entries")))
            .groupBy("section_id", "paired_at", "nr_votavel")
            .agg(*aggregate_per_round("sum(qt_votos)", "votes"))
            .withColumn("votes_diff", F.col("votes_2t") - F.col("votes_1t"))
            .where("votes_diff IS NOT NULL OR nr_votavel IS NULL")
        )
        self._pairs.upsert(pairs_df, batch_id)

    def read(self) -> DataFrame:
        return self._pairs.read().where("nr_votavel IS NOT NULL")
