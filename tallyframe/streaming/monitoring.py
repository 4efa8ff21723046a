"""Streaming jobs that monitor the election-night feed: latency, progress and transmission gaps."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.clock import MICROS_PER_SECOND, time_bucket
from tallyframe.operators.feed import FEED_BULLETIN_KEY
from tallyframe.operators.timelines import sessionize_spans
from tallyframe.paths import join_path
from tallyframe.schema import BOTH_ROUNDS, MUNICIPALITY_KEY, STATE_KEY
from tallyframe.sinks.commits import KeyedTable
from tallyframe.sinks.parquet import IGNORE, write_table
from tallyframe.streaming.job import StatefulJob
from tallyframe.streaming.sections import AFTER, reduce_by_section_with_state

WINDOW_MINUTES = 10
LATE_AFTER_SECONDS = 30 * 60
BURST_GAP_SECONDS = 15 * 60

# Sentinel round number that identifies a section's registry record in the state store.
_REGISTRATION = 0


class ArrivalWindows(StatefulJob):
    """Counts messages, turnout and late arrivals per federal state and `sent_at` window.

    There is no watermark, so duplicates are dropped and late messages update their window no
    matter how late they arrive. Each batch upserts only the windows that changed.
    """

    SCHEMA = """
        sg_uf STRING, window_start TIMESTAMP, messages BIGINT, turnout BIGINT,
        late_messages BIGINT"""
    input_table = "bulletin_feed"
    input_columns = (
        "message_id",
        "sg_uf",
        "sent_at",
        "received_at",
        "qt_comparecimento",
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._windows = KeyedTable(
            self._log("windows", self.SCHEMA), ["sg_uf", "window_start"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay = F.expr("unix_micros(received_at) - unix_micros(sent_at)")
        return (
            stream_df.where("sent_at IS NOT NULL")
            .dropDuplicates(["message_id"])
            .groupBy("sg_uf", F.window("sent_at", f"{WINDOW_MINUTES} minutes"))
            .agg(
                F.expr("count(*) AS messages"),
                F.expr("sum(coalesce(qt_comparecimento, 0)) AS turnout"),
                F.count_if(delay > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias(
                    "late_messages"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.upsert(
            batch_df.withColumn("window_start", F.col("window.start")), batch_id
        )

    def read(self) -> DataFrame:
        return self._windows.read()


def _get_earliest_reports(reports: pd.DataFrame) -> pd.DataFrame:
    return reports.sort_values("micros").drop_duplicates(list(FEED_BULLETIN_KEY))


class ReportingProgress(StatefulJob):
    """Tracks, per municipality and round, how many registered sections have reported.

    A snapshot of the section registry is streamed into the state store once, on the first start,
    and combined with each bulletin's earliest arrival. Progress is stored as partial aggregates
    per block of sections, so a batch recomputes only a few blocks regardless of municipality size.
    """

    SCHEMA = """
        block BIGINT, sg_uf STRING, nm_municipio STRING, nr_turno INT, section_count BIGINT,
        reported BIGINT, outstanding_voters BIGINT, last_report TIMESTAMP"""
    input_table = "bulletin_feed"
    input_columns = (*FEED_BULLETIN_KEY, "received_at")
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, sections: DataFrame) -> None:
        super().__init__(spark, folder)
        self._sections = sections.select("section_id", *MUNICIPALITY_KEY, "registered")
        self._progress = KeyedTable(self._log("progress", self.SCHEMA), ["block"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        registry_path = join_path(self.folder, "register")
        write_table(self._sections, registry_path, IGNORE)
        sections_df = self.spark.readStream.schema(self._sections.schema).parquet(
            registry_path
        )
        events_df = (
            stream_df.where(f"nr_turno IN {BOTH_ROUNDS}")
            .selectExpr(*FEED_BULLETIN_KEY, "unix_micros(received_at) AS micros")
            .unionByName(sections_df, allowMissingColumns=True)
            .fillna({"nr_turno": _REGISTRATION, "micros": 0, "registered": 0})
        )
        return reduce_by_section_with_state(
            events_df, _get_earliest_reports, whole_blocks=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def max_for_round(column: str, round_no: int) -> str:
            return f"max({column}) FILTER (WHERE nr_turno = {round_no})"

        rounds = (
            f"struct({n} nr_turno, {max_for_round('micros', n)} micros)"
            for n in BOTH_ROUNDS
        )
        block_progress_df = (
            batch_df.where(f"sign = {AFTER}")
            .groupBy("block", "section_id")
            .agg(
                *(F.max(name).alias(name) for name in MUNICIPALITY_KEY),
                F.expr(max_for_round("registered", _REGISTRATION)).alias("registered"),
                F.array(*map(F.expr, rounds)).alias("rounds"),
            )
            .where("registered IS NOT NULL")
            .selectExpr("*", "inline(rounds)")
            .groupBy("block", *MUNICIPALITY_KEY, "nr_turno")
            .agg(
                F.expr("count(*) AS section_count"),
                F.expr("count(micros) AS reported"),
                F.expr("sum(if(micros IS NULL, registered, 0)) AS outstanding_voters"),
                F.expr("timestamp_micros(max(micros)) AS last_report"),
            )
        )
        self._progress.upsert(block_progress_df, batch_id)

    def read(self) -> DataFrame:
        counts = ("section_count", "reported", "outstanding_voters")
        completed_at = "if(sum(reported) = sum(section_count), max(last_report), NULL)"
        return (
            self._progress.read()
            .groupBy(*MUNICIPALITY_KEY, "nr_turno")
            .agg(
                *(F.sum(n).alias(n) for n in counts),
                F.expr(completed_at).alias("completed_at"),
            )
        )


def _aggregate_slot_activity(sendings: pd.DataFrame) -> pd.DataFrame:
    by_slot = sendings.groupby(
        ["block", "section_id", "sg_uf", "slot"], as_index=False, sort=False
    )
    return by_slot.agg({"messages": "sum", "start": "min", "end": "max"})


class TransmissionBursts(StatefulJob):
    """Sessionizes each federal state's messages into bursts separated by inactivity gaps.

    Time is bucketed into slots as long as the maximum gap, so messages in one slot always share a
    burst. Bursts are derived from per-slot aggregates, whose size is bounded by the time range.
    A slot's sections are counted by their previous active slot: a section is new to a burst if
    that slot is outside the burst. The state store holds each section's active slots, so a late
    message adjusts these counts incrementally.
    """

    SLOT_SCHEMA = """
        sg_uf STRING, slot BIGINT, heard_before BIGINT, sections BIGINT, messages BIGINT,
        start BIGINT, end BIGINT"""
    SCHEMA = """
        sg_uf STRING, first_sent_at TIMESTAMP, last_sent_at TIMESTAMP, messages BIGINT,
        section_count BIGINT"""
    input_table = "bulletin_feed"
    input_columns = ("message_id", "section_id", "sg_uf", "sent_at")
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._slots = self._snapshots("slots", self.SLOT_SCHEMA)
        self._bursts = self._snapshots("bursts", self.SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = stream_df.dropna(subset=["sg_uf", "sent_at"]).dropDuplicates(
            ["message_id"]
        )
        transmissions_df = messages_df.select(
            "section_id",
            "sg_uf",
            time_bucket("sent_at", BURST_GAP_SECONDS).alias("slot"),
            F.expr("1L AS messages"),
            *(F.unix_micros("sent_at").alias(name) for name in ("start", "end")),
        )
        return reduce_by_section_with_state(transmissions_df, _aggregate_slot_activity)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window = Window.partitionBy("sign", "sg_uf", "section_id").orderBy("slot")
        deltas_df = batch_df.withColumn(
            "heard_before", F.lag("slot").over(window)
        ).selectExpr(
            "sg_uf", "slot", "heard_before", "sign", "sign * messages", "start", "end"
        )
        slots_df = (
            self._slots.read_last(before=batch_id)
            .union(deltas_df)
            .groupBy("sg_uf", "slot", "heard_before")
            .agg(
                F.expr("sum(sections) AS sections"),
                F.expr("sum(messages) AS messages"),
                F.expr("min(start) AS start"),
                F.expr("max(end) AS end"),
            )
            .where("sections > 0")
        )
        self._bursts.commit(
            self._merged(self._slots.commit(slots_df, batch_id)), batch_id
        )

    @staticmethod
    def _merged(slots_df: DataFrame) -> DataFrame:
        burst_key = ["sg_uf", "run_no"]
        return (
            sessionize_spans(
                slots_df,
                STATE_KEY,
                "start",
                "end",
                BURST_GAP_SECONDS * MICROS_PER_SECOND,
            )
            .withColumn("first_slot", F.min("slot").over(Window.partitionBy(burst_key)))
            .groupBy(burst_key)
            .agg(
                F.expr("timestamp_micros(min(start)) AS first_sent_at"),
                F.expr("timestamp_micros(max(end)) AS last_sent_at"),
                F.expr("sum(messages) AS messages"),
                F.expr(
                    "sum(if(heard_before >= first_slot, 0, sections)) AS section_count"
                ),
            )
        )

    def read(self) -> DataFrame:
        return self._bursts.read_last()
