"""Queries that backfill each streaming job from a data directory and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.tables import read_table
from tallyframe.streaming.facts import ArchiveIngest, LiveScorecard
from tallyframe.streaming.monitoring import (
    ArrivalWindows,
    ReportingProgress,
    TransmissionBursts,
)
from tallyframe.streaming.replay import replay
from tallyframe.streaming.tallies import LiveTally, RoundPairs
from tallyframe.workspace import new_scratch_path


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of landing archives and return fact counts and votes per loaded member."""
    return replay(
        ArchiveIngest(spark, new_scratch_path(spark, "archive-ingest")), data_dir
    )


def stream_runoff_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the runoff scorecard from the stream of bulletin rows."""
    return replay(
        LiveScorecard(spark, new_scratch_path(spark, "live-scorecard")), data_dir
    )


def stream_live_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the presidential tally per state, using the latest version of each bulletin."""
    return replay(LiveTally(spark, new_scratch_path(spark, "live-tally")), data_dir)


def stream_pair_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote swing between rounds per section and ballot number."""
    return replay(RoundPairs(spark, new_scratch_path(spark, "round-pairs")), data_dir)


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, turnout and late arrivals per state in ten-minute `sent_at` windows."""
    return replay(
        ArrivalWindows(spark, new_scratch_path(spark, "arrival-windows")), data_dir
    )


def stream_reporting_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's reporting progress against the section registry."""
    sections_df = read_table(spark, data_dir, "polling_sections")
    return replay(
        ReportingProgress(spark, new_scratch_path(spark, "progress"), sections_df),
        data_dir,
    )


def stream_transmission_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each state's transmissions into bursts separated by inactivity gaps."""
    return replay(
        TransmissionBursts(spark, new_scratch_path(spark, "transmission-bursts")),
        data_dir,
    )
