"""Registry of named queries and streaming jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.audits import queries as audits
from tallyframe.models import queries as models
from tallyframe.plans import queries as plans
from tallyframe.reports import queries as reports
from tallyframe.streaming import queries as streaming
from tallyframe.streaming.facts import ArchiveIngest, LiveScorecard
from tallyframe.streaming.job import StreamJob
from tallyframe.streaming.monitoring import (
    ArrivalWindows,
    ReportingProgress,
    TransmissionBursts,
)
from tallyframe.streaming.tallies import LiveTally, RoundPairs

# The public functions of the `queries` modules. Each takes a session and a folder of input tables.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, reports, audits, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "archive-ingest": ArchiveIngest,
    "scorecard": LiveScorecard,
    "live-tally": LiveTally,
    "round-pairs": RoundPairs,
    "arrival-windows": ArrivalWindows,
    "reporting-progress": ReportingProgress,
    "transmission-bursts": TransmissionBursts,
}
