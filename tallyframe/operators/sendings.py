"""Detect retransmitted bulletins and deduplicate them by keeping the latest transmission."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import as_utc_time
from tallyframe.operators.ballots import select_ballots
from tallyframe.operators.skew import aggregate_high_cardinality, broadcast_if_small
from tallyframe.schema import BULLETIN_KEY, BULLETIN_LINE_KEY, SECTION_KEY
from tallyframe.workspace import materialize


def select_valid_lines(rows: DataFrame) -> DataFrame:
    """Return typed rows with a valid section, round, office, ballot number and vote count."""
    return select_ballots(
        rows,
        present=[*SECTION_KEY, "nr_votavel"],
        non_negative=["cd_cargo_pergunta", "nr_turno", "qt_votos"],
    )


def with_arrival_times(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add `received_at`, parsing each distinct timestamp only once.

    The number of distinct timestamps is bounded by the time range. They are read from `source` if
    given, which can be any table that contains them all and is cheaper to scan.
    """
    raw_timestamps = (
        (rows if source is None else source).select("dt_bu_recebido").distinct()
    )
    timestamps = broadcast_if_small(
        raw_timestamps.withColumn("received_at", as_utc_time("dt_bu_recebido"))
    )
    return rows.join(timestamps, "dt_bu_recebido", "left")


def find_retransmitted_bulletins(lines: DataFrame) -> DataFrame:
    """Return bulletins with multiple arrival times, along with their `first_at` and `last_at`."""
    # Deduplicate first so timestamps are parsed once per transmission. The count below prevents
    # Spark from optimizing away the distinct.
    transmissions = lines.select(*BULLETIN_KEY, "dt_bu_recebido").distinct()
    return (
        transmissions.withColumn("received_at", as_utc_time("dt_bu_recebido"))
        .groupBy(*BULLETIN_KEY)
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("sendings"),
        )
        .filter("sendings > 1 AND last_at IS NOT NULL")
        .drop("sendings")
    )


def get_latest_transmissions(
    rows: DataFrame, transmissions: DataFrame | None = None
) -> DataFrame:
    """Return the valid lines of each bulletin's latest transmission, with `received_at`.

    The latest transmission is chosen across all offices. Rows without a timestamp are kept only if
    the whole bulletin has none. The few retransmitted bulletins are identified first, so earlier
    transmissions are filtered out during the scan.

    If given, `transmissions` is used to find retransmissions and arrival times. It must list every
    bulletin key and `dt_bu_recebido` in the output of `select_valid_lines`.
    """
    lines = select_valid_lines(rows)
    bulletins, timestamp_source = (
        (lines, rows) if transmissions is None else (transmissions, transmissions)
    )
    retransmitted = broadcast_if_small(
        find_retransmitted_bulletins(bulletins).drop("first_at")
    )
    timestamped = with_arrival_times(lines, timestamp_source).join(
        retransmitted, list(BULLETIN_KEY), "left"
    )
    return timestamped.filter("last_at IS NULL OR received_at = last_at").drop(
        "last_at"
    )


def deduplicate_bulletins(rows: DataFrame) -> DataFrame:
    """Deduplicate the lines from `get_latest_transmissions`, keeping the highest vote count."""
    transmissions = materialize(
        select_valid_lines(rows).groupBy(*BULLETIN_KEY, "dt_bu_recebido").count()
    )
    lines = get_latest_transmissions(rows, transmissions)
    max_exprs = [F.max(name).alias(name) for name in ("qt_votos", "received_at")]
    return aggregate_high_cardinality(
        lines, BULLETIN_LINE_KEY, max_exprs, unit=BULLETIN_KEY, counts=transmissions
    )
