"""Running totals and sessionization over timestamps already bucketed into time slots.

Each group is processed in a single window partition, so its row count must be bounded by the
number of slots (e.g. the minutes of a vote count) rather than by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.workspace import materialize


def compute_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    slot_col: str,
    series_col: str,
    amount_col: str,
) -> DataFrame:
    """Return the sum of `amount_col` and its `running_total` per group, time slot and series.

    Each series is zero-filled for slots in which only other series in its group have data.
    """
    keys = [*group_cols, slot_col, series_col]
    slot_totals = materialize(
        df.groupBy(*keys).agg(F.sum(amount_col).alias(amount_col))
    )
    all_series = slot_totals.groupBy(*group_cols).agg(
        F.collect_set(F.struct(series_col)).alias("all_series")
    )
    zero_rows = (
        slot_totals.select(*group_cols, slot_col)
        .distinct()
        .join(all_series, list(group_cols))
        .select(
            *group_cols, slot_col, F.inline("all_series"), F.lit(0).alias(amount_col)
        )
    )
    running_window = Window.partitionBy(*group_cols, series_col).orderBy(slot_col)
    return (
        slot_totals.unionByName(zero_rows)
        .groupBy(*keys)
        .agg(F.sum(amount_col).alias(amount_col))
        .withColumn("running_total", F.sum(amount_col).over(running_window))
    )


def sessionize_spans(
    spans: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Add a session number, `run_no`, shared by spans that overlap or are within `max_gap`."""
    window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens_run", F.col(start_col) - prev_max_end > max_gap)
        .withColumn("run_no", F.count_if("opens_run").over(window))
        .drop("opens_run")
    )
