"""Exact medians per group, for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.skew import broadcast_if_small, split_hot_groups
from tallyframe.workspace import materialize

MAX_WINDOW_ROWS = 20_000
_SKETCH_ACCURACY = 10_000


def _with_window_median(
    rows: DataFrame, group: list[str], value: Column, name: str
) -> DataFrame:
    return rows.withColumn(name, F.median(value).over(Window.partitionBy(*group)))


def _with_clamped_median(
    rows: DataFrame, group: list[str], value: Column, name: str
) -> DataFrame:
    """Add each group's exact median, clamping the values first to reduce aggregation state.

    A quantile sketch with bounded rank error gives lower and upper bounds on the median. Clamping
    to them preserves the median but leaves only about one value in a thousand distinct, and the
    exact median stores just one count per distinct value.
    """
    margin = 3 / _SKETCH_ACCURACY
    bounds = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY)
    group_bounds = broadcast_if_small(rows.groupBy(*group).agg(bounds.alias("bracket")))
    clamped = F.least(F.greatest(value, F.col("bracket")[0]), F.col("bracket")[1])
    medians = (
        rows.join(group_bounds, group)
        .groupBy(*group)
        .agg(F.median(clamped).alias(name))
    )
    return rows.join(broadcast_if_small(medians), group)


def with_median_and_mad(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    min_rows: int = 1,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add each group's exact `median` and median absolute deviation (`mad`) of a non-null column.

    Groups with fewer than `min_rows` rows are dropped. Groups of up to `max_window_rows` rows use
    a window function. Larger ones use aggregation, to avoid moving a whole group to one partition.
    """
    keys = list(group)

    def add_statistics(
        df: DataFrame, with_median: Callable[..., DataFrame]
    ) -> DataFrame:
        rows_with_median = with_median(df, keys, F.col(value), "median")
        return with_median(
            rows_with_median, keys, F.abs(F.col(value) - F.col("median")), "mad"
        )

    small_groups, large_groups = split_hot_groups(
        materialize(rows), keys, max(max_window_rows, min_rows)
    )
    rows_with_size = small_groups.withColumn(
        "group_size", F.count("*").over(Window.partitionBy(*keys))
    )
    result = add_statistics(
        rows_with_size.filter(f"group_size >= {min_rows}"), _with_window_median
    )
    result = result.drop("group_size")
    return (
        result
        if large_groups is None
        else result.unionByName(add_statistics(large_groups, _with_clamped_median))
    )
