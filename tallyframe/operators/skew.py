"""Skew handling for joins and grouped operations with hot keys.

Group sizes are measured with an extra pass over the data, so inputs should be cheap to rescan.
Group keys must not be null.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallyframe.functions.parsing import quote_identifier
from tallyframe.workspace import materialize

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_KEY = 1_000_000
ROWS_PER_TASK = 500_000
# Keys are counted in hash buckets, so memory usage is small and independent of key cardinality.
_KEY_BUCKETS = 1024
# By default, Spark streams shuffle writes up to this many partitions and buffers them above it.
_STREAMED_PARTITIONS = 200


def _field_size_expr(field: StructField) -> str:
    """Build SQL estimating a field's size in a Spark row: 8 bytes plus any variable-length data."""
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8L + coalesce(octet_length({quote_identifier(field.name)}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"8L + coalesce(octet_length(to_json({quote_identifier(field.name)})), 0)"


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    row_size_expr = " + ".join(map(_field_size_expr, rows.schema))
    return rows.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits in `BROADCAST_BYTES`.

    Knowing the size up front avoids shuffling the other side. Larger inputs use a shuffle join;
    because they are materialized, adaptive query execution (AQE) can split skewed partitions.
    """
    materialized = materialize(rows)
    return (
        F.broadcast(materialized)
        if _estimate_size_in_bytes(materialized) <= BROADCAST_BYTES
        else materialized
    )


def repartition_across_cores(
    rows: DataFrame, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Repartition by `keys` across all cores before a compute-heavy step on a small input.

    AQE sizes partitions by bytes alone and would coalesce such work into a single task. It also
    does not add tasks as the data grows, so pass `row_count` to get one per `ROWS_PER_TASK` rows.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return rows.repartition(max(min_partitions, ceil(row_count / ROWS_PER_TASK)), *keys)


def aggregate_high_cardinality(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    unit: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by high-cardinality keys, keeping task size independent of input size.

    Map-side partial aggregation would hold nearly all of a scan task's rows in memory for no gain,
    so rows are shuffled first. Hot keys are the exception, as partial aggregation does reduce them.
    An initial pass counts rows and detects hot keys by `unit`: columns that are cheap to read and
    functionally dependent on `keys`. Null keys are allowed here. To skip that pass, provide
    `counts`: any smaller table with the `unit` columns and a `count` that covers their rows.
    """
    bucket = F.pmod(F.xxhash64(*unit), _KEY_BUCKETS)
    if counts is None:
        counts = rows.select(*unit, F.lit(1).alias("count"))
    bucket_sizes = dict(counts.groupBy(bucket).sum("count").collect())
    row_count = sum(bucket_sizes.values())
    hot_buckets = [
        n
        for n, size in bucket_sizes.items()
        if size > row_count / _KEY_BUCKETS + ROWS_PER_TASK
    ]
    # Each task holds its keys twice, in the partial and final aggregates. Target half the usual
    # rows per task, unless the extra partitions would force shuffle writes to be buffered.
    effective_row_count = max(
        row_count, min(2 * row_count, _STREAMED_PARTITIONS * ROWS_PER_TASK)
    )
    # Co-locating rows with the same `unit` values improves compression.
    partition_cols = unit if set(unit) <= set(keys) else keys
    if not hot_buckets:
        return (
            repartition_across_cores(rows, partition_cols, effective_row_count)
            .groupBy(*keys)
            .agg(*aggregates)
        )
    regular_groups = repartition_across_cores(
        rows.filter(~bucket.isin(hot_buckets)), partition_cols, effective_row_count
    ).groupBy(*keys)
    hot_groups = rows.filter(bucket.isin(hot_buckets)).groupBy(*keys)
    return regular_groups.agg(*aggregates).union(hot_groups.agg(*aggregates))


def _find_hot_groups(
    rows: DataFrame, group_cols: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return groups exceeding `max_rows` with the `shards` each needs, or None if there are none."""
    shard_counts = rows.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / max_rows).alias("shards")
    )
    hot_groups = broadcast_if_small(shard_counts.filter("shards > 1"))
    return None if hot_groups.isEmpty() else hot_groups


def _assign_shards(
    rows: DataFrame,
    hot_groups: DataFrame,
    group_cols: Sequence[str],
    shard_expr: Column,
) -> DataFrame:
    with_shard_counts = rows.join(hot_groups, list(group_cols), "left").fillna(
        {"shards": 1}
    )
    return with_shard_counts.withColumn("shard", shard_expr).drop("shards")


def _hash_to_shard(unit: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*unit), "shards")


def split_hot_groups(
    rows: DataFrame, group_cols: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most `max_rows` rows and hot groups (None if there are none)."""
    hot_groups = _find_hot_groups(rows, group_cols, max_rows)
    if hot_groups is None:
        return rows, None
    return rows.join(hot_groups, list(group_cols), "left_anti"), rows.join(
        hot_groups, list(group_cols), "left_semi"
    )


def with_shards(
    rows: DataFrame,
    group_cols: Sequence[str],
    unit: Sequence[str],
    max_rows: int,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a `shard` column that splits each group into shards of about `max_rows` rows or fewer.

    Rows with the same `unit` values share a shard. Group sizes are measured on `sized_by` if given,
    which may be any cheaper table whose groups are at least as large.
    """
    hot_groups = _find_hot_groups(
        rows if sized_by is None else sized_by, group_cols, max_rows
    )
    if hot_groups is None:
        return rows.withColumn("shard", F.lit(0).cast("bigint"))
    return _assign_shards(rows, hot_groups, group_cols, _hash_to_shard(unit))


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    unit: Sequence[str],
    max_rows: int,
) -> DataFrame:
    """Inner-join, salting hot keys in `large_df` and replicating their `small_df` rows per shard."""
    hot_groups = _find_hot_groups(large_df, on, max_rows)
    if hot_groups is not None:
        large_df = _assign_shards(large_df, hot_groups, on, _hash_to_shard(unit))
        small_df = _assign_shards(
            small_df, hot_groups, on, F.expr("explode(sequence(0L, shards - 1))")
        )
        on = [*on, "shard"]
    return repartition_across_cores(large_df, on).join(small_df, list(on)).drop("shard")


def broadcast_or_salted_join(
    large_df: DataFrame, small_df: DataFrame, on: Sequence[str], unit: Sequence[str]
) -> DataFrame:
    """Inner-join by broadcast if `small_df` fits in `BROADCAST_BYTES`, otherwise by `salted_join`.

    Use this for joins followed by an aggregation on the join key, where AQE does not handle skew.
    """
    materialized = materialize(small_df)
    if _estimate_size_in_bytes(materialized) <= BROADCAST_BYTES:
        return large_df.join(F.broadcast(materialized), list(on))
    return salted_join(large_df, materialized, on, unit, ROWS_PER_KEY)
