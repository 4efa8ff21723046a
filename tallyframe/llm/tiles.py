"""Tiled pairwise comparison of a group's left and right rows, with bounded task size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.skew import broadcast_if_small, repartition_across_cores


def compare_in_tiles(
    rows: DataFrame,
    group: Sequence[str],
    load: Column,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to tiles that cover each left-right pair in a group exactly once.

    `rows` must have a bigint `node` and a boolean `is_left`, and is read twice. Each side of a
    group is hash-partitioned into blocks whose `load` sums to about 1, and a tile pairs one left
    block with one right block. Most groups fit in a single tile; a one-sided group has none.
    """
    block_counts = rows.groupBy(*group).agg(
        F.ceil(F.sum(F.when(F.col("is_left"), load))).alias("lefts"),
        F.ceil(F.sum(F.when(~F.col("is_left"), load))).alias("rights"),
    )
    tiled = (
        rows.join(
            broadcast_if_small(block_counts.filter("lefts > 0 AND rights > 0")),
            list(group),
        )
        .withColumn("own", F.expr("pmod(xxhash64(node), if(is_left, lefts, rights))"))
        .withColumn(
            "other", F.expr("explode(sequence(0L, if(is_left, rights, lefts) - 1))")
        )
        .withColumn(
            "tile", F.expr("if(is_left, own * rights + other, other * rights + own)")
        )
        .select(*rows.columns, "tile")
    )
    tile_keys = [*group, "tile"]
    return (
        repartition_across_cores(tiled, tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda table: compare(table), schema)
    )
