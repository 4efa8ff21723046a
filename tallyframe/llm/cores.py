"""Count edges within dense clusters of near-duplicate vectors without pairwise comparison.

By the triangle inequality, two points within `link_distance / 2` of the same centre share an edge.
The vectors that close to the centroid of a large inverted list form its core, and their edges are
counted by aggregation. Only pairs with a vector outside the core still need to be searched.

All functions take list assignments: a `node` with its `vector`, `copies` and `home` list, once for
each list that it probes (`is_left`) and once as a member of its home list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.skew import broadcast_if_small
from tallyframe.workspace import materialize

LIST_KEY = ["space", "list_no"]

_UNIT_VECTOR_SQL = """aggregate(vector, 0D, (norm, x) -> hypot(norm, x),
                     norm -> transform(vector, x -> x / norm))"""
# Exceeds the rounding error of a double-precision distance.
_ROUNDING_TOLERANCE = 1e-6


def compute_large_list_centroids(
    assignments: DataFrame, min_members: int
) -> DataFrame | None:
    """Return the mean unit vector (`centre`) of each list with at least `min_members`, or None."""
    members = assignments.filter("NOT is_left")
    list_sizes = members.groupBy(*LIST_KEY).count()
    large_lists = broadcast_if_small(list_sizes.filter(F.col("count") >= min_members))
    if large_lists.isEmpty():
        return None
    return broadcast_if_small(
        members.join(large_lists, LIST_KEY, "left_semi")
        .selectExpr(*LIST_KEY, f"posexplode({_UNIT_VECTOR_SQL}) AS (axis, x)")
        .groupBy(*LIST_KEY, "axis")
        .agg(F.avg("x").alias("x"))
        .groupBy(*LIST_KEY)
        .agg(F.expr("sort_array(collect_list(struct(axis, x))).x AS centre"))
    )


def _intra_core_edges(core: DataFrame) -> DataFrame:
    totals = core.groupBy(*LIST_KEY).agg(
        F.expr("sum(copies) FILTER (WHERE is_left) AS probing"),
        F.expr("sum(copies) FILTER (WHERE NOT is_left) AS stored"),
        F.expr("min(node) FILTER (WHERE NOT is_left) AS root"),
    )
    # A member also probes its own list, so `probing` counts its own copies plus all its neighbours.
    return (
        core.filter("NOT is_left OR home != list_no")
        .join(broadcast_if_small(totals), LIST_KEY)
        .selectExpr("node", "root", "if(is_left, stored, probing - copies) AS reached")
        .filter("reached > 0")
    )


def resolve_dense_cores(
    assignments: DataFrame, centroids: DataFrame, link_distance: float
) -> tuple[DataFrame, DataFrame]:
    """Return intra-core edges (`node`, `root`, rows `reached`) and the assignments left to compare.

    The remaining assignments are compared only when their `from_core` flags match: non-core probes
    are compared with all members, and core probes with non-core members only.
    """
    squared_diffs = f"zip_with({_UNIT_VECTOR_SQL}, centre, (x, c) -> (x - c) * (x - c))"
    distance = F.sqrt(
        F.expr(f"aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)")
    )
    in_core = F.col("centre").isNotNull() & (
        distance <= link_distance / 2 - _ROUNDING_TOLERANCE
    )
    flagged = (
        assignments.join(centroids, LIST_KEY, "left")
        .withColumn("in_core", in_core)
        .drop("centre")
    )
    from_core_sql = (
        "if(is_left, array(in_core), array_distinct(array(false, NOT in_core)))"
    )
    remaining = flagged.withColumn("from_core", F.explode(F.expr(from_core_sql))).drop(
        "in_core"
    )
    return (
        _intra_core_edges(
            materialize(flagged.filter("in_core").drop("vector", "code"))
        ),
        remaining,
    )
