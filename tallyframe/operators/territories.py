"""Cluster points of the same kind into territories (connected components) on an integer plane.

The plane is divided into grid cells small enough that all points in a cell are within the radius
of each other. Each (kind, cell) pair is one graph node with at most 24 edges, regardless of its
point count. Components are then merged per tile, with tiles 16 times wider at each level, so the
number of passes depends on the spatial extent rather than the graph diameter.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.skew import broadcast_if_small, repartition_across_cores
from tallyframe.workspace import materialize

# A tile is 2**bits cells wide. The largest size covers the full 32-bit coordinate range.
_TILE_BITS = range(8, 37, 4)
# Makes cell indices positive and keeps the boundaries of large tiles away from the origin.
_CELL_OFFSET = 0x1_5555_5555


def _get_boundary_points(points: DataFrame, id_col: str, kind_col: str) -> DataFrame:
    """Return the first and last point of each one-metre scan line, per cell and axis.

    The closest pair between two cells is always among these boundary points, whose count is
    bounded by the cell size.
    """
    both_axes = F.expr(
        """stack(2, 'x', bigint(x_m), bigint(y_m), 'y', bigint(y_m), bigint(x_m))
           AS (axis, along, line)"""
    )
    group_cols = (kind_col, "cell_x", "cell_y", "axis")
    return (
        points.select(kind_col, "cell_x", "cell_y", id_col, both_axes)
        .groupBy(*group_cols, "line")
        .agg(
            F.expr("min(along) AS low"),
            F.expr("max(along) AS high"),
            F.min(id_col).alias("id"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("min(id) AS node"),
            F.expr("collect_list(struct(line, low, high)) AS rim"),
        )
    )


def _build_cell_edges(boundaries: DataFrame, kind_col: str, radius: int) -> DataFrame:
    """Return cell pairs with points within `radius`, each with its smallest enclosing tile."""
    # The radius spans two cells. Searching only east and north visits each cell pair once.
    east_offsets = ", ".join(
        f"array({dx}, {dy})" for dx in (1, 2) for dy in range(-2, 3)
    )
    offsets_expr = f"explode(if(axis = 'x', array({east_offsets}), array(array(0, 1), array(0, 2))))"
    src_cells = boundaries.withColumn("step", F.expr(offsets_expr)).selectExpr(
        "*", "cell_x + step[0] AS far_x", "cell_y + step[1] AS far_y"
    )
    dst_cells = boundaries.selectExpr(
        kind_col,
        "axis",
        "cell_x AS far_x",
        "cell_y AS far_y",
        "node AS far_node",
        "rim AS far_rim",
    )
    squared_distance = (
        "(b.low - a.high) * (b.low - a.high) + (b.line - a.line) * (b.line - a.line)"
    )
    # Two cells share a tile if their indices differ only in the lowest `bits` bits.
    tile_cases = " ".join(
        f"""WHEN greatest(cell_x ^ far_x, cell_y ^ far_y) < {2**bits}
            THEN array({bits}, cell_x DIV {2**bits}, cell_y DIV {2**bits})"""
        for bits in _TILE_BITS
    )
    join_keys = [kind_col, "axis", "far_x", "far_y"]
    return (
        repartition_across_cores(src_cells, join_keys)
        .join(dst_cells, join_keys)
        .filter(
            f"exists(rim, a -> exists(far_rim, b -> {squared_distance} <= {radius**2}))"
        )
        .selectExpr("node", "far_node", f"CASE {tile_cases} END AS tile")
    )


def _find_tile_components(links: pa.Table) -> pa.Table:
    """Map non-root nodes to their component's smallest node, using hooking and path compression."""
    edges = np.stack([links["node"].to_numpy(), links["far_node"].to_numpy()])
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    roots = endpoints = endpoints.reshape(edges.shape)
    while (roots[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        roots = parent[endpoints]
    return pa.table({"node": nodes, "root": nodes[parent]}).filter(
        nodes != nodes[parent]
    )


def _relabel_with_roots(
    df: DataFrame, node_col: str, roots: DataFrame | None
) -> DataFrame:
    if roots is None:
        return df
    root_lookup = roots.selectExpr(f"node AS {node_col}", "root AS new_name")
    relabelled = df.join(root_lookup, node_col, "left").withColumn(
        node_col, F.coalesce("new_name", node_col)
    )
    return relabelled.drop("new_name")


def _find_connected_components(links: DataFrame) -> DataFrame | None:
    """Return the root of each non-root node, or None if there are no edges."""
    roots = None
    for (bits,) in sorted(links.selectExpr("tile[0]").distinct().collect()):
        level_edges = links.filter(f"tile[0] = {bits}")
        if roots is not None:
            level_edges = _relabel_with_roots(
                _relabel_with_roots(level_edges, "node", roots), "far_node", roots
            ).distinct()
        new_roots = level_edges.groupBy("tile").applyInArrow(
            _find_tile_components, "node BIGINT, root BIGINT"
        )
        if roots is not None:
            new_roots = _relabel_with_roots(roots, "root", new_roots).unionByName(
                new_roots
            )
        roots = materialize(new_roots)
    return roots


def with_territories(
    points: DataFrame, id_col: str, kind_col: str, radius: int
) -> DataFrame:
    """Add `territory_id` (the smallest point id in the territory) and `territory_size`.

    Points with equal `kind_col` values at most `radius` apart are connected, and each connected
    component is a territory. Points need a unique bigint id and non-null kind, `x_m` and `y_m`.
    """
    cell_size = isqrt(radius**2 // 2) + 1
    cell_keys = [kind_col, "cell_x", "cell_y"]
    binned_points = materialize(
        points.selectExpr(
            "*",
            *(
                f"floor({axis}_m / {cell_size}) + {_CELL_OFFSET} AS cell_{axis}"
                for axis in "xy"
            ),
        )
    )
    edges = materialize(
        _build_cell_edges(
            _get_boundary_points(binned_points, id_col, kind_col), kind_col, radius
        )
    )
    cells = binned_points.groupBy(*cell_keys).agg(
        F.min(id_col).alias("territory_id"), F.count("*").alias("points")
    )
    cells = _relabel_with_roots(
        cells, "territory_id", _find_connected_components(edges)
    )
    sizes = cells.groupBy("territory_id").agg(F.sum("points").alias("territory_size"))
    territories = broadcast_if_small(
        cells.join(broadcast_if_small(sizes), "territory_id")
    )
    return binned_points.join(territories, cell_keys).select(
        *points.columns, "territory_id", "territory_size"
    )
