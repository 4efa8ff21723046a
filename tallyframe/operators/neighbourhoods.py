"""Sum measures within a fixed radius of each point, using planar integer coordinates.

Points with the same coordinates are aggregated into a location, and locations into square grid
cells that store their totals. Dense cells are recursively split into sixteen child cells. Each
location probes the nine top-level cells around it, adds the totals of everything fully inside its
search circle, and descends only into partially covered cells. The cost per location scales with
the circle's circumference rather than its area.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.skew import broadcast_if_small, salted_join, split_hot_groups
from tallyframe.workspace import materialize

MAX_LOCATIONS_PER_CELL = 64
MAX_PROBES_PER_TASK = 20_000

_CELL_KEY = ["patch_x", "patch_y"]
_SPLITS_PER_AXIS = 4


def _within_radius_predicate(dx: str, dy: str, radius: int) -> str:
    return f"({dx}) * ({dx}) + ({dy}) * ({dy}) <= {radius**2}"


def _cell_index_exprs(radius: int, level: int) -> list[str]:
    """Return SQL for the x and y indices of a location's cell. Level 0 cells are `radius` wide."""
    scaled = (f"{axis} * {_SPLITS_PER_AXIS**level}" for axis in ("x_m", "y_m"))
    return [
        f"({position} - pmod({position}, {radius})) DIV {radius}" for position in scaled
    ]


def _build_grid_levels(
    locations: DataFrame,
    measures: Sequence[str],
    radius: int,
    max_locations_per_cell: int,
) -> Iterator[DataFrame]:
    """Yield each level's cells with their `parts`: locations if sparse, child cells if dense."""
    bounding_box = [F.min("x_m"), F.max("x_m"), F.min("y_m"), F.max("y_m")]
    summary_columns = ["west", "east", "south", "north", *measures]
    level = 0
    while locations is not None:
        indexed = locations.withColumns(
            dict(zip(_CELL_KEY, map(F.expr, _cell_index_exprs(radius, level))))
        )
        sparse, locations = split_hot_groups(indexed, _CELL_KEY, max_locations_per_cell)
        parts = sparse.selectExpr(
            *_CELL_KEY, "NULL", "x_m", "x_m", "y_m", "y_m", *measures
        )
        level += 1
        if locations is not None:
            locations = materialize(locations)
            child_index = F.array(*map(F.expr, _cell_index_exprs(radius, level)))
            parts = (
                locations.groupBy(*_CELL_KEY, child_index)
                .agg(*bounding_box, *map(F.sum, measures))
                .union(parts)
            )
        part = F.struct(
            F.col("inner").cast("array<bigint>").alias("inner"), *summary_columns
        )
        by_cell = parts.toDF(*_CELL_KEY, "inner", *summary_columns).groupBy(_CELL_KEY)
        yield by_cell.agg(F.collect_list(part).alias("parts"))


def traverse_grid(
    locations: DataFrame,
    measures: Sequence[str],
    radius: int,
    max_probes: int = MAX_PROBES_PER_TASK,
    max_locations_per_cell: int = MAX_LOCATIONS_PER_CELL,
) -> DataFrame:
    """Return the visited cell count (`patches`) and the measure sums per location and level."""
    intersects = _within_radius_predicate(
        "greatest(p.west - x_m, x_m - p.east, 0)",
        "greatest(p.south - y_m, y_m - p.north, 0)",
        radius,
    )
    covered = _within_radius_predicate(
        "greatest(x_m - p.west, p.east - x_m)",
        "greatest(y_m - p.south, p.north - y_m)",
        radius,
    )
    probes = locations.select("x_m", "y_m")
    for name, index_expr in zip(_CELL_KEY, _cell_index_exprs(radius, 0)):
        probes = probes.withColumn(
            name, F.expr(f"explode(sequence({index_expr} - 1, {index_expr} + 1))")
        )
    level_totals = []
    for cells in _build_grid_levels(
        locations, measures, radius, max_locations_per_cell
    ):
        joined = salted_join(
            materialize(probes), cells, _CELL_KEY, ["x_m", "y_m"], max_probes
        )
        level_totals.append(
            joined.selectExpr("x_m", "y_m", "posexplode(parts) AS (part_no, p)")
            .withColumn("covered", F.expr(covered))
            .groupBy("x_m", "y_m")
            .agg(
                F.expr("count_if(part_no = 0) AS patches"),
                *(
                    F.expr(f"sum(if(covered, p.{name}, 0)) AS {name}")
                    for name in measures
                ),
            )
        )
        should_descend = f"p.inner IS NOT NULL AND {intersects} AND NOT {covered}"
        probes = (
            joined.filter("parts[0].inner IS NOT NULL")
            .selectExpr("x_m", "y_m", "explode(parts) AS p")
            .filter(should_descend)
            .selectExpr("x_m", "y_m", "p.inner[0] AS patch_x", "p.inner[1] AS patch_y")
        )
    return reduce(DataFrame.union, level_totals)


def with_radius_totals(
    points: DataFrame,
    measures: Sequence[str],
    radius: int,
    max_probes: int = MAX_PROBES_PER_TASK,
    max_locations_per_cell: int = MAX_LOCATIONS_PER_CELL,
) -> DataFrame:
    """Add `<measure>_nearby`, the sum of each integer measure over points at most `radius` away.

    The sum includes the point itself. `points` must have non-null `x_m` and `y_m`, and is scanned
    twice.
    """
    coordinates = [F.col(axis).cast("bigint").alias(axis) for axis in ("x_m", "y_m")]
    locations = materialize(
        points.groupBy(coordinates).agg(*(F.sum(n).alias(n) for n in measures))
    )
    totals = (
        traverse_grid(locations, measures, radius, max_probes, max_locations_per_cell)
        .groupBy("x_m", "y_m")
        .agg(*(F.sum(name).alias(f"{name}_nearby") for name in measures))
    )
    return points.join(broadcast_if_small(totals), ["x_m", "y_m"])
