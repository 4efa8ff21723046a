"""Geographic reports on the presidential vote: rollups, neighbour comparisons and clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.ratios import percent
from tallyframe.operators.ballots import (
    select_presidential_votes,
    select_ballots,
    votes_for_leader,
)
from tallyframe.operators.neighbourhoods import with_radius_totals
from tallyframe.operators.ranking import standings
from tallyframe.operators.territories import with_territories
from tallyframe.schema import (
    BOTH_ROUNDS,
    MUNICIPALITY_KEY,
    NOMINAL,
    PRESIDENT,
    SECTION_KEY,
)
from tallyframe.workspace import materialize

NEIGHBOUR_RADIUS_METRES = 1_000

_ROLLUP_COLUMNS = ("macro_area", "sg_uf", "nm_municipio")
_ROLLUP_LEVELS = ("nation", "area", "state", "municipality")


def compute_vote_rollup(rows: DataFrame, federal_units: DataFrame) -> DataFrame:
    """Roll up votes and shares per round and ballot number, from municipality to nation.

    States that are unknown or have no macro-area fall under 'OTHER', so every level adds up to
    the same total. The levels are rolled up from municipality sums, not from bulletin rows.
    """
    choice_key = ("nr_turno", "nr_votavel")
    region_window = f"OVER (PARTITION BY {', '.join(_ROLLUP_COLUMNS)}, nr_turno)"
    depth = F.array_size(F.array_compact(F.array(*_ROLLUP_COLUMNS)))
    return (
        select_ballots(
            rows,
            offices=[PRESIDENT],
            rounds=BOTH_ROUNDS,
            present=[*MUNICIPALITY_KEY, "nr_votavel"],
            non_negative=["qt_votos"],
        )
        .groupBy(*MUNICIPALITY_KEY, *choice_key)
        .agg(F.sum("qt_votos").alias("votes"))
        .join(federal_units, "sg_uf", "left")
        .fillna({"macro_area": "OTHER"})
        .groupingSets(
            [[*choice_key, *_ROLLUP_COLUMNS[:n]] for n in range(len(_ROLLUP_LEVELS))],
            *choice_key,
            *_ROLLUP_COLUMNS,
        )
        .agg(F.sum("votes").alias("votes"))
        .select(
            F.get(F.lit(list(_ROLLUP_LEVELS)), depth).alias("geo_level"),
            *_ROLLUP_COLUMNS,
            *choice_key,
            "votes",
            percent("votes", f"sum(votes) {region_window}").alias("pct"),
        )
    )


def _join_coordinates(results: DataFrame, sections: DataFrame) -> DataFrame:
    coordinates = sections.select(*SECTION_KEY, "section_id", "x_m", "y_m").dropna(
        subset=["x_m", "y_m"]
    )
    return results.join(coordinates, list(SECTION_KEY)).drop(*SECTION_KEY)


def compute_neighbour_gaps(
    rows: DataFrame, sections: DataFrame, radius: int = NEIGHBOUR_RADIUS_METRES
) -> DataFrame:
    """Compare the runoff winner's share in each section with its pooled neighbours in `radius`."""
    votes = select_presidential_votes(rows, rounds=[2], kinds=[NOMINAL])
    results = (
        votes.withColumn("won", votes_for_leader(votes, round_no=2))
        .groupBy(*SECTION_KEY)
        .agg(
            F.expr("sum(won) AS won"),
            F.expr("sum(qt_votos) AS votes"),
            F.expr("1 AS boxes"),
        )
    )
    points = materialize(_join_coordinates(results, sections))
    return (
        with_radius_totals(points, ["boxes", "won", "votes"], radius)
        .select(
            "section_id",
            F.expr("boxes_nearby - boxes AS neighbours"),
            percent("won", "votes").alias("own_pct"),
            percent("won_nearby - won", "votes_nearby - votes").alias("neighbour_pct"),
        )
        .selectExpr("*", "own_pct - neighbour_pct AS gap")
    )


def find_strongholds(
    rows: DataFrame, sections: DataFrame, radius: int = NEIGHBOUR_RADIUS_METRES
) -> DataFrame:
    """Assign each section to a connected component of neighbours with the same runoff leader."""
    votes = select_presidential_votes(rows, rounds=[2], kinds=[NOMINAL])
    points = _join_coordinates(
        standings(votes, SECTION_KEY).select(*SECTION_KEY, "leader"), sections
    )
    return with_territories(points, "section_id", "leader", radius).selectExpr(
        "section_id",
        "leader",
        "territory_id AS stronghold_id",
        "territory_size AS stronghold_size",
    )
