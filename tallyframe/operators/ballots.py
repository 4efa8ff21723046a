"""Cast and filter raw, string-typed bulletin rows for aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import as_int
from tallyframe.schema import (
    BOTH_ROUNDS,
    COUNTERS,
    FACT_COLUMNS,
    NUMERIC_COLUMNS,
    PRESIDENT,
    SECTION_KEY,
)


def cast_to_integers(
    rows: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Cast the given columns to integers, skipping any that are missing or are not strings."""
    string_columns = {name for name, dtype in rows.dtypes if dtype == "string"}
    return rows.withColumns(
        {name: as_int(name) for name in columns if name in string_columns}
    )


def _filter_by_codes(
    rows: DataFrame, column: str, codes: Sequence[int] | None
) -> DataFrame:
    if codes is None:
        return rows
    # Every string representation of a code contains its digits. Unlike the cast, this predicate is
    # pushed down to the Parquet reader, which skips row groups whose dictionary cannot match.
    prefilter = " OR ".join(
        f"contains(string({column}), '{abs(code)}')" for code in codes
    )
    return rows.filter(prefilter or "false").filter(as_int(column).isin(*codes))


def select_ballots(
    rows: DataFrame,
    *,
    offices: Sequence[int] | None = None,
    rounds: Sequence[int] | None = None,
    kinds: Sequence[str] | None = None,
    present: Sequence[str] = (),
    positive: Sequence[str] = (),
    non_negative: Sequence[str] = (),
) -> DataFrame:
    """Cast the office, round and counter columns to integers and apply the given filters.

    `offices`, `rounds` and `kinds` list the values to keep. `present`, `positive` and
    `non_negative` name columns that must be non-null, > 0 and >= 0, respectively, after casting.
    Strings are not trimmed or normalized, and rows are not deduplicated.
    """
    filtered = _filter_by_codes(
        _filter_by_codes(rows, "cd_cargo_pergunta", offices), "nr_turno", rounds
    )
    if kinds is not None:
        filtered = filtered.filter(F.col("ds_tipo_votavel").isin(*kinds))
    conditions = [
        *(f"{name} IS NOT NULL" for name in present),
        *(f"{name} > 0" for name in positive),
        *(f"{name} >= 0" for name in non_negative),
    ]
    return cast_to_integers(filtered).filter(" AND ".join(conditions) or "true")


def to_facts(
    rows: DataFrame,
    offices: Sequence[int] | None = (PRESIDENT,),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Filter raw rows to `offices` (None for all) and select the 14 fact columns plus `carry`.

    Counters are cast to integers. Unparseable values become null, and their rows are kept.
    """
    filtered = _filter_by_codes(rows, "cd_cargo_pergunta", offices)
    return cast_to_integers(filtered.select(*FACT_COLUMNS, *carry), COUNTERS)


def select_presidential_votes(
    rows: DataFrame,
    *,
    rounds: Sequence[int] = BOTH_ROUNDS,
    kinds: Sequence[str] | None = None,
    place: Sequence[str] = SECTION_KEY,
) -> DataFrame:
    """Return typed presidential rows with positive votes and non-null ballot number and `place`."""
    return select_ballots(
        rows,
        offices=[PRESIDENT],
        rounds=rounds,
        kinds=kinds,
        present=[*place, "nr_votavel"],
        positive=["qt_votos"],
    )


def aggregate_per_round(agg_expr: str, prefix: str) -> list[Column]:
    """Build a SQL aggregate for each round, aliased as `<prefix>_1t` and `<prefix>_2t`.

    Computing both rounds as columns in a single pass avoids a join.
    """
    return [
        F.expr(f"{agg_expr} FILTER (WHERE nr_turno = {n}) AS {prefix}_{n}t")
        for n in BOTH_ROUNDS
    ]


def votes_for_leader(votes: DataFrame, round_no: int = 1) -> Column:
    """Return a column with each row's votes for the nationwide leader of `round_no`, otherwise 0.

    The leader of round 1 is called the front-runner. Ties are broken by the lowest ballot number.
    """
    leader = (
        votes.filter(f"nr_turno = {round_no}")
        .groupBy("nr_votavel")
        .agg(F.sum("qt_votos").alias("votes"))
        .selectExpr("min_by(nr_votavel, struct(-votes, nr_votavel))")
    )
    return F.when(F.col("nr_votavel") == leader.scalar(), F.col("qt_votos")).otherwise(
        0
    )


def aggregate_front_runner_by_section(
    rows: DataFrame, place: Sequence[str] = SECTION_KEY
) -> DataFrame:
    """Sum total and front-runner votes per round for each section with votes in both rounds."""
    votes = select_presidential_votes(rows, place=place)
    return (
        votes.withColumn("leader_votes", votes_for_leader(votes))
        .groupBy(*place)
        .agg(
            *aggregate_per_round("sum(leader_votes)", "leader_votes"),
            *aggregate_per_round("sum(qt_votos)", "votes"),
        )
        .filter("votes_1t IS NOT NULL AND votes_2t IS NOT NULL")
    )
