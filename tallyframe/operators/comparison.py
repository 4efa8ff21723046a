"""Compare the two rounds of an election by region and choice.

Facts are aggregated once, to one row per region and choice with columns for both rounds. Tallies,
shares, swings and the scorecard all derive from that table, so the rounds are never joined and raw
facts are never shuffled: Spark partially aggregates them in the scan stage.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.ratios import published_percent
from tallyframe.operators.ballots import cast_to_integers
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.schema import BOTH_ROUNDS, MUNICIPALITY_KEY, SECTION_KEY, STATE_KEY
from tallyframe.workspace import materialize

VOTE_SWING_COLUMNS = ("votes_1t", "votes_2t", "votes_diff")
SHARE_SWING_COLUMNS = ("pct_1t", "pct_2t", "pct_diff")
SCORECARD_COLUMNS = (
    "votes_1t",
    "votes_2t",
    "pct_1t",
    "pct_2t",
    "pct_diff",
    "votes_diff",
)


@dataclass(frozen=True)
class Contest:
    """Configuration for interpreting a fact table as a two-round election.

    region: columns that identify a region, within which shares sum to 100.
    choice: columns that identify a choice.
    round_values: the integers in `round_column` for the first and second rounds.
    vote_type: data type of the published vote sums; a sum that overflows becomes null.
    few_regions: whether the region count is bounded, so that a choice's rows fit in one task.
    regional_finalists: whether each region has its own runoff instead of a shared one.
    """

    region: tuple[str, ...]
    choice: tuple[str, ...] = ("nm_votavel",)
    round_column: str = "nr_turno"
    round_values: tuple[int, int] = BOTH_ROUNDS
    vote_column: str = "qt_votos"
    vote_type: str = "int"
    few_regions: bool = False
    regional_finalists: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that identify a result row."""
        return (*self.region, *self.choice)


BY_STATE = Contest(STATE_KEY, few_regions=True)
BY_MUNICIPALITY = Contest(MUNICIPALITY_KEY)
BY_SECTION = Contest(SECTION_KEY)
STATE_RUNOFFS = Contest(STATE_KEY, regional_finalists=True)


def _not_null_predicate(columns: tuple[str, ...]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _round_tally_predicate(round_no: int) -> str:
    """Return the SQL filter for a tally: runoff choices in round 1, or all choices in round 2."""
    if round_no not in BOTH_ROUNDS:
        raise ValueError(f"the round must be 1 or 2, not {round_no!r}")
    return "rows_1t > 0 AND in_runoff" if round_no == 1 else "rows_2t > 0"


def aggregate_round_totals(facts: DataFrame, contest: Contest = BY_STATE) -> DataFrame:
    """Count rows and sum votes per region, choice and round. Supports streaming DataFrames."""
    typed = cast_to_integers(facts, [contest.round_column, contest.vote_column])
    totals = [
        F.expr(
            f"{agg_expr} FILTER (WHERE {contest.round_column} = {value}) AS {prefix}_{n}t"
        )
        for prefix, agg_expr in (
            ("rows", "count(*)"),
            ("sum", f"sum({contest.vote_column})"),
        )
        for n, value in zip(BOTH_ROUNDS, contest.round_values)
    ]
    is_valid_round = F.col(contest.round_column).isin(*contest.round_values)
    return typed.filter(is_valid_round).groupBy(*contest.keys).agg(*totals)


def _with_measures(flagged_totals: DataFrame, contest: Contest) -> DataFrame:
    """Add the published vote, share and difference columns. Spark prunes any that are unused."""
    region_window = f"OVER (PARTITION BY {', '.join(contest.region)})"
    votes = {
        "votes_1t": F.expr(f"try_cast(sum_1t AS {contest.vote_type})"),
        "votes_2t": F.expr(f"try_cast(sum_2t AS {contest.vote_type})"),
    }
    shares = {
        "pct_1t": published_percent(
            "votes_1t", f"sum(if(in_runoff, sum_1t, NULL)) {region_window}"
        ),
        "pct_2t": published_percent("votes_2t", f"sum(sum_2t) {region_window}"),
    }
    differences = {
        "pct_diff": F.expr("pct_2t - pct_1t"),
        "votes_diff": F.expr("try_subtract(votes_2t, votes_1t)"),
    }
    return (
        flagged_totals.withColumns(votes).withColumns(shares).withColumns(differences)
    )


@dataclass(frozen=True)
class RoundComparison:
    """The results of a contest, all derived from a single `measures` DataFrame.

    A runoff choice has a non-null name and at least one row in round 2. This covers the finalists,
    blank votes and void votes.
    """

    measures: DataFrame
    contest: Contest

    @classmethod
    def of(cls, facts: DataFrame, contest: Contest = BY_STATE) -> "RoundComparison":
        """Build a comparison from a fact table, whose round and vote columns may be strings."""
        totals = aggregate_round_totals(facts, contest)
        if contest.few_regions or contest.regional_finalists:
            return cls.of_totals(totals, contest)
        # A finalist has a row in every region, too many for one window partition, so find the few
        # finalist names with a second, column-pruned scan.
        finalists = broadcast_if_small(
            cast_to_integers(facts, [contest.round_column])
            .filter(f"{contest.round_column} = {contest.round_values[1]}")
            .selectExpr(*contest.choice, "true AS in_runoff")
            .distinct()
        )
        flagged = totals.join(finalists, list(contest.choice), "left").fillna(
            {"in_runoff": False}
        )
        return cls(_with_measures(flagged, contest), contest)

    @classmethod
    def of_totals(
        cls, totals: DataFrame, contest: Contest = BY_STATE
    ) -> "RoundComparison":
        """Build a comparison from the output of `aggregate_round_totals`.

        Intended for contests with few regions or regional finalists.
        """
        runoff_row_count = F.col("rows_2t")
        if not contest.regional_finalists:
            runoff_row_count = F.max(runoff_row_count).over(
                Window.partitionBy(*contest.choice)
            )
        flagged = totals.withColumn(
            "in_runoff",
            F.expr(_not_null_predicate(contest.choice)) & (runoff_row_count > 0),
        )
        return cls(_with_measures(flagged, contest), contest)

    def materialized(self) -> "RoundComparison":
        """Return a copy with `measures` materialized, so later results do not rescan the facts."""
        return replace(self, measures=materialize(self.measures))

    def over_whole_field(self) -> "RoundComparison":
        """Return a copy whose round 1 tallies and shares include eliminated and null choices."""
        all_choices = self.measures.withColumn("in_runoff", F.lit(True))
        return replace(self, measures=_with_measures(all_choices, self.contest))

    def runoff_choices(self) -> DataFrame:
        """Return the distinct choices in round 2, including null if present."""
        return (
            self.measures.filter(_round_tally_predicate(2))
            .select(*self.contest.choice)
            .distinct()
        )

    def tally(self, round_no: int) -> DataFrame:
        """Return one round's votes per region and choice. Round 1 includes only runoff choices."""
        return self._result(_round_tally_predicate(round_no), f"votes_{round_no}t")

    def share(self, round_no: int) -> DataFrame:
        """Return a round's tally as percentages of each region's total, excluding null regions."""
        condition = f"{_round_tally_predicate(round_no)} AND {_not_null_predicate(self.contest.region)}"
        return self._result(condition, f"pct_{round_no}t")

    def vote_swing(self) -> DataFrame:
        """Return the change in votes for each region and choice present in both rounds."""
        return self._in_both_rounds(*VOTE_SWING_COLUMNS)

    def share_swing(self) -> DataFrame:
        """Return the percentage-point change for each region and choice present in both rounds."""
        return self._in_both_rounds(*SHARE_SWING_COLUMNS)

    def scorecard(self) -> DataFrame:
        """Return votes, shares and their differences between rounds.

        Region-choice pairs missing from either round contribute only to the totals.
        """
        return self._in_both_rounds(*SCORECARD_COLUMNS)

    def ranked_share_swing(self) -> DataFrame:
        """Return the share swing in descending order, with nulls last and ties broken by key."""
        return self.share_swing().orderBy(*self._by_gain())

    def largest_gains(self, count: int) -> DataFrame:
        """Return the top `count` rows by share swing, ranked from 1."""
        rank_no = F.row_number().over(Window.orderBy(*self._by_gain()))
        return (
            self.ranked_share_swing().limit(count).select(rank_no.alias("rank_no"), "*")
        )

    def region_totals(self) -> DataFrame:
        """Return each region's share denominators and the round 1 votes excluded from them."""
        agg_exprs = {
            "runoff_votes_1t": "sum(sum_1t) FILTER (WHERE in_runoff)",
            "eliminated_votes_1t": "sum(sum_1t) FILTER (WHERE NOT in_runoff)",
            "total_votes_2t": "sum(sum_2t)",
            "eliminated_choices": f"count_if(NOT in_runoff AND {_not_null_predicate(self.contest.choice)})",
        }
        return self.measures.groupBy(*self.contest.region).agg(
            *(
                F.expr(f"coalesce({agg_expr}, 0) AS {name}")
                for name, agg_expr in agg_exprs.items()
            )
        )

    def one_round_only(self) -> DataFrame:
        """Return each region's runoff choices found in only one round, which the scorecard omits."""
        first_round, second_round = self.contest.round_values
        return self._result(
            f"in_runoff AND (rows_1t = 0 OR rows_2t = 0) AND {_not_null_predicate(self.contest.region)}",
            f"if(rows_1t > 0, {first_round}, {second_round}) AS {self.contest.round_column}",
            "rows_1t + rows_2t AS row_count",
            "coalesce(sum_1t, sum_2t) AS votes",
        )

    def _result(self, condition: str, *columns: str) -> DataFrame:
        return self.measures.filter(condition).selectExpr(*self.contest.keys, *columns)

    def _in_both_rounds(self, *columns: str) -> DataFrame:
        condition = (
            f"rows_1t > 0 AND rows_2t > 0 AND {_not_null_predicate(self.contest.keys)}"
        )
        return self._result(condition, *columns)

    def _by_gain(self) -> list[Column | str]:
        return [F.desc_nulls_last("pct_diff"), *self.contest.keys]
