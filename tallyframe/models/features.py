"""Feature engineering for the models, with one row per section."""

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.operators.ballots import aggregate_per_round
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.schema import BOTH_ROUNDS, BULLETIN_KEY, SECTION_KEY
from tallyframe.workspace import materialize

# Reported turnout can also be wrong, so it is capped at a multiple of the observed votes. An
# imputed row is likewise capped at a multiple of its ballot number's national share.
_MAX_TURNOUT_FACTOR = 20
_MAX_SHARE_FACTOR = 3


def section_votes(votes: DataFrame) -> DataFrame:
    """Aggregate each section into maps `votes_1t` and `votes_2t`, plus `total_1t` and `total_2t`.

    A round without rows has an empty map and a null total. Maps are keyed by ballot number. Votes
    are summed per number first, so map size is bounded by the number of choices on the ballot.
    """
    map_exprs = [
        f"""map_from_entries(collect_list(struct(nr_votavel, sum_{n}t))
                             FILTER (WHERE sum_{n}t IS NOT NULL)) AS votes_{n}t"""
        for n in BOTH_ROUNDS
    ]
    total_exprs = [f"sum(sum_{n}t) AS total_{n}t" for n in BOTH_ROUNDS]
    by_number = votes.groupBy(*SECTION_KEY, "nr_votavel").agg(
        *aggregate_per_round("sum(qt_votos)", "sum")
    )
    return by_number.groupBy(*SECTION_KEY).agg(*map(F.expr, map_exprs + total_exprs))


def merge_vote_rows(votes: DataFrame, *extra_keys: str) -> DataFrame:
    """Group by bulletin and ballot number, returning summed `votes` and the maximum of each count."""
    return votes.groupBy(*BULLETIN_KEY, "nr_votavel", *extra_keys).agg(
        F.sum("qt_votos").alias("votes"),
        *(F.max(name).alias(name) for name in ("qt_votos", "qt_comparecimento")),
    )


def with_features(df: DataFrame) -> DataFrame:
    """Encode the name-to-value map `signals` as a sparse `features` vector and materialize it.

    Rows must be distinct. Every signal name gets an index, and a row stores only the signals it has.
    """
    other_cols = [name for name in df.columns if name != "signals"]
    entries = materialize(df).select(
        *other_cols, F.explode("signals").alias("signal", "value")
    )
    names = materialize(entries.select("signal").distinct())
    indexer = StringIndexer(
        inputCol="signal", outputCol="place", stringOrderType="alphabetAsc"
    )
    feature_indices = broadcast_if_small(indexer.fit(names).transform(names))
    # Spark has no SQL function to build a sparse vector, but it can parse the serialized form.
    vector_json = f"""to_json(struct(struct(0 AS type, {names.count()} AS size,
        cast(entries.place AS ARRAY<INT>) AS indices, entries.value AS values) AS vector))"""
    vector = F.from_json(F.expr(vector_json), StructType().add("vector", VectorUDT()))[
        "vector"
    ]
    return materialize(
        entries.join(feature_indices, "signal")
        .groupBy(*other_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "signal", "value"))).alias(
                "entries"
            )
        )
        .withColumn("signals", F.map_from_arrays("entries.signal", "entries.value"))
        .select(*df.columns, vector.alias("features"))
    )


@dataclass(frozen=True)
class Field:
    """Round-1 ballot numbers with their national vote share (`usual`), and the top two by votes."""

    numbers: DataFrame
    leaders: list[str]

    @classmethod
    def of(cls, votes: DataFrame) -> "Field":
        """Build the candidate field from typed presidential votes."""
        by_number = votes.filter("nr_turno = 1").groupBy("nr_votavel")
        totals = materialize(by_number.agg(F.sum("qt_votos").alias("votes")))
        national_share = F.col("votes") / totals.select(F.sum("votes")).scalar()
        top_two = totals.orderBy(F.desc("votes"), "nr_votavel").take(2)
        numbers = broadcast_if_small(
            totals.select("nr_votavel", national_share.alias("usual"))
        )
        return cls(numbers, [row.nr_votavel for row in top_two])

    def is_front_runner(self, number_col: str) -> Column:
        """Check whether a column holds the ballot number with the most round-1 votes nationwide."""
        return F.col(number_col).isin(self.leaders[:1])

    def profile_sections(
        self, merged_votes: DataFrame, *extra_aggs: Column
    ) -> DataFrame:
        """Compute `voters_1t`, the round-1 vote share profile and `extra_aggs` for each section.

        `merged_votes` comes from `merge_vote_rows`, so duplicate rows count once. A missing row
        would distort the profile, so any shortfall against turnout is imputed to the ballot numbers
        without a row, in proportion to their national shares. To keep profiles sparse, a number's
        share is its entry in `shares_1t`, if any, plus `usual_weight` times its national share.
        """
        vote_struct = "struct(nr_votavel AS number, qt_votos AS votes, usual)"
        bulletins = (
            merged_votes.join(self.numbers, "nr_votavel", "left")
            .groupBy(*SECTION_KEY)
            .agg(
                *(
                    F.expr(f"{aggregate} FILTER (WHERE nr_turno = 1) AS {name}")
                    for name, aggregate in {
                        "counts": f"collect_list({vote_struct})",
                        "found": "sum(qt_votos)",
                        "found_share": "sum(usual)",
                        "turnout": "max(qt_comparecimento)",
                    }.items()
                ),
                *extra_aggs,
            )
        )
        return _repair_bulletins(bulletins).drop(
            "counts", "found", "found_share", "turnout"
        )


def _repair_bulletins(bulletins: DataFrame) -> DataFrame:
    temp_cols = {
        "present": f"least(greatest(turnout, 0), {_MAX_TURNOUT_FACTOR} * found)",
        "absent_share": "greatest(round(1 - found_share, 12), 0d)",
        "wanted_scale": "coalesce(try_divide(greatest(present - found, 0), absent_share), 0d)",
        "scale": f"least(wanted_scale, {_MAX_SHARE_FACTOR} * present)",
        "size": "found + scale * absent_share",
    }
    for name, expr in temp_cols.items():
        bulletins = bulletins.withColumn(name, F.expr(expr))
    share_entries = (
        "transform(counts, c -> struct(c.number, (c.votes - scale * c.usual) / size))"
    )
    return bulletins.selectExpr(
        "*",
        f"map_from_entries({share_entries}) AS shares_1t",
        "coalesce(scale / size, 1d) AS usual_weight",
        "size AS voters_1t",
    ).drop(*temp_cols)


def profile_signals() -> Column:
    """Build a signals map from a `Field.profile_sections` profile, which is linear in the signals."""
    shares = F.transform_keys(
        "shares_1t", lambda number, _: F.concat(F.lit("share of "), number)
    )
    return F.map_concat(shares, F.create_map(F.lit("usual shares"), "usual_weight"))
