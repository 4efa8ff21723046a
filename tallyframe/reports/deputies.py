"""Reports on the proportional races for federal and state deputy.

The number of parties, candidates and seats does not grow with data volume, so windows over them
stay small. No step collects all of a candidate's municipalities or sections in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.ratios import percent
from tallyframe.operators.ballots import select_ballots
from tallyframe.operators.ranking import top_per_group
from tallyframe.operators.similarity import compute_cosine_similarities
from tallyframe.operators.skew import with_shards
from tallyframe.schema import (
    DEPUTY_OFFICES,
    FEDERAL_DEPUTY,
    NOMINAL,
    PARTY_LIST,
    SECTION_KEY,
    STATE_KEY,
)

RACE_KEY = ("sg_uf", "cd_cargo_pergunta")
CANDIDATE_KEY = (*RACE_KEY, "nr_votavel")
ENTRIES_PER_SHARD = 250_000


def select_deputy_votes(
    rows: DataFrame,
    required_cols: Sequence[str],
    vote_types: Sequence[str] = (NOMINAL,),
) -> DataFrame:
    """Select typed round-1 deputy rows with positive votes and values in all `required_cols`."""
    return select_ballots(
        rows,
        offices=DEPUTY_OFFICES,
        rounds=[1],
        kinds=vote_types,
        present=required_cols,
        positive=["qt_votos"],
    )


def compute_party_shares(rows: DataFrame) -> DataFrame:
    """Compute each party's votes, share and rank per municipality and race.

    Also returns the effective number of parties: 1 over the sum of their squared vote fractions.
    """
    contest_key = ("sg_uf", "nm_municipio", "cd_cargo_pergunta")
    contest_window = Window.partitionBy(*contest_key)
    return (
        select_deputy_votes(
            rows, ["sg_uf", "nm_municipio", "nr_partido"], [NOMINAL, PARTY_LIST]
        )
        .groupBy(*contest_key, "nr_partido")
        .agg(F.sum("qt_votos").alias("votes"))
        .withColumn("total", F.sum("votes").over(contest_window))
        .select(
            "*",
            percent("votes", "total").alias("pct"),
            F.rank().over(contest_window.orderBy(F.desc("votes"))).alias("rank_no"),
            (1 / F.expr("sum(pow(votes / total, 2))").over(contest_window)).alias(
                "effective_parties"
            ),
        )
        .drop("total")
    )


def allocate_seats(rows: DataFrame, federal_units: DataFrame) -> DataFrame:
    """Allocate each race's seats to parties by the D'Hondt method, then to candidates by votes.

    Ties go to the party with more votes, then the lower party number. There is no electoral
    threshold, and a seat's candidate is null if its party has more seats than candidates.
    """
    candidate_list = F.expr(
        "collect_list(struct(-own_votes, nr_votavel)) FILTER (WHERE own_votes > 0)"
    )
    parties = (
        select_deputy_votes(
            rows, ["sg_uf", "nr_partido", "nr_votavel"], [NOMINAL, PARTY_LIST]
        )
        .groupBy(*CANDIDATE_KEY, "nr_partido")
        .agg(
            F.expr("sum(qt_votos) AS votes"),
            F.expr(f"sum(if(ds_tipo_votavel = '{NOMINAL}', qt_votos, 0)) AS own_votes"),
        )
        .groupBy(*RACE_KEY, "nr_partido")
        .agg(
            F.sum("votes").alias("party_votes"),
            F.sort_array(candidate_list).alias("line_up"),
        )
    )
    seats = F.expr(
        f"if(cd_cargo_pergunta = {FEDERAL_DEPUTY}, federal_seats, state_seats)"
    )
    # Compare integer and fractional parts separately to keep the order exact for any vote count.
    quotient_window = Window.partitionBy(*RACE_KEY).orderBy(
        F.expr("party_votes DIV divisor").desc(),
        F.expr("mod(party_votes, divisor) / divisor").desc(),
        F.desc("party_votes"),
        "nr_partido",
    )
    return (
        parties.join(federal_units, "sg_uf")
        .withColumn("seats", seats)
        .filter("seats > 0")
        .withColumn("divisor", F.expr("explode(sequence(1, seats))"))
        .withColumn("nr_votavel", F.expr("get(line_up, divisor - 1).nr_votavel"))
        .withColumn("seat_no", F.row_number().over(quotient_window))
        .filter("seat_no <= seats")
        .select(*RACE_KEY, "seat_no", "nr_partido", "party_votes", "nr_votavel")
    )


def compute_vote_concentration(rows: DataFrame) -> DataFrame:
    """Measure how concentrated each candidate's votes are across municipalities.

    Municipalities with the same vote count for a candidate are grouped into one `level`. A total
    of v votes has at most sqrt(2v) levels, which bounds the size of the sort.
    """
    candidate_window = Window.partitionBy(*CANDIDATE_KEY)
    higher_levels_window = candidate_window.orderBy(F.desc("level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    level_votes = F.expr("sum(level * places)")
    # Municipalities needed at this level, after all higher levels, for half the votes (rounded up).
    needed_for_half = "(total - 2 * coalesce(above, 0) + 2 * level - 1) DIV (2 * level)"
    return (
        select_deputy_votes(rows, ["sg_uf", "nm_municipio", "nr_votavel"])
        .groupBy(*CANDIDATE_KEY, "nm_municipio")
        .agg(F.sum("qt_votos").alias("level"))
        .groupBy(*CANDIDATE_KEY, "level")
        .agg(F.expr("count(*) AS places"), F.expr("min(nm_municipio) AS first_name"))
        .withColumn("above", level_votes.over(higher_levels_window))
        .withColumn("total", level_votes.over(candidate_window))
        .groupBy(*CANDIDATE_KEY)
        .agg(
            F.expr("max(total) AS votes"),
            F.expr("sum(places) AS municipality_count"),
            F.expr("max_by(first_name, level) AS top_municipality"),
            percent("max(level)", "max(total)").alias("top_pct"),
            F.expr("sum(places * pow(level / total, 2)) AS concentration"),
            F.expr(
                f"sum(least(places, greatest({needed_for_half}, 0))) AS municipalities_for_half"
            ),
        )
    )


def compute_pair_affinity(
    rows: DataFrame, top_n: int = 3, entries_per_shard: int = ENTRIES_PER_SHARD
) -> DataFrame:
    """Find the `top_n` most similar state deputy candidates for each federal deputy candidate.

    Uses the cosine similarity of the two candidates' full vectors of votes per section.
    """
    votes = select_deputy_votes(rows, [*SECTION_KEY, "nr_votavel"])
    entries = (
        votes.groupBy(*CANDIDATE_KEY, "nr_zona", "nr_secao")
        .agg(F.sum("qt_votos").alias("votes"))
        .selectExpr(
            "sg_uf",
            f"cd_cargo_pergunta = {FEDERAL_DEPUTY} AS is_left",
            "nr_votavel AS vector",
            "concat(length(nr_zona), ':', nr_zona, nr_secao) AS coordinate",
            "double(votes) AS value",
        )
    )
    sharded = with_shards(
        entries, STATE_KEY, ["coordinate"], entries_per_shard, sized_by=votes
    )
    # Round so that floating-point summation error does not affect tie-breaking.
    sort_order = [F.round("similarity", 9).desc(), "right"]
    top_pairs = top_per_group(
        compute_cosine_similarities(sharded, STATE_KEY),
        ["sg_uf", "left"],
        sort_order,
        top_n,
    )
    return top_pairs.selectExpr(
        "sg_uf",
        "`left` AS federal_number",
        "rank_no",
        "`right` AS state_number",
        "shared AS shared_sections",
        "similarity",
    )
