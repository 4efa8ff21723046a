"""Candidate audits: name collisions, misspelled names and ballot numbers with no valid candidate.

Bulletin rows are aggregated by name or number first, so register joins see only distinct values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.names import normalize_name
from tallyframe.operators.ballots import select_ballots
from tallyframe.operators.spelling import fuzzy_join
from tallyframe.schema import NOMINAL
from tallyframe.workspace import materialize

MAX_NAME_EDITS = 2


def find_name_collisions(ballots_df: DataFrame) -> DataFrame:
    """Find names shared by multiple candidacies in a state, which grouping by name would merge."""
    return (
        select_ballots(
            ballots_df,
            kinds=[NOMINAL],
            present=["sg_uf", "nr_votavel", "nm_votavel"],
            non_negative=["cd_cargo_pergunta", "nr_turno", "qt_votos"],
        )
        .groupBy("sg_uf", "nm_votavel", "cd_cargo_pergunta", "nr_votavel")
        .agg(
            F.expr("sum(qt_votos) AS votes"),
            F.expr("bool_or(nr_turno = 2) AS in_round2"),
        )
        .withColumn(
            "in_runoff", F.bool_or("in_round2").over(Window.partitionBy("nm_votavel"))
        )
        .groupBy("sg_uf", "nm_votavel")
        .agg(
            F.expr("count(*) AS candidacies"),
            F.expr("sort_array(collect_set(cd_cargo_pergunta)) AS offices"),
            F.expr("sum(votes) AS votes"),
            F.expr("bool_or(in_runoff) AS in_runoff"),
        )
        .filter("candidacies > 1")
    )


def _candidates_with_area(candidates_df: DataFrame) -> DataFrame:
    """Replace `sg_uf` with an `area` join key: `[state]`, or `[]` for national candidates."""
    return candidates_df.withColumn("area", F.expr("array_compact(array(sg_uf))")).drop(
        "sg_uf"
    )


def _explode_areas(votes_df: DataFrame) -> DataFrame:
    """Explode rows into state and national areas for an equi-join with `_candidates_with_area`."""
    return votes_df.withColumn("area", F.expr("explode(array(array(sg_uf), array()))"))


def match_names(
    ballots_df: DataFrame, candidates_df: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Fuzzy-match each name missing from the register to the closest registered candidate.

    Normalized names are compared with candidates for the same office, in the same state or
    nationwide. Picks the lowest edit distance up to `max_edits`, breaking ties by smallest id.
    """
    name_key = ["cd_cargo_pergunta", "sg_uf", "nm_votavel"]
    name_counts_df = (
        select_ballots(ballots_df, kinds=[NOMINAL], present=name_key)
        .groupBy(*name_key)
        .agg(F.count("*").alias("row_count"))
    )
    is_exact_match = F.expr(
        """voted.cd_cargo_pergunta = register.cd_cargo_pergunta AND nm_votavel = ballot_name
           AND voted.sg_uf = coalesce(register.sg_uf, voted.sg_uf)"""
    )
    unmatched_df = name_counts_df.alias("voted").join(
        candidates_df.alias("register"), is_exact_match, "left_anti"
    )
    unmatched_df = materialize(
        unmatched_df.withColumn("folded", normalize_name("nm_votavel"))
    )
    register_df = _candidates_with_area(candidates_df).select(
        "cd_cargo_pergunta",
        "area",
        "candidate_id",
        normalize_name("ballot_name").alias("known"),
    )
    matches_df = fuzzy_join(
        _explode_areas(unmatched_df),
        "folded",
        materialize(register_df),
        "known",
        on=["cd_cargo_pergunta", "area"],
        max_edits=max_edits,
    )
    best_matches_df = matches_df.groupBy(*name_key).agg(
        F.expr("min(struct(distance, candidate_id)) AS best")
    )
    return unmatched_df.join(best_matches_df, name_key, "left").select(
        *name_key, "row_count", "best.candidate_id", "best.distance"
    )


def find_ineligible_votes(ballots_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Sum votes for ballot numbers that are 'unregistered' or whose candidates are 'not_valid'."""
    ballot_number_key = ("cd_cargo_pergunta", "sg_uf", "nr_votavel")
    votes_df = (
        select_ballots(
            ballots_df,
            kinds=[NOMINAL],
            present=ballot_number_key,
            non_negative=["cd_cargo_pergunta", "qt_votos"],
        )
        .groupBy(*ballot_number_key)
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(qt_votos) AS votes"))
    )
    return (
        _explode_areas(votes_df)
        .join(
            _candidates_with_area(candidates_df),
            ["cd_cargo_pergunta", "area", "nr_votavel"],
            "left",
        )
        .groupBy(*ballot_number_key, "row_count", "votes")
        .agg(
            F.expr(
                "if(count(candidate_id) = 0, 'unregistered', 'not_valid') AS finding"
            ),
            F.expr("count_if(standing = 'valid') AS valid_candidates"),
        )
        .filter("valid_candidates = 0")
        .select(*ballot_number_key, "finding", "row_count", "votes")
    )
