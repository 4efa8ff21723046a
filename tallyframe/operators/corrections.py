"""Select and apply the latest recount correction for each bulletin line."""

from pyspark.sql import DataFrame

from tallyframe.operators.ranking import latest_per_group
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.schema import BULLETIN_LINE_KEY


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid `correction` per bulletin line, breaking ties by highest ID.

    `correction` is a struct of issued_at, correction_id and the new vote count (null for a
    removal), so a later correction compares as greater.
    """
    valid = corrections.filter(
        "change_kind = 'remove' OR change_kind = 'set' AND qt_votos >= 0"
    )
    votes_expr = "if(change_kind = 'set', qt_votos, NULL) AS votes"
    return latest_per_group(
        valid, BULLETIN_LINE_KEY, ["issued_at", "correction_id"]
    ).selectExpr(
        *BULLETIN_LINE_KEY,
        f"struct(issued_at, correction_id, {votes_expr}) AS correction",
    )


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union typed bulletin lines with their corrected counts.

    `reported` flags original lines and `standing` flags rows still in effect. A corrected line is
    superseded by its new count, if any. Corrections are applied with a lookup join, so summing
    the lines needs no additional shuffle.
    """
    latest_corrections = broadcast_if_small(get_latest_corrections(corrections))
    reported = lines.join(
        latest_corrections, list(BULLETIN_LINE_KEY), "left"
    ).selectExpr(
        *BULLETIN_LINE_KEY,
        "qt_votos",
        "true AS reported",
        "correction IS NULL AS standing",
    )
    new_counts = latest_corrections.filter("correction.votes IS NOT NULL").selectExpr(
        *BULLETIN_LINE_KEY,
        "correction.votes AS qt_votos",
        "false AS reported",
        "true AS standing",
    )
    return reported.union(new_counts)
