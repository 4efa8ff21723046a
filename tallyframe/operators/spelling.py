"""Fuzzy join on edit distance that avoids an all-pairs comparison.

Each reference string is split into `max_edits + 1` segments. `max_edits` edits cannot affect all
of them, so any match contains one segment unchanged, near its original offset (Li, Deng, Wang and
Feng, "PASS-JOIN", VLDB 2012). An equi-join on the segments therefore finds every match, and edit
distance is computed only for those candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEGMENT_KEY = ("known_length", "piece_no", "piece")


def _with_segment_offsets(df: DataFrame, max_edits: int) -> DataFrame:
    num_segments = max_edits + 1
    return (
        df.withColumn("piece_no", F.expr(f"explode(sequence(0, {max_edits}))"))
        .withColumn(
            "piece_start", F.expr(f"int(known_length * piece_no DIV {num_segments})")
        )
        .withColumn(
            "piece_end",
            F.expr(f"int(known_length * (piece_no + 1) DIV {num_segments})"),
        )
    )


def fuzzy_join(
    probe_df: DataFrame,
    probe_col: str,
    reference_df: DataFrame,
    reference_col: str,
    on: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Inner-join rows with equal `on` keys whose strings are within `max_edits` edits.

    Adds their Levenshtein `distance`. A pair appears once for each matching segment.
    """
    segments = _with_segment_offsets(
        reference_df.withColumn("known_length", F.length(reference_col)), max_edits
    )
    segments = segments.selectExpr(
        *reference_df.columns,
        "known_length",
        "piece_no",
        f"substr({reference_col}, piece_start + 1, piece_end - piece_start) AS piece",
    )
    probe_length = F.length(probe_col)
    candidate_lengths = F.explode(
        F.sequence(
            F.greatest(probe_length - max_edits, F.lit(0)), probe_length + max_edits
        )
    )
    # At least one unchanged segment has at most `piece_no` edits before it, which bounds its shift.
    probe_segments = _with_segment_offsets(
        probe_df.withColumn("known_length", candidate_lengths), max_edits
    ).selectExpr(
        *probe_df.columns,
        "known_length",
        "piece_no",
        f"""explode(array_distinct(transform(
                sequence(greatest(piece_start - piece_no, 0), piece_start + piece_no),
                start -> substr({probe_col}, start + 1, piece_end - piece_start)))) AS piece""",
    )
    return (
        probe_segments.join(segments, [*on, *_SEGMENT_KEY])
        .drop(*_SEGMENT_KEY)
        .withColumn("distance", F.levenshtein(probe_col, reference_col))
        .filter(f"distance <= {max_edits}")
    )
