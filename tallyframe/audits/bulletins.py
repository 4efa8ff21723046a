"""Bulletin-level audits: consistency of totals, completeness and reconciliation with the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import as_utc_time
from tallyframe.operators.ballots import select_ballots
from tallyframe.operators.feed import (
    FEED_BULLETIN_KEY,
    filter_valid_entries,
    get_latest_messages,
)
from tallyframe.operators.sendings import (
    select_valid_lines,
    find_retransmitted_bulletins,
)
from tallyframe.operators.skew import broadcast_if_small, repartition_across_cores
from tallyframe.schema import (
    BOTH_ROUNDS,
    BULLETIN_KEY,
    BULLETIN_LINE_KEY,
    PRESIDENT,
    SECTION_KEY,
)

_BALANCE_COLUMNS = {
    "eligible": "qt_aptos",
    "turnout": "qt_comparecimento",
    "abstained": "qt_abstencoes",
}


def find_unbalanced_bulletins(ballots_df: DataFrame) -> DataFrame:
    """Return results with inconsistent vote totals or counters, per section, round and office."""
    result_key = (*BULLETIN_KEY, "cd_cargo_pergunta")
    numeric_columns = [
        "cd_cargo_pergunta",
        "nr_turno",
        "qt_votos",
        *_BALANCE_COLUMNS.values(),
    ]
    counters_vary = " OR ".join(
        f"min({counter}) < max({counter})" for counter in _BALANCE_COLUMNS.values()
    )
    return (
        select_ballots(ballots_df, present=SECTION_KEY, non_negative=numeric_columns)
        .groupBy(*result_key)
        .agg(
            F.sum("qt_votos").alias("votes"),
            *(F.max(counter).alias(name) for name, counter in _BALANCE_COLUMNS.items()),
            F.expr(counters_vary).alias("counters_vary"),
        )
        .selectExpr(
            *result_key,
            "votes",
            *_BALANCE_COLUMNS,
            "votes != turnout AS votes_off",
            "bigint(turnout) + abstained != eligible AS electorate_off",
            "counters_vary",
        )
        .filter("votes_off OR electorate_off OR counters_vary")
    )


def find_coverage_gaps(ballots_df: DataFrame, sections_df: DataFrame) -> DataFrame:
    """Find presidential bulletins that are missing or come from unregistered sections."""
    reported_df = (
        select_ballots(
            ballots_df, offices=[PRESIDENT], rounds=BOTH_ROUNDS, present=SECTION_KEY
        )
        .groupBy(*BULLETIN_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    expected_df = sections_df.withColumn(
        "nr_turno", F.explode(F.lit(list(BOTH_ROUNDS)))
    )
    return (
        expected_df.join(reported_df, list(BULLETIN_KEY), "full")
        .filter("section_id IS NULL OR row_count IS NULL")
        .selectExpr(
            *BULLETIN_KEY,
            "if(section_id IS NULL, 'unregistered', 'missing') AS gap",
            "section_id",
            "registered",
            "coalesce(row_count, 0) AS row_count",
        )
    )


def find_feed_mismatches(
    ballots_df: DataFrame, feed_df: DataFrame, sections_df: DataFrame
) -> DataFrame:
    """Find vote mismatches between registered sections' latest feed messages and bulletin rows.

    Both sides are unioned and aggregated, so the comparison takes one shuffle. Line keys are mostly
    unique, so pre-aggregating would hold nearly all of a task's rows in memory for no gain. The
    inputs are counted first to scale the partition count of the joins and the aggregation.
    """
    entry_count = feed_df.agg(F.sum(F.array_size("entries"))).first()[0] or 0
    row_count = max(ballots_df.count(), entry_count, sections_df.count())

    def repartition_sections(*keys: str) -> DataFrame:
        # A shuffle hash join holds one partition of sections per task and avoids sorting the votes.
        return repartition_across_cores(sections_df, keys, row_count).hint(
            "shuffle_hash"
        )

    line_key = (*FEED_BULLETIN_KEY, "nr_votavel")
    feed_votes_df = (
        get_latest_messages(feed_df)
        .join(repartition_sections("section_id"), "section_id", "left_semi")
        .select(*FEED_BULLETIN_KEY, F.inline(filter_valid_entries("entries")))
        .withColumnRenamed("qt_votos", "feed_votes")
    )
    file_votes_df = (
        select_ballots(
            ballots_df,
            offices=[PRESIDENT],
            present=["nr_turno", "nr_votavel"],
            non_negative=["qt_votos"],
        )
        .join(repartition_sections(*SECTION_KEY), list(SECTION_KEY))
        .selectExpr(*line_key, "qt_votos AS file_votes")
    )
    return (
        repartition_across_cores(
            feed_votes_df.unionByName(file_votes_df, allowMissingColumns=True),
            line_key,
            row_count,
        )
        .groupBy(*line_key)
        .agg(
            F.expr("sum(feed_votes) AS feed_votes"),
            F.expr("sum(file_votes) AS file_votes"),
        )
        .filter("feed_votes IS DISTINCT FROM file_votes")
        .selectExpr(
            "*", "coalesce(file_votes, 0) - coalesce(feed_votes, 0) AS difference"
        )
    )


def diff_bulletin_versions(ballots_df: DataFrame) -> DataFrame:
    """Return lines whose votes differ between a bulletin's first and last timestamped versions.

    A line missing from a version has a null count there. Duplicate lines use the maximum count.
    """
    lines_df = select_valid_lines(ballots_df)
    retransmitted_df = broadcast_if_small(
        find_retransmitted_bulletins(lines_df).filter("first_at < last_at")
    )
    return (
        lines_df.join(retransmitted_df, list(BULLETIN_KEY))
        .withColumn("received_at", as_utc_time("dt_bu_recebido"))
        .groupBy(*BULLETIN_LINE_KEY, "first_at", "last_at")
        .agg(
            F.expr(
                "max(qt_votos) FILTER (WHERE received_at = first_at) AS first_votes"
            ),
            F.expr("max(qt_votos) FILTER (WHERE received_at = last_at) AS last_votes"),
        )
        .filter("first_votes IS DISTINCT FROM last_votes")
        .selectExpr(
            "*", "coalesce(last_votes, 0) - coalesce(first_votes, 0) AS difference"
        )
    )
