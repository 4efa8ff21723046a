"""Vote count progress reports: running totals and runoff call times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.clock import time_bucket
from tallyframe.functions.ratios import percent
from tallyframe.operators.ballots import select_presidential_votes
from tallyframe.operators.ranking import top_per_group
from tallyframe.operators.sendings import with_arrival_times
from tallyframe.operators.timelines import compute_running_totals
from tallyframe.schema import NATION, NOMINAL, SPOILT_NUMBERS
from tallyframe.workspace import materialize

CALL_SLOT_SECONDS = 10


def compute_progress_curve(rows: DataFrame) -> DataFrame:
    """Compute each presidential candidate's running total and share per minute with new votes."""
    arrivals = (
        with_arrival_times(
            select_presidential_votes(rows, kinds=[NOMINAL], place=()), rows
        )
        .withColumn("minute", time_bucket("received_at", 60))
        .filter("minute IS NOT NULL")
    )
    minute_window = "OVER (PARTITION BY nr_turno, minute)"
    return compute_running_totals(
        arrivals, ["nr_turno"], "minute", "nr_votavel", "qt_votos"
    ).select(
        "nr_turno",
        F.expr("timestamp_seconds(minute * 60) AS minute_start"),
        "nr_votavel",
        F.expr("running_total AS running_votes"),
        percent("running_total", f"sum(running_total) {minute_window}").alias(
            "running_pct"
        ),
        F.expr(f"running_total = max(running_total) {minute_window} AS in_lead"),
    )


def _explode_constituencies(df: DataFrame) -> DataFrame:
    return df.withColumn("constituency", F.expr(f"explode(array(sg_uf, '{NATION}'))"))


def _compute_runoff_deltas(
    feed: DataFrame, sections: DataFrame, slot_seconds: int
) -> DataFrame:
    """Sum new votes per constituency, timestamp and candidate.

    Rows with a null `nr_votavel` hold the registered voters of the newly reported sections.
    """
    runoff = feed.filter("nr_turno = 2").drop("sg_uf")
    first_messages = top_per_group(
        runoff, ["section_id"], ["received_at", "message_id"], 1
    )
    amounts_expr = f"""inline(array_append(
        coalesce(filter(entries, e -> e.qt_votos > 0 AND e.nr_votavel NOT IN {SPOILT_NUMBERS}),
                 array()),
        struct(string(NULL) AS nr_votavel, registered AS qt_votos)))"""
    return (
        _explode_constituencies(first_messages.join(sections, "section_id"))
        .selectExpr("constituency", "received_at", amounts_expr)
        .groupBy("constituency", "received_at", "nr_votavel")
        .agg(F.sum("qt_votos").alias("amount"))
        .withColumn("slot", time_bucket("received_at", slot_seconds))
    )


def _compute_running_standings(deltas: DataFrame) -> DataFrame:
    """Compute the running `winner`, `margin` and reported electorate (`heard`) per timestamp.

    Each time slot is seeded with the totals of all earlier slots, so slots can be processed
    independently. Totals never decrease, so first place is the running maximum, and second place
    is the highest total that has ever trailed or tied another candidate's.
    """
    opening_totals = compute_running_totals(
        deltas, ["constituency"], "slot", "nr_votavel", "amount"
    ).selectExpr(
        "constituency", "slot", "nr_votavel", "running_total - amount AS amount"
    )
    slot_window = Window.partitionBy("constituency", "slot")
    running_window = slot_window.orderBy("received_at")
    preceding_window = slot_window.orderBy("received_at", "nr_votavel").rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidate_window = Window.partitionBy("constituency", "slot", "nr_votavel").orderBy(
        "received_at"
    )
    # `rival` is the leader just before this row; the lower of the two totals may be second place.
    leader = F.expr("max(if(nr_votavel IS NULL, NULL, struct(total, nr_votavel)))")
    runner_up_total = F.expr(
        "max(if(nr_votavel != rival.nr_votavel, least(total, rival.total), 0))"
    )
    return (
        deltas.unionByName(opening_totals, allowMissingColumns=True)
        .repartition("constituency", "slot")
        .withColumn("total", F.sum("amount").over(candidate_window))
        .withColumn("rival", leader.over(preceding_window))
        .select(
            "constituency",
            "received_at",
            leader.over(running_window).alias("top"),
            runner_up_total.over(running_window).alias("second"),
            F.expr("sum(if(nr_votavel IS NULL, amount, 0))")
            .over(running_window)
            .alias("heard"),
        )
        .filter("received_at IS NOT NULL")
        .selectExpr("*", "top.nr_votavel AS winner", "top.total - second AS margin")
    )


def compute_call_times(
    feed: DataFrame, sections: DataFrame, slot_seconds: int = CALL_SLOT_SECONDS
) -> DataFrame:
    """Find when the lead first exceeded the outstanding voters, per state and nationwide.

    Each registered section counts once, using its first runoff message. Constituencies that are
    never called have nulls. `slot_seconds` controls partitioning and does not affect the result.
    """
    constituencies = _explode_constituencies(sections).groupBy("constituency")
    electorates = constituencies.agg(F.sum("registered").alias("voters"))
    deltas = materialize(_compute_runoff_deltas(feed, sections, slot_seconds))
    call_struct = F.expr(
        "struct(received_at AS called_at, winner, margin, outstanding_voters)"
    )
    calls = (
        _compute_running_standings(deltas)
        .join(electorates, "constituency")
        .withColumn("outstanding_voters", F.expr("voters - heard"))
        .filter("margin > 0 AND margin > outstanding_voters")
        .groupBy("constituency")
        .agg(F.min(call_struct).alias("call"))
    )
    return electorates.join(calls, "constituency", "left").select(
        "constituency", "call.*"
    )
