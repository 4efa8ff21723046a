"""Audits of raw bulletin rows: column profiling, duplicate detection and validation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.fingerprints import row_fingerprint
from tallyframe.functions.parsing import as_int
from tallyframe.operators.ballots import cast_to_integers
from tallyframe.operators.skew import aggregate_high_cardinality
from tallyframe.paths import join_path
from tallyframe.schema import (
    BOTH_ROUNDS,
    COUNTERS,
    NUMERIC_COLUMNS,
    OFFICES,
    SECTION_KEY,
)
from tallyframe.sinks.parquet import store_table
from tallyframe.workspace import run_concurrently

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
_REQUIRED_TEXT_COLUMNS = (*SECTION_KEY, "nm_municipio", "nm_votavel")


def summarize_office_codes(ballots_df: DataFrame) -> DataFrame:
    """Count rows, runoff rows and distinct states per office code and label."""
    return (
        cast_to_integers(ballots_df)
        .groupBy("cd_cargo_pergunta", "ds_cargo_pergunta")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(nr_turno = 2) AS round2_rows"),
            F.expr("count(DISTINCT sg_uf) AS state_count"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count, max length and integer stats per string column.

    A single scan counts each column's values; length and integer parsing run per distinct value.
    """
    grouped_values = df.unpivot([], df.columns, "column_name", "text").groupBy(
        "column_name", "text"
    )
    # Add a null row with a zero count per column so an empty table still lists every column.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)), F.lit(None), F.lit(0)
    )
    return (
        grouped_values.agg(F.count("*").alias("occurrences"))
        .union(placeholder_df)
        .withColumn("number", as_int("text"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(text IS NULL, occurrences, 0)) AS null_count"),
            F.expr("count(text) AS distinct_count"),
            F.expr("max(length(text)) AS max_length"),
            F.expr("sum(if(text IS NULL OR number IS NOT NULL, 0, occurrences))").alias(
                "non_integer_count"
            ),
            F.expr("min(number) AS min_integer"),
            F.expr("max(number) AS max_integer"),
        )
    )


def count_duplicate_rows(ballots_df: DataFrame) -> DataFrame:
    """Total the rows and votes per state, round and office, and the excess from exact duplicates.

    Duplicates are detected by a fingerprint of all columns, so only four short data columns are shuffled.
    """
    race_key = ("sg_uf", "nr_turno", "cd_cargo_pergunta")
    fingerprinted_df = cast_to_integers(
        ballots_df.select("*", *row_fingerprint(ballots_df.columns))
    )
    dedup_key = (*race_key, "qt_votos", "fingerprint_1", "fingerprint_2")
    copy_count = F.count("*").alias("copies")
    return (
        aggregate_high_cardinality(
            fingerprinted_df, dedup_key, [copy_count], unit=(*SECTION_KEY, "nr_votavel")
        )
        .groupBy(*race_key)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies - 1) AS surplus_rows"),
            F.expr("coalesce(sum(qt_votos * copies), 0) AS votes"),
            F.expr("coalesce(sum(qt_votos * (copies - 1)), 0) AS surplus_votes"),
        )
    )


def _with_validation_result(ballots_df: DataFrame) -> DataFrame:
    """Add parsed integers as `typed`, and the first failed rule (or 'accepted') as `verdict`."""
    # Wrapping the casts in explode evaluates them once. Inlined into each rule as well, they
    # generate more code than the JVM will compile, and the scan takes twice as long.
    typed_struct = F.explode(
        F.array(F.struct(*(as_int(name).alias(name) for name in NUMERIC_COLUMNS)))
    )
    rules = {
        "missing_key": " AND ".join(f"{name} != ''" for name in _REQUIRED_TEXT_COLUMNS),
        "bad_round": f"typed.nr_turno IN {BOTH_ROUNDS}",
        "bad_office": f"typed.cd_cargo_pergunta IN {OFFICES}",
        "bad_counter": " AND ".join(f"typed.{name} >= 0" for name in COUNTERS),
    }
    when_clauses = (
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in rules.items()
    )
    validation_result = F.expr(f"CASE {' '.join(when_clauses)} ELSE '{ACCEPTED}' END")
    return ballots_df.withColumn("typed", typed_struct).withColumn(
        "verdict", validation_result
    )


def quarantine_rows(ballots_df: DataFrame, output_dir: str) -> DataFrame:
    """Write valid and invalid rows to separate tables and return totals by state and `verdict`.

    `accepted` holds typed rows; `quarantine` holds the raw rejected rows with their `verdict`. Both
    writes stream directly from the scan, and the totals are computed from the written tables.
    """
    validated_df = _with_validation_result(ballots_df)
    is_accepted = F.col("verdict") == ACCEPTED
    typed_columns = [
        f"typed.{name}" if name in NUMERIC_COLUMNS else name
        for name in ballots_df.columns
    ]
    tables = {
        ACCEPTED: validated_df.filter(is_accepted).select(typed_columns),
        QUARANTINE: validated_df.filter(~is_accepted).drop("typed"),
    }
    accepted_df, rejected_df = run_concurrently(
        ballots_df.sparkSession,
        [
            partial(store_table, tables[name], join_path(output_dir, name))
            for name in tables
        ],
    )
    return (
        accepted_df.withColumn("verdict", F.lit(ACCEPTED))
        .unionByName(cast_to_integers(rejected_df))
        .groupBy("sg_uf", "verdict")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(greatest(qt_votos, 0)) AS votes"),
        )
    )
