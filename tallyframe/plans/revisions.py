"""Stored vote tables that apply recount corrections and redelivered bulletins as upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ballots import select_ballots
from tallyframe.operators.corrections import get_latest_corrections
from tallyframe.operators.ranking import latest_per_group
from tallyframe.operators.sendings import select_valid_lines
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.schema import (
    BOTH_ROUNDS,
    BULLETIN_KEY,
    BULLETIN_LINE_KEY,
    COUNTERS,
    FACT_COLUMNS,
    PRESIDENT,
    SECTION_KEY,
    build_schema_ddl,
)
from tallyframe.sinks.commits import CommitLog, KeyedTable
from tallyframe.sources.delimited import PRESIDENTIAL_READER
from tallyframe.workspace import materialize


class CorrectedVotesTable:
    """A stored table of votes per bulletin line that recount corrections are merged into.

    Each row stores its original count and its latest correction; a deleted line is kept as a
    tombstone. Merges are therefore idempotent and independent of arrival order and batching.
    """

    SCHEMA = """
        sg_uf STRING, nr_zona STRING, nr_secao STRING, nr_turno INT, cd_cargo_pergunta INT,
        nr_votavel STRING, original_votes BIGINT,
        correction STRUCT<issued_at: TIMESTAMP, correction_id: BIGINT, votes: INT>"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(CommitLog(spark, path, self.SCHEMA), BULLETIN_LINE_KEY)

    def create(self, rows: DataFrame) -> None:
        """Create the table from raw bulletin rows, summed per line, if it does not exist."""
        grouped_lines = select_valid_lines(rows).groupBy(*BULLETIN_LINE_KEY)
        self._table.create(grouped_lines.agg(F.sum("qt_votos").alias("original_votes")))

    def merge(self, corrections: DataFrame) -> None:
        """Apply deletes and new counts in a single commit that contains only the changed lines."""
        join_keys = list(BULLETIN_LINE_KEY)
        incoming = get_latest_corrections(corrections).withColumnRenamed(
            "correction", "incoming"
        )
        incoming = materialize(incoming)
        existing = self._table.read().join(
            broadcast_if_small(incoming.select(join_keys)), join_keys, "semi"
        )
        changed = (
            incoming.join(existing, join_keys, "left")
            .filter("correction IS NULL OR incoming > correction")
            .selectExpr(*join_keys, "original_votes", "incoming AS correction")
        )
        self._table.upsert(changed)

    def read(self) -> DataFrame:
        """Return non-deleted lines with `votes` and an `origin` of kept, updated or inserted."""
        return (
            self._table.read()
            .filter("correction IS NULL OR correction.votes IS NOT NULL")
            .selectExpr(
                *BULLETIN_LINE_KEY,
                "coalesce(correction.votes, original_votes) AS votes",
                """CASE WHEN correction IS NULL THEN 'kept'
                        WHEN original_votes IS NULL THEN 'inserted'
                        ELSE 'updated' END AS origin""",
            )
        )


class DeliveredFactsTable:
    """A presidential fact table in which newly delivered files replace whole bulletins."""

    SCHEMA = f"""{build_schema_ddl(FACT_COLUMNS, integers=[*COUNTERS, "nr_turno"])},
        file_name STRING, modified_at TIMESTAMP"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(CommitLog(spark, path, self.SCHEMA), BULLETIN_KEY)

    @staticmethod
    def _facts(rows: DataFrame) -> DataFrame:
        return select_ballots(
            rows, offices=[PRESIDENT], rounds=BOTH_ROUNDS, present=SECTION_KEY
        )

    def create(self, rows: DataFrame) -> None:
        """Create the fact table from raw bulletin rows if it does not exist."""
        self._table.create(self._facts(rows))

    def load(self, files: DataFrame) -> None:
        """Upsert each delivered bulletin, keeping the rows of its latest file across all loads.

        `files` has file_name, modified_at and content. Deliveries may arrive out of order. The load
        is a single atomic commit and is idempotent, so it is safe to interrupt or retry.
        """
        version_cols = [*BULLETIN_KEY, "modified_at", "file_name"]
        incoming = materialize(self._facts(PRESIDENTIAL_READER.read_contents(files)))
        existing = self._table.read().filter("file_name IS NOT NULL")
        versions = (
            incoming.select(version_cols)
            .union(existing.select(version_cols))
            .distinct()
        )
        latest_versions = broadcast_if_small(
            latest_per_group(versions, BULLETIN_KEY, version_cols[-2:])
        )
        self._table.upsert(incoming.join(latest_versions, version_cols, "semi"))

    def read(self) -> DataFrame:
        """Return the stored facts; `file_name` is null for rows from the initial load."""
        return self._table.read()

    def bulletins(self) -> DataFrame:
        """Return the source file, row count and vote total of each stored bulletin."""
        return (
            self.read()
            .groupBy(*BULLETIN_KEY, "file_name")
            .agg(F.count("*").alias("row_count"), F.sum("qt_votos").alias("votes"))
        )
