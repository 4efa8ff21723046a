"""Streaming jobs that ingest archives as facts and aggregate bulletin rows into the scorecard."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ballots import select_ballots, to_facts
from tallyframe.operators.comparison import RoundComparison, aggregate_round_totals
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.plans.landing import log_corrupt_archives
from tallyframe.schema import (
    COUNTERS,
    FACT_COLUMNS,
    PRESIDENT,
    SCORECARD_SOURCE_COLUMNS,
    build_schema_ddl,
)
from tallyframe.sources.archives import (
    INVENTORY_SCHEMA,
    LANDING_FOLDER,
    Landing,
    select_corrupt_archives,
    select_inventory,
    select_loadable_members,
    standing_rows,
)
from tallyframe.sources.delimited import PRESIDENTIAL_READER
from tallyframe.streaming.job import StatefulJob, StreamJob
from tallyframe.workspace import cached

_LINEAGE_COLUMNS = ("member_name", "object_key")


class ArchiveIngest(StreamJob):
    """Loads presidential facts from a stream of landing objects.

    Archive members are deduplicated by name, keeping the greatest object_key regardless of arrival
    order. Facts are append-only; the inventory is used to filter out superseded members on read.
    """

    FACT_SCHEMA = build_schema_ddl(
        [*FACT_COLUMNS, *_LINEAGE_COLUMNS], integers=COUNTERS
    )
    LISTING_SCHEMA = "object_key STRING, modified_at TIMESTAMP, size_bytes BIGINT"
    input_table = "landing_objects"
    input_columns = ("object_key", "modified_at", "content")

    def __init__(
        self, spark: SparkSession, folder: str, landing: str = LANDING_FOLDER
    ) -> None:
        super().__init__(spark, folder)
        self._landing_folder = landing
        self._inventory = self._log("inventory", INVENTORY_SCHEMA)
        self._facts = self._log("facts", self.FACT_SCHEMA)
        self._taken = self._log("taken", self.LISTING_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._load(Landing.from_table(batch_df, self._landing_folder), batch_id)

    def catch_up_with_folder(
        self, landing: Landing, files_per_batch: int | None = None
    ) -> None:
        """Load new archives from a directory, and retry corrupt ones that have since changed.

        Use this instead of a stream, since Spark's file source skips empty files and names that
        begin with `_` or `.`. Each batch's archive list is committed first, so an interrupted batch
        resumes with the same archives. Do not mix this method and streaming input for one job.
        """
        while True:
            batch_id = self._facts.next_version()
            valid_df = self._inventory.read_all(before=batch_id).filter(
                "damage IS NULL"
            )
            unprocessed_df = landing.listing().subtract(
                self._taken.read_all(before=batch_id)
            )
            pending_df = unprocessed_df.join(valid_df, "object_key", "left_anti")
            if pending_df.isEmpty():
                return
            if files_per_batch:
                pending_df = pending_df.orderBy("modified_at", "object_key").limit(
                    files_per_batch
                )
            manifest_df = self._taken.commit(pending_df, batch_id)
            existing_df = manifest_df.join(landing.objects, "object_key", "left_semi")
            self._load(replace(landing, objects=existing_df), batch_id)

    def _load(self, landing: Landing, batch_id: int) -> None:
        with cached(landing.lines(PRESIDENTIAL_READER)) as lines_df:
            inventory_df = self._inventory.commit(select_inventory(lines_df), batch_id)
            log_corrupt_archives(select_corrupt_archives(inventory_df))
            facts_df = to_facts(
                standing_rows(lines_df, inventory_df), carry=_LINEAGE_COLUMNS
            )
            self._facts.commit(facts_df, batch_id)

    def facts(self) -> DataFrame:
        """Return the current facts with their member_name and object_key lineage columns."""
        # Ignore inventory batches whose facts are uncommitted, so they cannot supersede anything.
        next_batch_id = self._facts.next_version()
        members_df = select_loadable_members(
            self._inventory.read_all(before=next_batch_id)
        )
        latest_df = members_df.groupBy("member_name").agg(
            F.max("object_key").alias("object_key")
        )
        superseded_df = members_df.select(*_LINEAGE_COLUMNS).join(
            latest_df, list(_LINEAGE_COLUMNS), "left_anti"
        )
        facts_df = self._facts.read_all(before=next_batch_id)
        return facts_df.join(
            broadcast_if_small(superseded_df), list(_LINEAGE_COLUMNS), "left_anti"
        )

    def damaged(self) -> DataFrame:
        """Return the skipped corrupt archives that have not been repaired, with the reasons."""
        inventory_df = self._inventory.read_all()
        valid_df = inventory_df.filter("damage IS NULL")
        return (
            select_corrupt_archives(inventory_df)
            .join(valid_df, "object_key", "left_anti")
            .distinct()
        )

    def read(self) -> DataFrame:
        """Return the source archive, fact count and vote total for each loaded member."""
        by_member = self.facts().groupBy(*_LINEAGE_COLUMNS)
        return by_member.agg(
            F.count("*").alias("row_count"), F.sum("qt_votos").alias("votes")
        )


class LiveScorecard(StatefulJob):
    """Refreshes the presidential scorecard from a stream of raw bulletin rows.

    The state store holds one row per federal state and candidate name, including eliminated
    candidates, so a first-round row counts even if it arrives long before the candidate appears in
    the runoff. This is small enough to keep on the heap.
    """

    SCHEMA = """
        sg_uf STRING, nm_votavel STRING, votes_1t INT, votes_2t INT, pct_1t DECIMAL(5, 2),
        pct_2t DECIMAL(5, 2), pct_diff DECIMAL(6, 2), votes_diff INT"""
    input_table = "ballot_rows"
    input_columns = SCORECARD_SOURCE_COLUMNS
    output_mode = "complete"
    settings = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._scorecard = self._snapshots("scorecard", self.SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_round_totals(select_ballots(stream_df, offices=[PRESIDENT]))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scorecard.commit(
            RoundComparison.of_totals(batch_df).scorecard(), batch_id
        )

    def read(self) -> DataFrame:
        return self._scorecard.read_last()
