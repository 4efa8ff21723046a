"""Entry points that run the load and publish jobs on the tables in a data folder.

Output is written to a new folder in shared storage, and previews to stderr. To override either
destination, call the job directly or use the CLI.
"""

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.ballots import to_facts
from tallyframe.operators.comparison import RoundComparison
from tallyframe.operators.sendings import deduplicate_bulletins
from tallyframe.paths import join_path, temporary_folder
from tallyframe.plans import labels, landing, revisions
from tallyframe.sinks.files import write_files
from tallyframe.sinks.parquet import store_table, write_table
from tallyframe.sources.archives import ARCHIVE_SUFFIX, LANDING_FOLDER, Landing
from tallyframe.sources.tables import read_table
from tallyframe.workspace import new_scratch_path, get_shared_root


@contextmanager
def _temporary_raw_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary raw folder populated with the files in the `raw_files` table."""
    with temporary_folder(spark, get_shared_root(spark), "raw") as folder:
        write_files(read_table(spark, data_dir, "raw_files"), folder)
        yield folder


def list_landing_archives(
    spark: SparkSession,
    data_dir: str,
    folder: str = LANDING_FOLDER,
    suffix: str = ARCHIVE_SUFFIX,
) -> DataFrame:
    """List objects in the landing folder non-recursively; a suffix of `*` matches all of them."""
    objects = read_table(spark, data_dir, "landing_objects")
    return Landing.from_table(objects, folder, suffix).listing()


def presidential_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build presidential facts from the bulletin rows and return the stored table."""
    facts = to_facts(read_table(spark, data_dir, "ballot_rows"))
    return store_table(facts, new_scratch_path(spark, "facts"))


def export_labelled_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scorecard with its published labels, then read it back and unpivot its measures."""
    comparison = RoundComparison.of(
        to_facts(read_table(spark, data_dir, "ballot_rows"))
    )
    labelled_df = labels.export_labelled(
        comparison.scorecard(), new_scratch_path(spark, "labelled")
    )
    return labels.unpivot_measures(labelled_df)


def latest_bulletin_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bulletins to their latest transmission and return the stored table."""
    latest = deduplicate_bulletins(read_table(spark, data_dir, "ballot_rows"))
    return store_table(latest, new_scratch_path(spark, "latest-bulletins"))


def merge_ballot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all recount corrections into the vote table and return the result."""
    votes_table = revisions.CorrectedVotesTable(
        spark, new_scratch_path(spark, "corrected-votes")
    )
    votes_table.create(read_table(spark, data_dir, "ballot_rows"))
    votes_table.merge(read_table(spark, data_dir, "ballot_corrections"))
    return votes_table.read()


def replace_redelivered_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bulletins from the raw files and return the stored presidential bulletins."""
    facts_table = revisions.DeliveredFactsTable(
        spark, new_scratch_path(spark, "delivered-facts")
    )
    facts_table.create(read_table(spark, data_dir, "ballot_rows"))
    facts_table.load(read_table(spark, data_dir, "raw_files"))
    return facts_table.bulletins()
