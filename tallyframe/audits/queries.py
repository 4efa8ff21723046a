"""Named queries that run the audits on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.audits import bulletins, candidates, files, rows
from tallyframe.sinks.parquet import store_table
from tallyframe.sources.archives import Landing
from tallyframe.sources.tables import read_table, read_tables
from tallyframe.workspace import new_scratch_path


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing archive's integrity, contents and files that another would overwrite."""
    objects_df = read_table(spark, data_dir, "landing_objects")
    return files.audit_archives(Landing.from_table(objects_df))


def raw_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw file's header with the expected schema."""
    return files.audit_headers(read_table(spark, data_dir, "raw_files"))


def quarantine_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw lines with the wrong field count to a quarantine table and return it."""
    ragged_df = files.find_ragged_lines(read_table(spark, data_dir, "raw_files"))
    return store_table(ragged_df, new_scratch_path(spark, "ragged-lines"))


def duplicate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical raw files delivered under different names."""
    return files.find_duplicate_files(read_table(spark, data_dir, "raw_files"))


def office_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the office codes and labels in the bulletin rows."""
    return rows.summarize_office_codes(read_table(spark, data_dir, "ballot_rows"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, lengths and integer range of each raw column."""
    return rows.profile_columns(read_table(spark, data_dir, "ballot_rows"))


def repeated_row_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicate rows inflate the vote totals."""
    return rows.count_duplicate_rows(read_table(spark, data_dir, "ballot_rows"))


def quarantine_bad_ballot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected rows to separate tables and return a validation summary."""
    output_dir = new_scratch_path(spark, "screened-rows")
    return rows.quarantine_rows(read_table(spark, data_dir, "ballot_rows"), output_dir)


def bulletin_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find section results with inconsistent vote, turnout and electorate counts."""
    return bulletins.find_unbalanced_bulletins(
        read_table(spark, data_dir, "ballot_rows")
    )


def resent_bulletin_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vote counts that changed between a bulletin's first and last transmissions."""
    return bulletins.diff_bulletin_versions(read_table(spark, data_dir, "ballot_rows"))


def section_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing presidential bulletins and bulletins from unregistered sections."""
    return bulletins.find_coverage_gaps(
        *read_tables(spark, data_dir, "ballot_rows", "polling_sections")
    )


def reconcile_feed_with_ballot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vote mismatches between the election-night feed and the bulletin files."""
    tables = read_tables(
        spark, data_dir, "ballot_rows", "bulletin_feed", "polling_sections"
    )
    return bulletins.find_feed_mismatches(*tables)


def choice_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct candidates who share a name within a state."""
    return candidates.find_name_collisions(read_table(spark, data_dir, "ballot_rows"))


def match_names_to_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each misspelled name to the closest registered candidate."""
    return candidates.match_names(
        *read_tables(spark, data_dir, "ballot_rows", "candidates")
    )


def ineligible_candidate_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find votes for ballot numbers that have no valid candidate."""
    return candidates.find_ineligible_votes(
        *read_tables(spark, data_dir, "ballot_rows", "candidates")
    )
