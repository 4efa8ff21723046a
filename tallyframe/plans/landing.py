"""Extract delimited files from the landing archives into the raw folder."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import BinaryIO

from pyspark.sql import DataFrame

from tallyframe.operators.skew import repartition_across_cores
from tallyframe.paths import RETIRED_FOLDER, join_path, qualify
from tallyframe.sinks.commits import CommitLog
from tallyframe.sinks.files import AtomicFileWriter, file_writer
from tallyframe.sources.archives import (
    DATA_SUFFIX,
    Landing,
    select_corrupt_archives,
    select_inventory,
    standing_rows,
)
from tallyframe.sources.files import Folder, map_files
from tallyframe.workspace import materialize, force_evaluation

logger = logging.getLogger(__name__)

MAX_LOGGED_ARCHIVES = 5
# Appended to the raw folder's path to name the sibling folder that holds each run's manifest.
HISTORY_SUFFIX = ".history"


@dataclass(frozen=True)
class ExtractionResult:
    """The outcome of an extraction: the `files` written and the `damaged` archives skipped.

    `clashing` lists members skipped because of a path conflict: they need a folder where a file
    exists, or vice versa.
    """

    files: DataFrame
    damaged: DataFrame
    clashing: DataFrame


def log_corrupt_archives(corrupt_archives: DataFrame) -> None:
    """Log the first few corrupt archives; the DataFrame itself is the full report."""
    sample = corrupt_archives.take(MAX_LOGGED_ARCHIVES + 1)
    for archive in sample[:MAX_LOGGED_ARCHIVES]:
        logger.warning(
            "skipped damaged archive %s (%s)", archive.object_key, archive.damage
        )
    if len(sample) > MAX_LOGGED_ARCHIVES:
        logger.warning("more archives are damaged; the damage report lists them all")


def _is_path_traversal(name: str) -> bool:
    return name.startswith("/") or ".." in name.split("/")


def _retire_stale_files(
    writer: AtomicFileWriter, member_names: DataFrame, raw_folder: str
) -> None:
    """Soft-delete files from the previous run that this run omits, then commit its manifest."""
    spark = member_names.sparkSession
    history_folder = qualify(spark, raw_folder) + HISTORY_SUFFIX
    manifests = CommitLog(spark, history_folder, "member_name STRING")
    run_no = manifests.next_version()
    if run_no > 0:
        retired_folder = Folder.at(
            spark, join_path(history_folder, RETIRED_FOLDER, f"run-{run_no}")
        )

        def retire_file(file: dict) -> list[dict]:
            writer.withdraw(file["member_name"], retired_folder)
            return []

        stale_files = manifests.read_last(before=run_no).join(
            member_names, "member_name", "left_anti"
        )
        force_evaluation(
            map_files(
                repartition_across_cores(stale_files, ["member_name"]),
                retire_file,
                "member_name STRING",
            )
        )
    manifests.commit(member_names, run_no)


def _commit_staged_files(
    writer: AtomicFileWriter, staged_files: DataFrame
) -> DataFrame:
    """Rename staged files to their final paths; `file_name` is null on a path conflict.

    Paths that can conflict share a `stem`. A single task commits them in sorted order, so files
    take precedence over folders.
    """

    def commit_file(file: dict) -> Iterator[dict]:
        yield {"file_name": writer.place(file["draft"], file["member_name"])}

    sorted_files = repartition_across_cores(
        staged_files, ["stem"]
    ).sortWithinPartitions("member_name")
    return materialize(
        map_files(
            sorted_files,
            commit_file,
            f"file_name STRING, {staged_files.schema.toDDL()}",
        )
    )


def extract_archives(
    landing: Landing, raw_folder: str, member_suffixes: Sequence[str] = (DATA_SUFFIX,)
) -> ExtractionResult:
    """Extract members with a matching suffix into `raw_folder`, preserving their paths and bytes.

    Each archive is decompressed once to validate it and to hash and stage its members. Corrupt
    archives and duplicate names are resolved from the inventory alone, and the selected files are
    renamed to their final paths. Reruns are idempotent. Files previously extracted from an archive
    that is now corrupt or missing are moved to the history folder; unrelated files are untouched.
    """
    suffixes = (
        member_suffixes if isinstance(member_suffixes, str) else tuple(member_suffixes)
    )
    with file_writer(landing.objects.sparkSession, raw_folder) as writer:

        def stage_member(member: dict, stream: BinaryIO) -> Iterator[dict]:
            name = member["member_name"]
            if name.endswith(suffixes) and not _is_path_traversal(name):
                path_prefixes = accumulate(name.split("/"), join_path)
                stem = next(path for path in path_prefixes if path.endswith(suffixes))
                yield member | writer.stage(stream) | {"stem": stem}

        fields_ddl = "stem STRING, draft STRING, size_bytes BIGINT, sha256 STRING"
        staged_files = materialize(landing.unpack(stage_member, fields_ddl))
        files_to_commit = standing_rows(staged_files, select_inventory(staged_files))
        _retire_stale_files(writer, files_to_commit.select("member_name"), raw_folder)
        commit_results = _commit_staged_files(writer, files_to_commit)

    corrupt_archives = select_corrupt_archives(select_inventory(staged_files))
    log_corrupt_archives(corrupt_archives)
    committed_files = commit_results.filter("file_name IS NOT NULL")
    return ExtractionResult(
        committed_files.select("file_name", "object_key", "size_bytes", "sha256"),
        corrupt_archives,
        commit_results.filter("file_name IS NULL").select("object_key", "member_name"),
    )
