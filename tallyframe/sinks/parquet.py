"""Parquet tables, one folder per table. A table is complete once Spark writes its success marker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyframe import paths

OVERWRITE = "overwrite"
IGNORE = "ignore"
ERROR = "error"
WRITE_MODES = (OVERWRITE, IGNORE, ERROR)

# Write outcomes.
WRITTEN = "written"
REPLACED = "replaced"
KEPT = "kept"

SUCCESS_MARKER = "_SUCCESS"
# Glob patterns for everything Spark creates in a table folder.
_TABLE_FILE_PATTERNS = (
    "part-*",
    ".part-*",
    "_SUCCESS",
    "._SUCCESS*",
    "_temporary",
    ".spark-staging*",
)


class TableExistsError(FileExistsError):
    """Raised when existing content at the target path prevents a write."""


class IncompleteTableError(FileNotFoundError):
    """Raised when a table is missing or its write never completed."""


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return the table's completion time in epoch milliseconds, or None if missing or incomplete."""
    return paths.get_modified_millis(spark, paths.join_path(path, SUCCESS_MARKER))


def _contains_only_table_files(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> bool:
    pattern = (
        "{"
        + ",".join([*_TABLE_FILE_PATTERNS, *(f"{name}=*" for name in partition_by[:1])])
        + "}"
    )
    all_match = paths.count(spark, path, pattern) == paths.count(spark, path, "*")
    return paths.is_directory(spark, path) and all_match


def _replace(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    with paths.temporary_folder(
        spark, paths.get_parent(spark, path), "_incoming"
    ) as staging_dir:
        staged_path = paths.join_path(staging_dir, "table")
        writer.parquet(staged_path)
        backup_path = paths.retire(spark, path)
        try:
            paths.move(spark, staged_path, path)
        except BaseException:
            paths.move(spark, backup_path, path)
            raise


def write_table(
    rows: DataFrame,
    path: str,
    mode: str = OVERWRITE,
    file_rows: int = 0,
    partition_by: Sequence[str] = (),
) -> str:
    """Write a table and return the outcome: 'written', 'replaced' or 'kept'.

    `overwrite` stages the new table and swaps it in once the write succeeds, moving the previous
    table to the `_retired` folder. `ignore` keeps a complete table but, unlike Spark's mode of the
    same name, rewrites an incomplete one. `error` fails if the path exists. No mode appends or
    overwrites a folder containing unrelated files. `file_rows`, if set, limits the rows per file.
    """
    if mode not in WRITE_MODES:
        raise ValueError(
            f"write mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
        )
    spark = rows.sparkSession
    path_exists = paths.exists(spark, path)
    is_complete = path_exists and get_completion_time(spark, path) is not None
    if path_exists and mode == ERROR:
        raise TableExistsError(f"{path} already exists")
    if is_complete and mode == IGNORE:
        return KEPT
    if path_exists and not _contains_only_table_files(spark, path, partition_by):
        raise TableExistsError(f"{path} holds files that are not part of a table")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if file_rows:
        writer = writer.option("maxRecordsPerFile", file_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path_exists:
        _replace(spark, writer, path)
    else:
        writer.parquet(str(path))
    return REPLACED if is_complete else WRITTEN


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a complete table using its stored schema."""
    if get_completion_time(spark, path) is None:
        raise IncompleteTableError(f"there is no complete table at {path}")
    return spark.read.parquet(str(path))


def store_table(
    rows: DataFrame, path: str, mode: str = OVERWRITE, file_rows: int = 0
) -> DataFrame:
    """Write a table with `write_table`, then read it back."""
    if write_table(rows, path, mode, file_rows) == KEPT:
        return open_table(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))
