"""Path utilities backed by the session's Hadoop file systems (local, HDFS, S3, etc.)."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Backup folder for replaced tables and files, created next to their original location.
RETIRED_FOLDER = "_retired"


def join_path(folder: str, *names: str) -> str:
    """Join path components onto a folder, with or without a trailing slash."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_modified_millis(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return fs.getFileStatus(hadoop_path).getModificationTime()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop and Spark treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, join_path(escape_glob(folder), pattern))
    return fs.globStatus(hadoop_path) or ()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths matching a glob pattern under `folder`, which is treated literally."""
    return [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths `glob_paths` would return, without fetching them from the JVM."""
    return len(_glob_status(spark, folder, pattern))


def get_parent(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent folder of a path."""
    return posixpath.dirname(qualify(spark, path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to `target`, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def retire(spark: SparkSession, path: str) -> str:
    """Soft-delete a folder by moving it into `RETIRED_FOLDER`, and return its new path."""
    name = f"{posixpath.basename(qualify(spark, path))}-{uuid.uuid4().hex}"
    target = join_path(get_parent(spark, path), RETIRED_FOLDER, name)
    move(spark, path, target)
    return target


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it on exit."""
    folder = join_path(parent, f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
