"""Write plain files with explicit names from within tasks, which Spark's writers cannot do."""

import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import BinaryIO

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession

from tallyframe.paths import join_path, temporary_folder
from tallyframe.sources.files import Folder, map_files
from tallyframe.workspace import force_evaluation

_MAX_SEGMENT_BYTES = 255
_CHUNK_BYTES = 2**20


def sanitize_file_name(name: str) -> str:
    """Hash any path segment that a file system would normalize away or reject."""

    def sanitize_segment(segment: str) -> str:
        encoded = segment.encode()
        if (
            segment in ("", ".", "..")
            or "\0" in segment
            or len(encoded) > _MAX_SEGMENT_BYTES
        ):
            return hashlib.sha256(encoded).hexdigest()
        return segment

    return "/".join(map(sanitize_segment, name.split("/")))


@dataclass(frozen=True)
class AtomicFileWriter:
    """Writes files atomically, so failed or retried tasks never leave partial files in `target`."""

    target: Folder
    staging: Folder

    def stage(self, source: BinaryIO) -> dict:
        """Copy a stream to a unique staging file; return its `draft` path, size_bytes and sha256."""
        staged_path = join_path(self.staging.path, uuid.uuid4().hex)
        digest = hashlib.sha256()
        with self.staging.file_system.open_output_stream(staged_path) as stream:
            while chunk := source.read(_CHUNK_BYTES):
                stream.write(chunk)
                digest.update(chunk)
            return {
                "draft": staged_path,
                "size_bytes": stream.tell(),
                "sha256": digest.hexdigest(),
            }

    def place(self, staged_path: str, name: str) -> str | None:
        """Move a staged file to the target and return its sanitized name, or None on a conflict.

        A conflict occurs if the target path is a directory or one of its ancestors is a file.
        """
        file_system = self.target.file_system
        name = sanitize_file_name(name)
        *parents, target_path = accumulate(
            name.split("/"), join_path, initial=self.target.path
        )
        staged_info, target_info, *parent_infos = file_system.get_file_info(
            [staged_path, target_path, *parents[1:]]
        )
        if target_info.type == FileType.Directory or any(
            info.is_file for info in parent_infos
        ):
            return None
        # On a task retry, an earlier attempt may have already moved the staged file.
        if staged_info.is_file or not target_info.is_file:
            self._move(staged_path, target_path)
        return name

    def write(self, name: str, source: BinaryIO) -> None:
        """Copy a stream to a staging file, then move it to its target path."""
        if self.place(self.stage(source)["draft"], name) is None:
            raise FileExistsError(
                f"{name} clashes with a file or folder in {self.target.path}"
            )

    def withdraw(self, name: str, destination: Folder) -> None:
        """Move a file, if it still exists, to another folder on the same file system."""
        path = join_path(self.target.path, sanitize_file_name(name))
        if self.target.file_system.get_file_info(path).is_file:
            self._move(path, join_path(destination.path, sanitize_file_name(name)))

    def _move(self, source: str, target: str) -> None:
        if posixpath.dirname(target) != self.target.path:
            self.target.file_system.create_dir(posixpath.dirname(target))
        self.target.file_system.move(source, target)


@contextmanager
def file_writer(spark: SparkSession, location: str) -> Iterator[AtomicFileWriter]:
    """Yield a writer for use in tasks. The Spark action must finish inside the `with` block."""
    with temporary_folder(spark, location, "_incoming") as staging_dir:
        yield AtomicFileWriter(
            Folder.at(spark, location), Folder.at(spark, staging_dir)
        )


def write_files(files_df: DataFrame, location: str) -> None:
    """Write each row's `content` to `location` under its `file_name`."""
    with file_writer(files_df.sparkSession, location) as writer:

        def write_file(file: dict) -> list[dict]:
            writer.write(
                file["file_name"].replace("/", "%2F"), io.BytesIO(file["content"])
            )
            return []

        force_evaluation(
            map_files(
                files_df.select("file_name", "content"), write_file, "file_name STRING"
            )
        )
