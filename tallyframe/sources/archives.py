"""List, validate and extract ZIP archives from a landing folder on the executors."""

import io
import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.skew import broadcast_if_small, repartition_across_cores
from tallyframe.paths import join_path
from tallyframe.schema import build_schema_ddl
from tallyframe.sources.delimited import BulletinReader
from tallyframe.sources.files import Folder, list_files, map_files, repartition_files

LANDING_FOLDER = "landing"
ARCHIVE_SUFFIX = ".zip"
DATA_SUFFIX = ".csv"
ANY_SUFFIX = "*"

INVENTORY_SCHEMA = """
    object_key STRING, damage STRING,
    members ARRAY<STRUCT<member_no: INT, member_name: STRING, size_bytes: BIGINT>>"""
MEMBER_KEY = ("object_key", "member_no")

# Takes a member's metadata (member_no, member_name) and byte stream; yields rows for `map_files`.
Visitor = Callable[[dict, BinaryIO], Iterable]

_CHUNK_BYTES = 2**20
# Exceptions that extracting a malformed archive can raise.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Any other OSError from storage may be transient, so it fails the task and lets Spark retry.
_CORRUPT_BZIP2_MESSAGE = "Invalid data stream"


def _key_prefix(folder: str) -> str:
    return folder.rstrip("/") + "/" if folder.strip("/") else ""


def is_direct_child(folder: str, suffix: str = ANY_SUFFIX) -> Column:
    """Check whether `object_key` is directly under `folder` and ends with `suffix`."""
    key = F.col("object_key")
    prefix = _key_prefix(folder)
    in_folder = key.startswith(prefix) & ~F.substr(
        key, F.lit(len(prefix) + 1)
    ).contains("/")
    if suffix == ANY_SUFFIX:
        return in_folder
    return in_folder & key.endswith("." + suffix.removeprefix("."))


class _CorruptArchiveError(Exception):
    """Raised when an archive is corrupt and cannot be extracted."""


@contextmanager
def _wrap_corruption_errors(in_store: bool) -> Iterator[None]:
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        if (
            in_store
            and isinstance(error, OSError)
            and str(error) != _CORRUPT_BZIP2_MESSAGE
        ):
            raise
        raise _CorruptArchiveError(f"{type(error).__name__}: {error}") from error


class _MemberStream(io.RawIOBase):
    """A member's byte stream. Only read errors count as corruption, not errors in the consumer."""

    def __init__(
        self, member: BinaryIO, guard: Callable[[], AbstractContextManager]
    ) -> None:
        self._member, self._guard = member, guard

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        with self._guard():
            return self._member.readinto(buffer)


def _normalize_member_name(name: str) -> str:
    """Remove empty and `.` path segments. Names with a `..` segment are returned unchanged."""
    return name if ".." in name.split("/") else posixpath.normpath(name)


def _visit_members(source: BinaryIO, in_store: bool, visitor: Visitor) -> Iterator:
    """Yield the output of `visitor` for each member, followed by a row listing the members."""
    guard = partial(_wrap_corruption_errors, in_store)
    members = []
    with guard():
        archive = zipfile.ZipFile(source)
    for member_no, entry in enumerate(archive.infolist()):
        with guard():
            if not 0 <= entry.header_offset < archive.start_dir:
                raise zipfile.BadZipFile(
                    f"member {entry.filename!r} lies outside the archive"
                )
            member_file = archive.open(entry)
        with member_file, io.BufferedReader(
            _MemberStream(member_file, guard)
        ) as stream:
            if not entry.is_dir():
                member = dict(
                    member_no=member_no,
                    member_name=_normalize_member_name(entry.filename),
                )
                yield from visitor(member, stream)
                members.append(member | {"size_bytes": entry.file_size})
            # Drain the stream, since the checksum is only verified after the last byte is read.
            while stream.read(_CHUNK_BYTES):
                pass
    yield {"members": members}


@dataclass(frozen=True)
class Landing:
    """The archives in a landing folder of an object store.

    `objects` has one row per archive, with its bytes in a `content` column. If `store` is given,
    tasks stream the bytes from that folder instead, which supports archives of any size.
    """

    objects: DataFrame
    store: Folder | None = None

    @classmethod
    def from_table(
        cls,
        objects_df: DataFrame,
        folder: str = LANDING_FOLDER,
        suffix: str = ARCHIVE_SUFFIX,
    ) -> "Landing":
        """Select archives from a table of object_key, modified_at and content."""
        archives_df = objects_df.filter(is_direct_child(folder, suffix))
        return cls(
            archives_df.withColumn("size_bytes", F.length("content").cast("bigint"))
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        store: str,
        folder: str = LANDING_FOLDER,
        suffix: str = ARCHIVE_SUFFIX,
    ) -> "Landing":
        """Select archives from the files in `store/folder`; keys are relative to `store`."""
        key = F.concat(F.lit(_key_prefix(folder)), "file_name").alias("object_key")
        files_df = list_files(spark, join_path(store, folder))
        objects_df = files_df.select(key, "modified_at", "size_bytes")
        return cls(
            objects_df.filter(is_direct_child(folder, suffix)), Folder.at(spark, store)
        )

    def listing(self) -> DataFrame:
        """Return each archive's key, modification time and size without opening it."""
        return self.objects.select("object_key", "modified_at", "size_bytes")

    def inventory(self) -> DataFrame:
        """Return one row per archive with its members, or `damage` if any fails to extract."""
        return select_inventory(self.unpack(lambda member, stream: ()))

    def unpack(self, visitor: Visitor, *fields: str) -> DataFrame:
        """Decompress each archive once, validating it and passing its members to `visitor`.

        The result contains the rows yielded by `visitor`, with the given DDL `fields` and member
        columns, plus one row per archive for `select_inventory`. Corruption and duplicate names are
        only known afterwards, so persist the result and filter it with `standing_rows`. Archive
        bytes never pass through a join.
        """
        store = self.store

        def unpack_archive(row: dict) -> Iterator:
            with (
                store.open(row["object_key"]) if store else io.BytesIO(row["content"])
            ) as source:
                try:
                    yield from _visit_members(source, store is not None, visitor)
                except _CorruptArchiveError as error:
                    yield {"damage": str(error)}

        repartitioned_df = (
            repartition_across_cores(self.objects, ["object_key"])
            if store
            else repartition_files(self.objects)
        )
        schema = ", ".join(
            [INVENTORY_SCHEMA, "member_no INT, member_name STRING", *fields]
        )
        return map_files(repartitioned_df, unpack_archive, schema)

    def lines(self, reader: BulletinReader) -> DataFrame:
        """Parse the data lines of top-level CSV members block by block, using `unpack`."""

        def parse_member(member: dict, stream: BinaryIO) -> Iterator[pa.Table]:
            member_no = member["member_no"]
            name = member["member_name"]
            if name.endswith(DATA_SUFFIX) and "/" not in name:
                for batch in reader.parse_stream(stream):
                    tagged_batch = batch.append_column(
                        "member_no", pa.repeat(member_no, len(batch))
                    )
                    yield tagged_batch.append_column(
                        "member_name", pa.repeat(name, len(batch))
                    )

        return self.unpack(parse_member, build_schema_ddl(reader.columns))


def select_inventory(unpacked_df: DataFrame) -> DataFrame:
    """Return the archive-level rows from the output of `Landing.unpack`."""
    return unpacked_df.filter("member_no IS NULL").select(
        "object_key", "damage", "members"
    )


def select_data_members(
    inventory_df: DataFrame, suffixes: Iterable[str] = (DATA_SUFFIX,)
) -> DataFrame:
    """Return one row per member whose name ends with one of `suffixes`, from valid archives."""
    suffix_array = F.lit([suffixes] if isinstance(suffixes, str) else list(suffixes))
    members_df = inventory_df.selectExpr("object_key", "inline(members)")
    return members_df.filter(
        F.exists(suffix_array, lambda suffix: F.col("member_name").endswith(suffix))
    )


def select_corrupt_archives(inventory_df: DataFrame) -> DataFrame:
    """Return the key and error message of each corrupt archive."""
    return inventory_df.filter("damage IS NOT NULL").select("object_key", "damage")


def select_loadable_members(inventory_df: DataFrame) -> DataFrame:
    """Return the top-level members from `select_data_members`; nested members are not loaded."""
    return select_data_members(inventory_df).filter("NOT contains(member_name, '/')")


def standing_rows(unpacked_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Return the unpacked rows of valid archives, deduplicating members by name.

    For each name, keep the last matching member of the archive with the greatest object_key.
    """
    members_df = inventory_df.selectExpr("object_key", "inline(members)")
    latest_members_df = members_df.groupBy("member_name").agg(
        F.max(F.struct(*MEMBER_KEY)).alias("winner")
    )
    deduplicated_df = unpacked_df.join(
        broadcast_if_small(latest_members_df.select("winner.*")),
        list(MEMBER_KEY),
        "semi",
    )
    return deduplicated_df.drop("member_no", "damage", "members")
