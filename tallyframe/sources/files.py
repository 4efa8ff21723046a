"""Utilities for listing files in shared storage and reading them on executors.

Spark's built-in file sources skip empty files and names that begin with `_` or `.`. Every
delivered file must be accounted for, including empty archives, so the publishing jobs read
directories through Arrow's file systems instead.
"""

import io
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.operators.skew import repartition_across_cores
from tallyframe.paths import exists, join_path, qualify
from tallyframe.workspace import materialize

BATCH_BYTES = 2 * 2**20
READ_AHEAD_BYTES = 2**20

_LISTING_SCHEMA = "file_name STRING, modified_at TIMESTAMP, size_bytes BIGINT"
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_location(uri: str) -> tuple[str, str]:
    """Split a Hadoop URI into an Arrow file system root URI and the path within it."""
    scheme, authority, path = re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri).groups(
        ""
    )
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/", path


@dataclass(frozen=True)
class Folder:
    """A serializable reference to a directory in shared storage, for use in tasks."""

    file_system: arrow_fs.FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        """Create a Folder, resolving the location the same way as the Spark session."""
        root_uri, path = to_arrow_location(qualify(spark, location))
        file_system, root = arrow_fs.FileSystem.from_uri(root_uri)
        return cls(file_system, root.rstrip("/") + path)

    def open(self, name: str, buffer_size: int = READ_AHEAD_BYTES) -> BinaryIO:
        """Open a file for buffered, seekable reading."""
        file = self.file_system.open_input_file(join_path(self.path, name))
        return io.BufferedReader(file, buffer_size)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return a non-recursive snapshot of a directory's file_name, modified_at and size_bytes."""
    if not exists(spark, location):
        raise FileNotFoundError(f"there is no folder at {location}")
    folder = Folder.at(spark, location)

    def list_folder(_: dict) -> Iterator[pa.Table]:
        entries = folder.file_system.get_file_info(arrow_fs.FileSelector(folder.path))
        files = [entry for entry in entries if entry.is_file]
        fields = {
            "file_name": "base_name",
            "modified_at": "mtime",
            "size_bytes": "size",
        }
        yield pa.table(
            {name: [getattr(f, field) for f in files] for name, field in fields.items()}
        )

    return materialize(
        map_files(spark.range(1, numPartitions=1), list_folder, _LISTING_SCHEMA)
    )


def read_whole_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory as file_name, modified_at and content; each file must fit in task memory."""
    folder = Folder.at(spark, location)

    def read_file(file_row: dict) -> Iterator[dict]:
        with folder.open(file_row["file_name"]) as stream:
            yield {"content": stream.read()}

    files_df = repartition_across_cores(list_files(spark, location), ["file_name"])
    return map_files(
        files_df, read_file, "file_name STRING, modified_at TIMESTAMP, content BINARY"
    )


def repartition_files(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame of files across all cores if its scan would leave most of them idle.

    Compressed files take far more work per stored byte than Spark assumes when it sizes splits.
    A DataFrame that already has enough partitions is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores / 2 else df
    )


def _rebatch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for table in tables:
        pending.append(table)
        pending_bytes += table.get_total_buffer_size() + 2**12
        if pending_bytes >= BATCH_BYTES:
            yield from pa.concat_tables(pending).combine_chunks().to_batches()
            pending, pending_bytes = [], 0
    if pending:
        yield from pa.concat_tables(pending).combine_chunks().to_batches()


def map_files(
    files_df: DataFrame, func: Callable[[dict], Iterable], schema: str
) -> DataFrame:
    """Apply `func` to each file row on the executors and return its output as a DataFrame.

    `func` may yield single rows as dicts or multiple rows as Arrow tables. Columns of `schema`
    missing from its output are filled from the input row, or with null. Output is emitted in
    batches of a few megabytes, so a task never holds a large file's entire output in memory.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def align_schema(file_row: dict, rows: dict | pa.Table) -> pa.Table:
        if isinstance(rows, dict):
            return pa.Table.from_pylist([file_row | rows], arrow_schema)
        columns = dict(zip(rows.column_names, rows.columns))
        for field in arrow_schema:
            if field.name not in columns:
                value = pa.scalar(file_row.get(field.name), field.type)
                columns[field.name] = pa.repeat(value, len(rows))
        return pa.table(columns, arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        return _rebatch_tables(
            align_schema(file, rows) for file in files for rows in func(file)
        )

    return files_df.mapInArrow(process_partition, output_schema)
