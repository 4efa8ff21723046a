"""A fact table that grows through small incremental loads and is compacted into large files.

Each load or compaction is a versioned folder, committed once its success marker exists. The table
consists of the latest compaction and all later loads, so a compaction atomically replaces its
inputs on commit, and an interrupted compaction leaves the data unchanged.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe import paths
from tallyframe.functions.parsing import as_int
from tallyframe.operators.ranking import with_position
from tallyframe.operators.skew import broadcast_if_small, repartition_across_cores
from tallyframe.schema import COUNTERS, FACT_COLUMNS, build_schema_ddl
from tallyframe.sinks.parquet import SUCCESS_MARKER, IncompleteTableError, write_table
from tallyframe.workspace import materialize

FILE_ROWS = 500_000

_LOAD, _COMPACTION = "load", "compaction"
_SCHEMA = build_schema_ddl(FACT_COLUMNS, integers=COUNTERS)
# Partition value for a round and state. The hash distinguishes codes that would otherwise collide
# as folder names, such as codes that differ only in case, or empty versus null.
_FOLDER = """concat_ws('-', round_no, left(regexp_replace(sg_uf, '[^A-Z]', ''), 8),
                       hex(xxhash64(round_no IS NULL, round_no, sg_uf)))"""
# Input files are split into row ranges (`stretch_no`) the size of an output file, and the rows of
# each range are counted in small blocks.
_STRETCH = ("round_state", "source", "stretch_no")
_BLOCK = (*_STRETCH, "block_no")
_BLOCK_ROWS = 16_384


def _with_partition_key(facts: DataFrame) -> DataFrame:
    with_round_no = facts.withColumn("round_no", as_int("nr_turno"))
    return with_round_no.withColumn("round_state", F.expr(_FOLDER)).drop("round_no")


def _with_block(facts: DataFrame, file_rows: int) -> DataFrame:
    return facts.selectExpr(
        "*",
        "xxhash64(file) AS source",
        f"row_index DIV {file_rows} AS stretch_no",
        f"row_index DIV {_BLOCK_ROWS} AS block_no",
    )


def _compute_block_sizes(facts: DataFrame) -> DataFrame:
    """Return the row `count` and cumulative offset (`before`) for each block of each partition.

    `start` is the first row's index, or null if rows from other partitions are interleaved.
    """
    window = Window.partitionBy("round_state").orderBy(
        "source", "stretch_no", "block_no"
    )
    row_offset = F.sum("count").over(window) - F.col("count")
    blocks = facts.groupBy(*_BLOCK).agg(
        F.expr("count(*) AS count"),
        F.expr(
            "if(max(row_index) - min(row_index) < count(*), min(row_index), NULL) AS start"
        ),
    )
    return blocks.withColumn("before", row_offset)


def _filter_to_block_files(facts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Filter facts to the input files containing `blocks`, without opening any other file."""
    # Spark prunes files for a filter on the file path, but not for a join.
    source_ids = [row.source for row in blocks.select("source").distinct().collect()]
    return facts.filter(F.col("source").isin(source_ids))


def _with_file_no(facts: DataFrame, blocks: DataFrame, file_rows: int) -> DataFrame:
    """Assign a `file_no` to every `file_rows` rows of a partition, without shuffling the facts.

    A partition has at most one output file boundary per row range, derived from the `start` of its
    block. Only boundary blocks with interleaved partitions are rescanned to number their rows.
    """
    with_capacity = blocks.withColumn("room", file_rows - F.col("before") % file_rows)
    interleaved_blocks = with_capacity.filter("room <= count AND start IS NULL")
    capacity_lookup = broadcast_if_small(interleaved_blocks.select(*_BLOCK, "room"))
    rescanned = _filter_to_block_files(facts, interleaved_blocks)
    row_indexes = materialize(
        rescanned.select(*_BLOCK, "row_index").join(capacity_lookup, list(_BLOCK))
    )
    last_rows = (
        with_position(row_indexes, _STRETCH, F.col("block_no"), ["row_index"])
        .filter("position = room")
        .selectExpr(*_STRETCH, "row_index AS last_row")
    )
    file_boundaries = (
        with_capacity.withColumn(
            "last_row", F.expr("if(room <= count, start + room - 1, NULL)")
        )
        .unionByName(last_rows, allowMissingColumns=True)
        .groupBy(*_STRETCH)
        .agg(
            F.expr(f"min(before) DIV {file_rows} AS file_no"),
            F.min("last_row").alias("last_row"),
        )
    )
    file_no = F.expr("file_no + if(row_index > last_row, 1, 0)")
    return facts.join(broadcast_if_small(file_boundaries), list(_STRETCH)).withColumn(
        "file_no", file_no
    )


@dataclass(frozen=True)
class FactTable:
    """A fact table stored under `path`. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def append(self, facts: DataFrame) -> None:
        """Append facts as a single atomic load."""
        write_table(facts.to(StructType.fromDDL(_SCHEMA)), self._next_folder(_LOAD))

    def read(self) -> DataFrame:
        """Read the current snapshot, returning each stored fact exactly once."""
        return self._with_files().drop("file")

    def layout(self) -> DataFrame:
        """Return the row count, vote total and data file count per round and state."""
        grouped = self._with_files().groupBy(
            as_int("nr_turno").alias("nr_turno"), "sg_uf"
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.sum("qt_votos").alias("votes"),
            F.count_distinct("file").cast("int").alias("file_count"),
        )

    def compact(self, file_rows: int = FILE_ROWS) -> None:
        """Rewrite the table partitioned by round and state, with at most `file_rows` rows per file.

        Rows are counted per partition and input file, then a single shuffle sends each batch of
        `file_rows` rows to one task. This gives each partition the fewest files possible, whatever
        its size. Superseded folders are soft-deleted after the compaction commits.
        """
        facts = _with_block(
            _with_partition_key(self._with_files("_metadata.row_index")), file_rows
        )
        blocks = materialize(_compute_block_sizes(facts))
        row_count = blocks.agg(F.sum("count")).first()[0] or 0
        with_file_no = _with_file_no(facts, blocks, file_rows)
        repartitioned = repartition_across_cores(
            with_file_no, ["round_state", "file_no"], row_count
        )
        superseded_folders = self._folders()
        output_folder = self._next_folder(_COMPACTION)
        output_df = repartitioned.select(*FACT_COLUMNS, "round_state")
        write_table(
            output_df, output_folder, file_rows=file_rows, partition_by=["round_state"]
        )
        for name in superseded_folders.values():
            paths.retire(self.spark, paths.join_path(self.path, name))

    def _folders(self) -> dict[int, str]:
        """Return committed load and compaction folder names, keyed and sorted by version."""
        markers = paths.glob_paths(self.spark, self.path, f"[0-9]*-*/{SUCCESS_MARKER}")
        names = sorted(marker.split("/")[-2] for marker in markers)
        return {int(name.partition("-")[0]): name for name in names}

    def _next_folder(self, kind: str) -> str:
        return paths.join_path(
            self.path, f"{max(self._folders(), default=-1) + 1:08d}-{kind}"
        )

    def _with_files(self, *extra_cols: str) -> DataFrame:
        folders = self._folders()
        base_version = max(
            (v for v, name in folders.items() if name.endswith(_COMPACTION)), default=0
        )
        required_versions = range(base_version, max(folders, default=0) + 1)
        if missing := set(required_versions) - set(folders):
            raise IncompleteTableError(f"load {min(missing)} of {self.path} is missing")
        base_path, *load_paths = (
            paths.join_path(paths.escape_glob(self.path), folders[v])
            for v in required_versions
        )
        # Only the base version can be a compaction, whose partitioned layout needs a separate scan.
        scans = [
            self.spark.read.schema(_SCHEMA).parquet(*p)
            for p in ([base_path], load_paths)
            if p
        ]
        columns = (*FACT_COLUMNS, "_metadata.file_path AS file", *extra_cols)
        return reduce(DataFrame.union, (scan.selectExpr(*columns) for scan in scans))


def compact_facts(
    spark: SparkSession, path: str, file_rows: int = FILE_ROWS
) -> FactTable:
    """Compact the fact table at `path` and return it."""
    table = FactTable(spark, path)
    table.compact(file_rows)
    return table
