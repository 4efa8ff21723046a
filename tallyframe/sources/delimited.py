"""Read delimited bulletin files, resolving columns by name from each file's header.

Spark's CSV source applies one header to all files by position, which would misalign values in files
with reordered or missing columns. Headers are therefore read first, and each common layout gets its
own CSV scan. Arrow's reader handles the rest inside tasks: archive members, files that Spark would
skip or decompress based on their name, and uncommon layouts.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.parsing import as_int, quote_identifier
from tallyframe.operators.skew import repartition_across_cores
from tallyframe.paths import join_path, escape_glob
from tallyframe.schema import (
    FACT_SOURCE_COLUMNS,
    PRESIDENT,
    RAW_COLUMNS,
    build_schema_ddl,
)
from tallyframe.sources.dialect import BULLETIN_DIALECT, Dialect
from tallyframe.sources.files import Folder, list_files, map_files, repartition_files
from tallyframe.workspace import materialize

# Number of bytes of a file that a task buffers at a time.
BLOCK_BYTES = 2 * 2**20
# A layout gets its own scan if it covers at least 1/MAX_SCANS of the total bytes, which keeps the
# query plan small, or if it has a file large enough to split across tasks.
MAX_SCANS = 20
LARGE_FILE_BYTES = 128 * 2**20

_HEADER_BYTES = 2**13
_OFFICE_FIELD = "CD_CARGO_PERGUNTA"
_SAFE_FILE_NAME_PATTERN = r"(?i)^[\p{L}\d][\p{L}\w .()+-]*\.(csv|tsv|txt)\z"


@dataclass(frozen=True)
class BulletinReader:
    """Reads the given `columns` of bulletin files as strings.

    If `offices` is set, rows for other offices are filtered out during parsing.
    """

    columns: Sequence[str] = RAW_COLUMNS
    offices: Sequence[int] | None = None
    dialect: Dialect = BULLETIN_DIALECT
    block_bytes: int = BLOCK_BYTES

    def read_folder(
        self, spark: SparkSession, location: str, files_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the data lines of every file directly under a folder, adding a `file_name` column.

        If `files_df` (file_name, size_bytes) is given, only those files are read. CSV scans treat
        a trailing CR in a field as part of a line ending.
        """
        folder = Folder.at(spark, location)
        files_df = self._with_layouts(
            folder, list_files(spark, location) if files_df is None else files_df
        )
        layouts = _find_common_layouts(files_df)
        scans = [
            self._scan(
                spark,
                [join_path(escape_glob(location), name) for name in names],
                layout,
            )
            for layout, names in layouts.items()
        ]

        def parse_file(file: dict) -> Iterator[pa.Table]:
            with folder.open(file["file_name"]) as stream:
                yield from self.parse_stream(stream)

        fallback_files_df = files_df.filter(
            F.col("layout").isNull() | ~F.col("layout").isin(list(layouts))
        )
        parsed_df = map_files(
            fallback_files_df,
            parse_file,
            build_schema_ddl(["file_name", *self.columns]),
        )
        return reduce(DataFrame.unionByName, [*scans, parsed_df])

    def _with_layouts(self, folder: Folder, files_df: DataFrame) -> DataFrame:
        """Return the non-empty files, with a `layout` for those that Spark can scan.

        A layout has one line per header field: its name if selected, otherwise an empty string.
        """
        selected_columns = {name.upper() for name in self.columns}

        def read_header(file: dict) -> Iterator[dict]:
            with folder.open(file["file_name"], _HEADER_BYTES) as stream:
                header = self.dialect.header(stream.readline())
            names = [name if name in selected_columns else "" for name in header]
            yield {
                "layout": "\n".join(names) if file["ordinary"] and any(names) else None
            }

        non_empty_df = files_df.filter("size_bytes > 0").select(
            "file_name",
            "size_bytes",
            F.col("file_name").rlike(_SAFE_FILE_NAME_PATTERN).alias("ordinary"),
        )
        schema = "file_name STRING, size_bytes BIGINT, layout STRING"
        return materialize(
            map_files(
                repartition_across_cores(non_empty_df, ["file_name"]),
                read_header,
                schema,
            )
        )

    def _scan(self, spark: SparkSession, paths: list[str], layout: str) -> DataFrame:
        header = layout.split("\n")
        schema = build_schema_ddl(f"_{index}" for index in range(len(header)))
        # With CRLF endings, the last field on a line keeps the CR, and any column may be last.
        strip_cr_template = (
            r"nullif(if(endswith({0}, '\r'), left({0}, length({0}) - 1), {0}), '')"
        )
        field_exprs = {
            name: strip_cr_template.format(f"_{index}")
            for index, name in enumerate(header)
        }
        raw_df = spark.read.options(**self.dialect.csv_options()).csv(paths, schema)
        lines_df = raw_df.filter(self._may_be_wanted(header)).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            *(
                f"{field_exprs.get(c.upper(), 'string(NULL)')} AS {quote_identifier(c)}"
                for c in self.columns
            ),
        )
        if self.offices is None:
            return lines_df
        return lines_df.filter(as_int("cd_cargo_pergunta").isin(*self.offices))

    def _may_be_wanted(self, header: list[str]) -> str:
        """Build a pushdown predicate that the CSV source applies before converting other fields.

        A substring match is safe because every representation of an office code contains its digits.
        """
        if not self.offices or _OFFICE_FIELD not in header:
            return "true"
        index = header.index(_OFFICE_FIELD)
        return " OR ".join(
            f"contains(_{index}, '{abs(office)}')" for office in self.offices
        )

    def read_contents(self, files_df: DataFrame) -> DataFrame:
        """Parse each file's `content` into one row per data line, keeping the other columns."""
        passthrough_fields = [
            f"{quote_identifier(name)} {dtype}"
            for name, dtype in files_df.dtypes
            if name != "content"
        ]
        schema = ", ".join([*passthrough_fields, build_schema_ddl(self.columns)])

        def read_content(file: dict) -> Iterator[pa.Table]:
            return self.parse_stream(io.BytesIO(file["content"]))

        return map_files(repartition_files(files_df), read_content, schema)

    def parse_stream(self, stream: BinaryIO) -> Iterator[pa.Table]:
        """Parse the data lines of an open file, yielding one Arrow table per block."""
        header = stream.readline()
        while block := stream.read(self.block_bytes):
            rest_of_line = b"" if block.endswith(b"\n") else stream.readline()
            yield self._parse(header + block + rest_of_line)

    def _parse(self, content: bytes) -> pa.Table:
        table = self.dialect.parse(content, self.columns)
        if self.offices is None:
            return table
        office_pattern = (
            rf"^[[:space:]]*\+?0*({'|'.join(map(str, self.offices))})[[:space:]]*$"
        )
        return table.filter(
            pc.match_substring_regex(table["cd_cargo_pergunta"], office_pattern)
        )


PRESIDENTIAL_READER = BulletinReader(FACT_SOURCE_COLUMNS, (PRESIDENT,))


def _find_common_layouts(files_df: DataFrame) -> dict[str, list[str]]:
    """Collect the file names for each common layout, which Spark needs to plan the scans."""
    total_bytes = files_df.select(F.sum("size_bytes")).scalar()
    common_layouts_df = (
        files_df.filter("layout IS NOT NULL")
        .groupBy("layout")
        .agg(
            F.collect_list("file_name").alias("names"),
            F.sum("size_bytes").alias("bytes"),
            F.max("size_bytes").alias("largest"),
        )
        .filter(
            (F.col("bytes") * MAX_SCANS >= total_bytes)
            | (F.col("largest") >= LARGE_FILE_BYTES)
        )
    )
    return dict(common_layouts_df.select("layout", "names").collect())
