"""The CSV dialect of bulletin files: Spark reader options, audit expressions and an in-task parser."""

import codecs
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps Python's canonical codec names to Spark charset names. Python resolves aliases like latin1.
_CHARSETS = {"ascii": "US-ASCII", "iso8859-1": "ISO-8859-1", "utf-8": "UTF-8"}
_QUOTED_FIELD_PATTERN = '"[^"]*"?'


@dataclass(frozen=True)
class Dialect:
    """A delimited format with a header row, one record per line and optional double quoting."""

    separator: str = ";"
    encoding: str = "latin1"

    def __post_init__(self) -> None:
        if len(self.separator.encode()) != 1 or self.separator in '"\r\n':
            raise ValueError(f"unusable separator {self.separator!r}")
        if codecs.lookup(self.encoding).name not in _CHARSETS:
            raise ValueError(f"encoding must be one of {', '.join(_CHARSETS.values())}")

    @property
    def _separator_pattern(self) -> str:
        return rf"\x{ord(self.separator):02x}"

    @property
    def _field_pattern(self) -> str:
        """Regex for a field and its trailing separator; the capture excludes enclosing quotes."""
        separator = self._separator_pattern
        quoted = '(?<=")[^"]*(?:""[^"]*)*+'
        unquoted = f"[^{separator}]*"
        return f'"?({quoted}|{unquoted})"?{separator}'

    def csv_options(self) -> dict[str, str]:
        """Return the Spark CSV reader options for this dialect."""
        return {
            "sep": self.separator,
            "encoding": _CHARSETS[codecs.lookup(self.encoding).name],
            "header": "true",
            "escape": '"',
            # Without these, a CR inside a field would end the line and NULs would be dropped.
            "lineSep": "\n",
            "charToEscapeQuoteEscaping": "\uffff",
            # The parser misaligns fields when it skips one that contains a doubled quote.
            "columnPruning": "false",
        }

    def header(self, first_line: bytes) -> list[str]:
        """Parse the column names from the first line of a file."""
        return self._split(re.sub(r"\r?\n", "", first_line.decode(self.encoding)))

    def lines(self, content_column: str) -> Column:
        """Decode a binary column and split it into lines on LF or CRLF."""
        text = F.decode(content_column, _CHARSETS[codecs.lookup(self.encoding).name])
        return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")

    def fields(self, line: Column) -> Column:
        """Split a line into fields and unquote them."""
        terminated_line = F.concat(line, F.lit(self.separator))
        fields = F.regexp_extract_all(terminated_line, F.lit(self._field_pattern), 1)
        return F.transform(
            fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
        )

    def field_count(self, line: Column) -> Column:
        """Count the fields in a line as the number of unquoted separators plus one."""
        # Quoted separators are rare, and checking for them is much cheaper than removing quoted text.
        no_quoted_sep_pattern = (
            rf'^[^"]*+(?:"[^"{self._separator_pattern}]*+"[^"]*+)*+\z'
        )
        cleaned_line = F.when(line.rlike(no_quoted_sep_pattern), line).otherwise(
            F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
        )
        return F.array_size(F.split(cleaned_line, re.escape(self.separator)))

    def parse(self, content: bytes, columns: Sequence[str]) -> pa.Table:
        """Parse a file into one row of strings per non-empty data line. Runs inside a task.

        Columns are looked up in the header by their uppercase name. Empty and missing fields become
        null, and extra fields are ignored.
        """
        first_line, _, body = (
            content.decode(self.encoding).replace("\r\n", "\n").partition("\n")
        )
        header = self._split(first_line)
        schema = pa.schema(dict.fromkeys(map(str.upper, columns), pa.string()))
        table, fallback_lines = self._read_regular_lines(body, header, schema)
        records = [
            {name: field for name, field in zip(header, self._split(line)) if field}
            for line in fallback_lines
            if line
        ]
        if records:
            table = pa.concat_tables([table, pa.Table.from_pylist(records, schema)])
        return table.rename_columns(list(columns))

    def _split(self, line: str) -> list[str]:
        fields = re.findall(self._field_pattern, line + self.separator)
        return [field.replace('""', '"') for field in fields]

    def _read_regular_lines(
        self, body: str, header: list[str], schema: pa.Schema
    ) -> tuple[pa.Table, list[str]]:
        """Return a table of the lines Arrow can parse, and the remaining lines as raw text.

        Arrow requires the field count to match the header and treats a lone CR as a line ending.
        """
        fallback_lines = []
        if "\r" in body:
            lines = body.split("\n")
            fallback_lines = [line for line in lines if "\r" in line]
            body = "\n".join(line for line in lines if "\r" not in line)
        if not body.strip("\n"):
            return schema.empty_table(), fallback_lines

        def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
            fallback_lines.append(row.text)
            return "skip"

        data = body.encode()
        table = arrow_csv.read_csv(
            pa.BufferReader(data),
            arrow_csv.ReadOptions(
                column_names=header, block_size=len(data) + 1, use_threads=False
            ),
            arrow_csv.ParseOptions(
                delimiter=self.separator, invalid_row_handler=handle_invalid_row
            ),
            arrow_csv.ConvertOptions(
                column_types=schema,
                include_columns=schema.names,
                include_missing_columns=True,
                null_values=[""],
                strings_can_be_null=True,
                check_utf8=False,
            ),
        )
        return table, fallback_lines


BULLETIN_DIALECT = Dialect()
