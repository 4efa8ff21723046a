"""Unoptimised reference parsers for bulletin files and archives, using the standard library."""

import csv
import io
import re
import zipfile
import zlib

from tallyframe.schema import RAW_COLUMNS
from tests.support.builders import read_parquet_rows


def parse_int(text):
    match = re.fullmatch(r"\s*([+-]?\d+)\s*", text or "", re.ASCII)
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def total(values):
    """Return the sum of the non-null values, or None if there are none."""
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def split_lines(content):
    return re.split(r"\r?\n", content.decode("latin-1"))


def split_fields(line):
    # Mask embedded carriage returns, which the csv module would treat as line terminators.
    fields = next(csv.reader([line.replace("\r", "␍")], delimiter=";"))
    return [field.replace("␍", "\r") for field in fields]


def parse(content):
    header, *lines = split_lines(content)
    records = [
        dict(zip(split_fields(header), split_fields(line))) for line in lines if line
    ]
    return [
        {name: record.get(name.upper()) or None for name in RAW_COLUMNS}
        for record in records
    ]


def read_raw_file_rows(data_dir):
    return [
        row
        for file in read_parquet_rows(data_dir, "raw_files")
        for row in parse(file["content"])
    ]


def read_landing_archives(data_dir):
    """Map each landing archive, in key order, to its (name, content) files, or None if corrupt."""
    archives = {}
    for item in sorted(
        read_parquet_rows(data_dir, "landing_objects"), key=lambda o: o["object_key"]
    ):
        if re.fullmatch(r"landing/[^/]*\.zip", item["object_key"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(item["content"]))
                members = [member for member in archive.filelist if not member.is_dir()]
                files = [
                    (m.filename.removeprefix("./"), archive.read(m)) for m in members
                ]
            except (zipfile.BadZipFile, zlib.error):
                files = None
            archives[item["object_key"]] = files
    return archives


def extract_data_files(data_dir):
    """Map each data file to its final (object_key, content) after extraction in key order."""
    return {
        name: (key, content)
        for key, files in read_landing_archives(data_dir).items()
        for name, content in files or []
        if name.endswith(".csv")
        and not name.startswith("/")
        and ".." not in name.split("/")
    }
