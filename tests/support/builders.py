"""Builders for small test rows, files and archives. All names and numbers are synthetic."""

import io
import warnings
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyframe.schema import RAW_COLUMNS

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
_SECTION_FIELDS = dict(sg_uf=TEXT, nr_zona=TEXT, nr_secao=TEXT)
SCHEMAS = {
    "ballot_rows": dict.fromkeys(RAW_COLUMNS, TEXT),
    "raw_files": dict(file_name=TEXT, modified_at=TIME, content=pa.binary()),
    "landing_objects": dict(object_key=TEXT, modified_at=TIME, content=pa.binary()),
    "bulletin_feed": {
        **dict(
            message_id=LONG, section_id=LONG, sg_uf=TEXT, nr_turno=INT, revision=INT
        ),
        **dict(sent_at=TIME, received_at=TIME, qt_aptos=INT, qt_comparecimento=INT),
        **dict(
            entries=pa.list_(pa.struct(dict(nr_votavel=TEXT, qt_votos=INT))), seal=TEXT
        ),
    },
    "ballot_corrections": {
        **dict(
            correction_id=LONG,
            issued_at=TIME,
            change_kind=TEXT,
            nr_turno=INT,
            **_SECTION_FIELDS,
        ),
        **dict(cd_cargo_pergunta=INT, nr_votavel=TEXT, qt_votos=INT, reason=TEXT),
    },
    "polling_sections": {
        **dict(
            section_id=LONG,
            **_SECTION_FIELDS,
            nm_municipio=TEXT,
            place_id=LONG,
            x_m=INT,
            y_m=INT,
        ),
        **dict(urban=pa.bool_(), registered=INT, aged_under_25=INT, aged_over_69=INT),
        **dict(graduates=INT),
    },
    "candidates": {
        **dict(candidate_id=LONG, cd_cargo_pergunta=INT, sg_uf=TEXT, nr_votavel=TEXT),
        **dict(ballot_name=TEXT, nr_partido=TEXT, sg_partido=TEXT, standing=TEXT),
    },
    "federal_units": dict(
        sg_uf=TEXT, nm_uf=TEXT, macro_area=TEXT, federal_seats=INT, state_seats=INT
    ),
}
POLLS_CLOSE = datetime(2025, 10, 26, 17, tzinfo=UTC)
_BALLOT_DEFAULTS = dict(
    ano_eleicao="2025",
    nr_turno="1",
    sg_uf="AA",
    nm_municipio="SÃO X",
    nr_zona="1",
    nr_secao="1",
    cd_cargo_pergunta="1",
    ds_cargo_pergunta="Presidente",
    nr_partido="11",
    sg_partido="PX",
    dt_bu_recebido="05/10/2025 18:00:00",
    qt_aptos="300",
    qt_comparecimento="250",
    qt_abstencoes="50",
    ds_tipo_votavel="Nominal",
    nr_votavel="11",
    nm_votavel="ANA",
    qt_votos="10",
    nr_urna="7",
    ds_observacao=None,
    qt_eleitores_biometria_nh="5",
)


def at(**offset):
    """Return the timestamp at the given offset from the close of the runoff polls."""
    return POLLS_CLOSE + timedelta(**offset)


def ballot(**values):
    """Build a raw bulletin row, overriding the defaults with the given values."""
    return _BALLOT_DEFAULTS | {
        key: v if v is None else str(v) for key, v in values.items()
    }


def make_message(message_id, section_id, votes=(), **values):
    """Build a feed message with entries from the given (ballot number, votes) pairs."""
    entries = (
        None if votes is None else [dict(nr_votavel=n, qt_votos=v) for n, v in votes]
    )
    defaults = dict(
        sg_uf="AA", nr_turno=2, revision=1, sent_at=at(), received_at=at(minutes=1)
    )
    return (
        defaults
        | dict(message_id=message_id, section_id=section_id, entries=entries)
        | values
    )


def section(section_id, **values):
    """Build a polling section row whose section number defaults to its ID."""
    location = dict(
        sg_uf="AA", nr_zona="1", nr_secao=str(section_id), nm_municipio="SÃO X"
    )
    return location | dict(section_id=section_id, registered=100) | values


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from rows, using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df_from_tuples(spark, column_names, rows):
    """Create a DataFrame from tuples and a space-separated string of column names."""
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def write_data_dir(data_dir, **tables):
    """Write all input tables as Parquet files. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def build_csv_bytes(rows, columns=RAW_COLUMNS, quote_all=True, ending="\n"):
    """Serialise rows as a Latin-1 bulletin CSV file."""

    def format_field(value):
        text = value or ""
        needs_quotes = quote_all or ";" in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [
        [name.upper() for name in columns],
        *([row.get(c) for c in columns] for row in rows),
    ]
    text = "".join(";".join(map(format_field, line)) + ending for line in lines)
    return text.encode("latin-1", errors="replace")


def build_zip_bytes(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as z:
        for name, content in members:
            z.writestr(name, content)
    return buffer.getvalue()


def build_zip_with_bad_checksum(*members):
    """Build a ZIP archive with the given members plus a final one that fails its CRC check."""
    valid_zip = build_zip_bytes(
        *members, ("note.txt", b"intact note"), compression=zipfile.ZIP_STORED
    )
    return valid_zip.replace(b"intact note", b"broken note")


def write_files(directory, files):
    """Write a {relative path: bytes} mapping as files under a directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        Path(directory, name).parent.mkdir(parents=True, exist_ok=True)
        Path(directory, name).write_bytes(content)
    return str(directory)


def write_uncommitted_output(df, path):
    """Simulate a crash during commit by writing data files without a _SUCCESS marker."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
