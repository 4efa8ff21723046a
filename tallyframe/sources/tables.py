"""Readers for the Parquet input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.paths import join_path
from tallyframe.schema import RAW_COLUMNS, build_schema_ddl

TABLE_SCHEMAS = {
    "ballot_rows": build_schema_ddl(RAW_COLUMNS),
    "raw_files": "file_name STRING, modified_at TIMESTAMP, content BINARY",
    "landing_objects": "object_key STRING, modified_at TIMESTAMP, content BINARY",
    "bulletin_feed": """
        message_id BIGINT, section_id BIGINT, sg_uf STRING, nr_turno INT, revision INT,
        sent_at TIMESTAMP, received_at TIMESTAMP, qt_aptos INT, qt_comparecimento INT,
        entries ARRAY<STRUCT<nr_votavel: STRING, qt_votos: INT>>, seal STRING""",
    "ballot_corrections": """
        correction_id BIGINT, issued_at TIMESTAMP, change_kind STRING, nr_turno INT, sg_uf STRING,
        nr_zona STRING, nr_secao STRING, cd_cargo_pergunta INT, nr_votavel STRING, qt_votos INT,
        reason STRING""",
    "polling_sections": """
        section_id BIGINT, sg_uf STRING, nr_zona STRING, nr_secao STRING, nm_municipio STRING,
        place_id BIGINT, x_m INT, y_m INT, urban BOOLEAN, registered INT, aged_under_25 INT,
        aged_over_69 INT, graduates INT""",
    "candidates": """
        candidate_id BIGINT, cd_cargo_pergunta INT, sg_uf STRING, nr_votavel STRING,
        ballot_name STRING, nr_partido STRING, sg_partido STRING, standing STRING""",
    "federal_units": """
        sg_uf STRING, nm_uf STRING, macro_area STRING, federal_seats INT, state_seats INT""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(source_dir))
