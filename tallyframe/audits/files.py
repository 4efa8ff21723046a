"""Pre-ingestion audits of archives and raw files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.skew import broadcast_if_small
from tallyframe.schema import RAW_COLUMNS
from tallyframe.sources.archives import Landing, select_data_members
from tallyframe.sources.dialect import BULLETIN_DIALECT, Dialect
from tallyframe.sources.files import repartition_files
from tallyframe.workspace import materialize


def audit_archives(landing: Landing) -> DataFrame:
    """Report each archive's integrity, contents and number of shadowed data files.

    A data file is shadowed if a valid archive with a greater object key has a file of that name.
    """
    inventory_df = materialize(landing.inventory())
    members_df = select_data_members(inventory_df)
    name_collisions_df = (
        members_df.groupBy("member_name")
        .agg(
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
        )
        .filter("first_key < last_key")
    )
    archive_stats_df = (
        members_df.join(broadcast_if_small(name_collisions_df), "member_name", "left")
        .groupBy("object_key")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(size_bytes) AS bytes"),
            F.expr("count_if(object_key < last_key) AS shadowed"),
        )
    )
    return inventory_df.join(archive_stats_df, "object_key", "left").selectExpr(
        "object_key",
        "damage IS NOT NULL AS damaged",
        "array_size(members) AS member_count",
        "if(damage IS NULL, int(coalesce(files, 0)), NULL) AS csv_members",
        "if(damage IS NULL, coalesce(bytes, 0), NULL) AS csv_bytes",
        "if(damage IS NULL, int(coalesce(shadowed, 0)), NULL) AS shadowed_members",
    )


def audit_headers(
    files_df: DataFrame,
    expected_columns: Sequence[str] = RAW_COLUMNS,
    dialect: Dialect = BULLETIN_DIALECT,
) -> DataFrame:
    """Compare each file's header with the expected columns and count its data lines."""
    expected_header = F.lit([name.upper() for name in expected_columns])
    empty_header = F.array().cast("array<string>")
    header = F.when(
        F.length("content") > 0, dialect.fields(F.col("lines")[0])
    ).otherwise(empty_header)
    is_reordered = F.array_intersect("header", expected_header) != F.array_intersect(
        expected_header, "header"
    )
    return (
        files_df.withColumn("lines", dialect.lines("content"))
        .withColumn("header", header)
        .select(
            "file_name",
            F.array_size("header").alias("column_count"),
            F.array_except(expected_header, "header").alias("missing_columns"),
            F.array_except("header", expected_header).alias("extra_columns"),
            is_reordered.alias("reordered"),
            F.expr(
                "bigint(size(array_remove(slice(lines, 2, size(lines)), ''))) AS data_lines"
            ),
        )
    )


def find_ragged_lines(
    files_df: DataFrame, dialect: Dialect = BULLETIN_DIALECT
) -> DataFrame:
    """Return non-empty lines whose field count differs from the header's, with their locations."""
    return (
        repartition_files(files_df)
        .withColumn("lines", dialect.lines("content"))
        .withColumn("header_count", dialect.field_count(F.col("lines")[0]))
        .selectExpr(
            "file_name", "header_count", "posexplode(lines) AS (line_index, line_text)"
        )
        .withColumn("field_count", dialect.field_count(F.col("line_text")))
        .filter("line_text != '' AND field_count != header_count")
        .selectExpr(
            "file_name",
            "line_index + 1L AS line_no",
            "field_count",
            "header_count",
            "line_text",
        )
    )


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Find byte-identical non-empty files, treating the oldest in each group as the original.

    Content is hashed once, during the scan. Only digests are shuffled.
    """
    digests_df = materialize(
        files_df.filter("length(content) > 0").selectExpr(
            "file_name",
            "modified_at",
            "sha2(content, 256) AS sha256",
            "bigint(length(content)) AS size_bytes",
        )
    )
    groups_df = digests_df.groupBy("sha256").agg(
        F.expr("count(*) AS copy_count"),
        F.expr("min_by(file_name, struct(modified_at, file_name)) AS original_name"),
    )
    return digests_df.join(
        broadcast_if_small(groups_df.filter("copy_count > 1")), "sha256"
    ).selectExpr(
        "file_name",
        "sha256",
        "size_bytes",
        "copy_count",
        "original_name",
        "file_name != original_name AS redundant",
    )
