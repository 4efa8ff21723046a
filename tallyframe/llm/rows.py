"""Document keys and helpers for adding result columns to DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At this size, the probability of any collision among 100 billion values is about 1e-7.
_DIGEST_BYTES = 12


def digest(value: Column) -> Column:
    """Return a truncated SHA-256 of a string or binary column, for use as a group or join key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * _DIGEST_BYTES))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def row_key() -> Column:
    """Return a document key that handles null or reused ids and avoids skew on duplicate texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_col = temp_column_name(df)
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_lookup(df: DataFrame, join_key: Column, lookup: DataFrame) -> DataFrame:
    """Left join `lookup` on its unique `key`, adding its other columns (null where unmatched)."""
    temp_col = temp_column_name(df)
    value_columns = [column for column in lookup.columns if column != "key"]
    keyed = df.withColumn(temp_col, join_key).drop(*value_columns)
    return keyed.join(lookup.withColumnRenamed("key", temp_col), temp_col, "left").drop(
        temp_col
    )
