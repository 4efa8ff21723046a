"""Read corpus tables from a data directory and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `embeddings` or `conversations` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from all training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def training_labels(
    spark: SparkSession, data_dir: str, label_col: str, num_folds: int
) -> DataFrame:
    """Read `label_col` from the `labels` table as `label`, excluding held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(num_folds)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def tokenizer_file(filename: str) -> Path:
    """Return the path to `filename` in the directory set by `TOKENIZER_DIR`."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], filename)
