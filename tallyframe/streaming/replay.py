"""Backfill a streaming job from a stored table."""

from math import ceil

from pyspark.sql import DataFrame

from tallyframe.paths import join_path
from tallyframe.sinks.parquet import IGNORE, store_table
from tallyframe.sources.tables import read_table, stream_table, table_path
from tallyframe.streaming.job import StreamJob

DEFAULT_BATCHES = 2


def replay(job: StreamJob, data_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Stream every row of the input table, unchanged, through the job and return its result.

    The table's files are streamed in place. Batches consist of whole files, so a single-file table
    is first split into several. The job is stopped after its first batch and resumed from its
    checkpoint, which exposes recovery problems early and on real input.
    """
    spark, table_name = job.spark, job.input_table
    source_dir = table_path(data_dir, table_name)
    df = read_table(spark, data_dir, table_name)
    if len(df.inputFiles()) <= 1:
        source_dir = join_path(job.folder, "inbox")
        rows_per_file = ceil(
            df.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        df = store_table(
            df.select(*job.input_columns), source_dir, IGNORE, rows_per_file
        )
    stream_df = stream_table(
        spark, source_dir, table_name, ceil(len(df.inputFiles()) / batches)
    )
    job.run_one_batch(stream_df)
    job.catch_up(stream_df)
    return job.read()
