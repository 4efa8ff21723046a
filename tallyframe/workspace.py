"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyframe.paths import join_path, qualify

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallyframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a folder that ends with the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_process_temp_dir())
    root = configured_dir or sc.getCheckpointDir()
    if not is_local(spark) and qualify(spark, root).startswith("file:"):
        warnings.warn(
            f"{CHECKPOINT_SETTING} is {root}, which every executor must have mounted"
        )
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for output with no caller-specified location."""
    return join_path(get_shared_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block; lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def force_evaluation(rows: DataFrame) -> None:
    """Fully evaluate a DataFrame for its side effects and discard the output."""
    rows.write.format("noop").mode("append").save()


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
