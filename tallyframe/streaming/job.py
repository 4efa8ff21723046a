"""Base classes for streaming jobs: per-job storage, checkpoint recovery and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.paths import join_path, qualify
from tallyframe.sinks.commits import CommitLog
from tallyframe.workspace import is_local

# Late bulletins are never dropped, so state is retained for the entire vote count. Use RocksDB to
# keep it off the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk, renames are atomic and Hadoop maintains its own checksums. Spark's defaults
# would spawn several subprocesses per checkpoint file there, doubling the batch duration.
MOUNTED_DISK_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Number of snapshots to retain for results that are rewritten in full by every batch.
RETAINED_SNAPSHOTS = 32
_POLL_SECONDS = 0.05
_SETTINGS_LOCK = Lock()


def _get_environment_settings(
    spark: SparkSession, checkpoint_uri: str
) -> dict[str, str]:
    """Return Spark settings tuned for the checkpoint file system and deployment mode."""
    settings = (
        dict(MOUNTED_DISK_CHECKPOINT_SETTINGS)
        if checkpoint_uri.startswith("file:")
        else {}
    )
    if is_local(spark):
        # AQE does not coalesce streaming shuffle partitions. A cluster may scale up later, so only
        # set the partition count in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that updates a stored result, with its checkpoint and tables under `folder`.

    Each batch is committed under its batch ID and reads only what earlier batches committed. When
    Spark retries a batch after a failure, completed commits are kept and the rest are rerun, so a
    job restarted on the same folder neither loses nor duplicates data.
    """

    input_table: str
    input_columns: tuple[str, ...]
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch; safe to call while the stream runs."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, passing keyword arguments to `DataStreamWriter.trigger`."""
        checkpoint_uri = qualify(self.spark, join_path(self.folder, "checkpoint"))
        settings = {
            **_get_environment_settings(self.spark, checkpoint_uri),
            **self.settings,
        }
        writer = self._writer(stream_df.select(*self.input_columns))
        writer = writer.option("checkpointLocation", checkpoint_uri)
        with _temporary_defaults(stream_df.sparkSession, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run_one_batch(self, stream_df: DataFrame) -> None:
        """Process the next batch, if there is one, then stop."""
        # The first trigger fires immediately, and the long interval delays the second.
        query = self.start(stream_df, processingTime="1 day")
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if query.lastProgress or query.status["message"].startswith("Waiting"):
                    break
        finally:
            query.stop()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.store)

    def _log(self, name: str, schema: str) -> CommitLog:
        return CommitLog(self.spark, join_path(self.folder, name), schema)

    def _snapshots(self, name: str, schema: str) -> CommitLog:
        return replace(self._log(name, schema), keep=RETAINED_SNAPSHOTS)


class StatefulJob(StreamJob):
    """A streaming job that uses stateful operators backed by Spark's state store."""

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful transformations; `store` must consume all of their output."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.transform(stream_df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self.store)

    def _log(self, name: str, schema: str) -> CommitLog:
        # A batch must be evaluated to update the state, even if its output is already committed.
        return replace(super()._log(name, schema), compute_repeats=True)
