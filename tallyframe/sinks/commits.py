"""Versioned tables stored as numbered, immutable Parquet folders.

A version is committed only once its success marker exists, so an interrupted write leaves the
table unchanged and readers never see a partial commit. Each table supports one writer at a time.
Versions are consecutive from 0, and a read fails if a required version is missing.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.operators.skew import broadcast_if_small
from tallyframe.paths import exists, glob_paths, join_path, retire
from tallyframe.sinks.parquet import (
    IGNORE,
    KEPT,
    SUCCESS_MARKER,
    IncompleteTableError,
    get_completion_time,
    write_table,
)
from tallyframe.workspace import force_evaluation


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered versions under `path`, read either as increments or as snapshots.

    With `compute_repeats`, the input for an already committed version is evaluated and discarded.
    With `keep`, only that many versions are retained; each further commit retires an older one.
    """

    spark: SparkSession
    path: str
    schema: str
    compute_repeats: bool = False
    keep: int | None = None

    def versions(self, before: int | None = None) -> range:
        """Return version numbers through the latest commit.

        If `before` is given, return the numbers below it without listing storage.
        """
        return range(self.next_version() if before is None else before)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        markers = glob_paths(self.spark, self.path, f"version-*/{SUCCESS_MARKER}")
        versions = (
            int(marker.split("/")[-2].removeprefix("version-")) for marker in markers
        )
        return max(versions, default=-1) + 1

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write a version unless it is already committed, then read it back.

        Streams that use batch IDs as versions get exactly-once writes even if a batch is replayed.
        """
        df = df.to(StructType.fromDDL(self.schema))
        if (
            write_table(df, self._folder(version), IGNORE) == KEPT
            and self.compute_repeats
        ):
            force_evaluation(df)
        if self.keep and exists(self.spark, self._folder(version - self.keep)):
            retire(self.spark, self._folder(version - self.keep))
        return self.read([version])

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Return the union of the given versions, or an empty DataFrame if none are given."""
        if not versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        folders = [self._folder(version) for version in versions]
        for folder in folders:
            if get_completion_time(self.spark, folder) is None:
                raise IncompleteTableError(
                    f"{folder} is missing, so the table would lack rows"
                )
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_all(self, before: int | None = None) -> DataFrame:
        """Return the union of all versions."""
        return self.read(self.versions(before))

    def read_last(self, before: int | None = None) -> DataFrame:
        """Return the rows of the latest version."""
        return self.read(self.versions(before)[-1:])

    def _folder(self, version: int) -> str:
        return join_path(self.path, f"version-{version:08d}")


class KeyedTable:
    """A large merge-on-read table where an upsert replaces all existing rows with the same `key`.

    A version stores only the upserted rows, which keeps small updates cheap. Every
    `snapshot_every`-th version is a full snapshot instead, which bounds how many versions a read
    must merge and allows versions to be retired two snapshots later. Key comparison is null-safe.
    """

    def __init__(
        self, log: CommitLog, key: Sequence[str], snapshot_every: int = 16
    ) -> None:
        self._log = replace(
            log, schema=f"{log.schema}, version BIGINT", keep=2 * snapshot_every
        )
        self._key = key
        self._snapshot_every = snapshot_every

    def create(self, df: DataFrame) -> None:
        """Write the initial version unless the table already exists."""
        if self._log.next_version() == 0:
            self.upsert(df, version=0)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert rows as `version` (the next one by default), unless it is already committed.

        Returns the rows upserted in this version, read back from storage.
        """
        if version is None:
            version = self._log.next_version()
        df = df.withColumn("version", F.lit(version))
        if version > 0 and version % self._snapshot_every == 0:
            existing_df = self._current(before=version)
            df = self._newest(existing_df.unionByName(df, allowMissingColumns=True), df)
        return (
            self._log.commit(df, version).filter(f"version = {version}").drop("version")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table state, or the state prior to version `before`."""
        return self._current(before).drop("version")

    def _current(self, before: int | None) -> DataFrame:
        versions = self._log.versions(before)
        snapshot_version = max(
            (n for n in versions if n % self._snapshot_every == 0), default=0
        )
        df = self._log.read([n for n in versions if n >= snapshot_version])
        change_versions = [n for n in versions if n > snapshot_version]
        return (
            self._newest(df, self._log.read(change_versions)) if change_versions else df
        )

    def _newest(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Drop superseded rows, broadcasting small change sets to avoid a shuffle."""
        latest_versions_df = changes_df.groupBy(*self._key).agg(
            F.max("version").alias("version")
        )
        join_conditions = [
            F.expr(f"stored.{name} <=> change.{name}") for name in self._key
        ]
        join_conditions.append(F.expr("stored.version < change.version"))
        return df.alias("stored").join(
            broadcast_if_small(latest_versions_df).alias("change"),
            join_conditions,
            "left_anti",
        )
