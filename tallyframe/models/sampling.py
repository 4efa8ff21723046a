"""Reproducible sampling of sections. Randomness derives from hashed keys, never from row order."""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ballots import aggregate_front_runner_by_section
from tallyframe.operators.ranking import with_position
from tallyframe.operators.skew import repartition_across_cores, with_shards
from tallyframe.schema import SECTION_KEY, STATE_KEY
from tallyframe.workspace import materialize

DEFAULT_SEED = 1
MIN_RESAMPLED_SECTIONS = 30
SECTIONS_PER_TASK = 5_000

_HASH_BUCKET_BITS = 10
_SWING_SUMS = ("leader_votes_1t", "votes_1t", "leader_votes_2t", "votes_2t")
_SWING_SQL = "100 * sum(leader_votes_2t) / sum(votes_2t) - 100 * sum(leader_votes_1t) / sum(votes_1t)"
_SHARD_KEY = ["sg_uf", "shard"]


def draw_audit_sample(
    sections: DataFrame, one_in: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 1/`one_in` of each state's sections, rounded up, and add their sampling `weight`.

    Sections are ranked by a seeded hash of their ID, and each state's lowest hashes are selected.
    """
    hashed = sections.select(
        "section_id",
        "sg_uf",
        "registered",
        F.xxhash64(F.lit(seed), "section_id").alias("ticket"),
    )
    bucket = F.shiftright("ticket", 64 - _HASH_BUCKET_BITS)
    return (
        with_position(hashed, STATE_KEY, bucket, ["ticket", "section_id"])
        .withColumn("drawn", F.expr(f"(group_size + {one_in - 1}) DIV {one_in}"))
        .filter("position <= drawn")
        .selectExpr("section_id", "sg_uf", "registered", "group_size / drawn AS weight")
    )


def _create_group_rng(
    seed: int, rows: pa.Table, key_columns: Sequence[str]
) -> np.random.Generator:
    """Create a random number generator seeded by `seed` and the group key of `rows`."""
    return np.random.default_rng(
        [seed, *(zlib.crc32(str(rows[name][0]).encode()) for name in key_columns)]
    )


def _compute_bootstrap_sums(
    sections: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Sum the votes of the sampled sections per shard and `resample`."""

    def allocate_draws(shard_counts: pa.Table) -> pa.Table:
        shard_counts = shard_counts.sort_by("shard")
        sizes = shard_counts["count"].to_numpy()
        rng = _create_group_rng(seed, shard_counts, STATE_KEY)
        draws = rng.multinomial(sizes.sum(), sizes / sizes.sum(), resamples)
        return shard_counts.select(_SHARD_KEY).append_column(
            "draws", pa.array(list(draws.T))
        )

    def resample_shard(shard: pa.Table, allocation: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in SECTION_KEY])
        rng = _create_group_rng(seed, shard, _SHARD_KEY)
        size = len(shard)
        votes = np.column_stack(
            [shard[name].to_numpy() for name in _SWING_SUMS]
        ).astype(float)
        sums = [
            np.bincount(rng.integers(size, size=draws), minlength=size) @ votes
            for draws in allocation["draws"][0].as_py()
        ]
        keys = {
            "sg_uf": pa.repeat(shard["sg_uf"][0], resamples),
            "resample": np.arange(resamples),
        }
        return pa.table(keys | dict(zip(_SWING_SUMS, np.transpose(sums))))

    shard_sizes = sections.groupBy(_SHARD_KEY).count().groupBy("sg_uf")
    allocations = materialize(
        shard_sizes.applyInArrow(
            allocate_draws, "sg_uf STRING, shard LONG, draws ARRAY<LONG>"
        )
    )
    schema = ", ".join(
        ["sg_uf STRING, resample BIGINT", *(f"{n} DOUBLE" for n in _SWING_SUMS)]
    )
    shards = repartition_across_cores(sections, _SHARD_KEY).groupBy(_SHARD_KEY)
    return shards.cogroup(allocations.groupBy(_SHARD_KEY)).applyInArrow(
        resample_shard, schema
    )


def swing_intervals(
    rows: DataFrame,
    resamples: int = 4_000,
    sections_per_task: int = SECTIONS_PER_TASK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the front-runner's swing per state, with a 95% bootstrap interval over its sections.

    Each state is split into shards. A multinomial allocates each resample's draws across the
    shards, and sections are then sampled with replacement within each shard. This is equivalent
    to sampling from the whole state.
    """
    sections = materialize(aggregate_front_runner_by_section(rows))
    sharded = with_shards(sections, STATE_KEY, SECTION_KEY, sections_per_task)
    bounds = (
        _compute_bootstrap_sums(sharded, resamples, seed)
        .groupBy("sg_uf", "resample")
        .agg(F.expr(_SWING_SQL).alias("swing"))
        .groupBy("sg_uf")
        .agg(F.percentile("swing", [0.025, 0.975]).alias("bounds"))
    )
    has_min_sections = f"section_count >= {MIN_RESAMPLED_SECTIONS}"
    return (
        sections.groupBy("sg_uf")
        .agg(F.count("*").alias("section_count"), F.expr(_SWING_SQL).alias("swing"))
        .join(bounds, "sg_uf")
        .selectExpr(
            "* EXCEPT (bounds)",
            f"if({has_min_sections}, bounds[0], NULL) AS swing_low",
            f"if({has_min_sections}, bounds[1], NULL) AS swing_high",
        )
    )
