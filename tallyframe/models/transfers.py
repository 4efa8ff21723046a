"""Estimate vote transfers between rounds using only section totals.

Expectation-maximization (EM) alternates two steps. The E-step allocates each section's runoff votes
to its first-round choices in proportion to their votes and current rate. The M-step normalizes the
allocated totals into new rates. Strata with a small row count are fitted in a single task. Larger
ones are split into cached blocks, and each iteration runs as one job with no shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.models.features import section_votes
from tallyframe.operators.ballots import select_presidential_votes
from tallyframe.operators.skew import (
    split_hot_groups,
    repartition_across_cores,
    with_shards,
)
from tallyframe.schema import SECTION_KEY
from tallyframe.workspace import cached, materialize

ITERATIONS = 100
SECTIONS_PER_TASK = 20_000
MIN_RATE = 1e-9

_RATES_SCHEMA = "stratum STRING, from_number STRING, to_number STRING, rate DOUBLE"
_BLOCKS_SCHEMA = """
    stratum STRING, sources ARRAY<STRING>, targets ARRAY<STRING>, before BINARY, after BINARY"""


def build_vote_matrix(votes: pa.ChunkedArray) -> tuple[list[str], np.ndarray]:
    """Convert a column of vote maps to its ballot numbers and a matrix with one row per map."""
    entries = votes.combine_chunks()
    entries = entries.cast(pa.list_(entries.values.type))
    numbers, counts = entries.flatten().flatten()
    numbers = numbers.dictionary_encode()
    matrix = np.zeros((len(entries), len(numbers.dictionary)))
    matrix[entries.value_parent_indices().to_numpy(), numbers.indices.to_numpy()] = (
        counts
    )
    return numbers.dictionary.to_pylist(), matrix


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the denominator is not positive."""
    return numerator / np.where(denominator > 0, denominator, np.inf)


def _compute_expected_transfers(
    votes_1t: np.ndarray, votes_2t: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    return rates * (votes_1t.T @ safe_divide(votes_2t, votes_1t @ rates))


def _matrix_to_table(
    stratum: str, sources: Sequence[str], targets: Sequence[str], values: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "stratum": [stratum] * values.size,
            "from_number": [source for source in sources for _ in targets],
            "to_number": list(targets) * len(sources),
            "rate": values.ravel(),
        }
    )


def _fit_per_stratum(sections: DataFrame, iterations: int) -> DataFrame:
    def fit(group: pa.Table) -> pa.Table:
        sources, votes_1t = build_vote_matrix(group["votes_1t"])
        targets, votes_2t = build_vote_matrix(group["votes_2t"])
        rates = np.full((len(sources), len(targets)), 1 / len(targets))
        for _ in range(iterations):
            expected = _compute_expected_transfers(votes_1t, votes_2t, rates)
            rates = safe_divide(expected, expected.sum(axis=1, keepdims=True))
        return _matrix_to_table(group["stratum"][0].as_py(), sources, targets, rates)

    votes = repartition_across_cores(
        sections.select("stratum", "votes_1t", "votes_2t"), ["stratum"]
    )
    return votes.groupBy("stratum").applyInArrow(fit, _RATES_SCHEMA)


def _serialize_block(shard: pa.Table) -> pa.Table:
    sources, votes_1t = build_vote_matrix(shard["votes_1t"])
    targets, votes_2t = build_vote_matrix(shard["votes_2t"])
    labels = {
        "stratum": shard["stratum"][0].as_py(),
        "sources": sources,
        "targets": targets,
    }
    return pa.Table.from_pylist(
        [{**labels, "before": votes_1t.tobytes(), "after": votes_2t.tobytes()}]
    )


def _update_rates(blocks: DataFrame, rates: dict[tuple, float]) -> dict[tuple, float]:
    """Run one EM iteration. Each task returns one sum per large stratum and ballot number pair."""

    def sum_expected_transfers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = []
        for block in (row for batch in batches for row in batch.to_pylist()):
            stratum, sources, targets = (
                block["stratum"],
                block["sources"],
                block["targets"],
            )
            votes_1t = np.frombuffer(block["before"]).reshape(-1, len(sources))
            votes_2t = np.frombuffer(block["after"]).reshape(-1, len(targets))
            rate_matrix = np.array(
                [[rates.get((stratum, i, j), 1.0) for j in targets] for i in sources]
            )
            tables.append(
                _matrix_to_table(
                    stratum,
                    sources,
                    targets,
                    _compute_expected_transfers(votes_1t, votes_2t, rate_matrix),
                )
            )
        if tables:
            by_cell = pa.concat_tables(tables).group_by(
                tables[0].column_names[:3], use_threads=False
            )
            sums = by_cell.aggregate([("rate", "sum")])
            yield from sums.rename_columns({"rate_sum": "rate"}).to_batches()

    cell_totals, source_totals = Counter(), Counter()
    for stratum, source, target, votes in blocks.mapInArrow(
        sum_expected_transfers, _RATES_SCHEMA
    ).collect():
        cell_totals[stratum, source, target] += votes
        source_totals[stratum, source] += votes
    return {
        cell: votes / source_totals[cell[:2]] for cell, votes in cell_totals.items()
    }


def _fit_distributed(
    sections: DataFrame, iterations: int, rows_per_block: int
) -> DataFrame:
    block_key = ["stratum", "shard"]
    shards = repartition_across_cores(
        with_shards(sections, ["stratum"], SECTION_KEY, rows_per_block), block_key
    ).groupBy(block_key)
    rates: dict[tuple, float] = {}
    cores = sections.sparkSession.sparkContext.defaultParallelism
    with cached(
        shards.applyInArrow(_serialize_block, _BLOCKS_SCHEMA).coalesce(cores)
    ) as blocks:
        for _ in range(iterations):
            rates = _update_rates(blocks, rates)
    # Ballot number pairs that never co-occur in a block have no entry yet, so their rate is 0.
    sources = {(stratum, source) for stratum, source, _ in rates}
    targets = {(stratum, target) for stratum, _, target in rates}
    cells = [
        (stratum, i, j)
        for stratum, i in sources
        for target_stratum, j in targets
        if stratum == target_stratum
    ]
    rows = [(*cell, rates.get(cell, 0.0)) for cell in cells]
    return sections.sparkSession.createDataFrame(rows, _RATES_SCHEMA)


def fit_transfer_rates(
    sections: DataFrame,
    iterations: int = ITERATIONS,
    sections_per_task: int = SECTIONS_PER_TASK,
) -> DataFrame:
    """Fit the transfer `rate` from each `from_number` to each `to_number`, per `stratum`.

    `sections` must be a materialized result of `section_votes`, with votes in both rounds.
    """
    small_strata, large_strata = split_hot_groups(
        sections, ["stratum"], sections_per_task
    )
    rates = _fit_per_stratum(small_strata, iterations)
    if large_strata is None:
        return rates
    return rates.union(_fit_distributed(large_strata, iterations, sections_per_task))


def estimate_transfer_matrix(
    rows: DataFrame,
    iterations: int = ITERATIONS,
    sections_per_task: int = SECTIONS_PER_TASK,
) -> DataFrame:
    """Estimate the transfer rate from each first-round choice to each runoff choice, per state."""
    sections = section_votes(select_presidential_votes(rows)).dropna(
        subset=["total_1t", "total_2t"]
    )
    by_state = materialize(sections.withColumn("stratum", F.col("sg_uf")))
    return fit_transfer_rates(by_state, iterations, sections_per_task).selectExpr(
        "stratum AS sg_uf",
        "from_number",
        "to_number",
        f"if(rate < {MIN_RATE}, 0d, rate) AS transfer_rate",
    )
