"""Per-section streaming state, backed by Spark's state store.

Spark's streaming aggregations emit a key's new value but not its previous one, which is needed to
update a stored total incrementally. The stateful reduce in this module emits both.
"""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Sections with adjacent IDs share a state store entry, and therefore a single Python call.
SECTIONS_PER_BLOCK = 256
BEFORE, AFTER = -1, 1


def reduce_by_section_with_state(
    stream_df: DataFrame,
    reducer: Callable[[pd.DataFrame], pd.DataFrame],
    whole_blocks: bool = False,
) -> DataFrame:
    """Reduce each section's rows into state and emit that state before and after each batch.

    Rows must have a `section_id` and may contain nulls only in string columns. `reducer` reduces
    each section to a few rows and must support partial aggregation: it also runs before the
    shuffle, limiting shuffle volume for skewed sections. The output contains the previous and
    updated state rows, distinguished by `sign`, for each section in the batch, or for its entire
    `block` if `whole_blocks` is set. No other state is read.
    """

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = after = (
            pa.ipc.deserialize_pandas(state.get[0]) if state.exists else None
        )
        updated_sections = set()
        for pdf in batches:
            updated_sections.update(pdf.section_id)
            after = reducer(pd.concat([after, pdf], ignore_index=True))
        serialized = pa.ipc.serialize_pandas(after, nthreads=1, preserve_index=False)
        state.update((serialized.to_pybytes(),))
        for sign, pdf in ((BEFORE, before), (AFTER, after)):
            if pdf is not None:
                yield pdf[pdf.section_id.isin(updated_sections) | whole_blocks].assign(
                    sign=sign
                )

    block_id = F.expr(f"section_id DIV {SECTIONS_PER_BLOCK}")
    keyed_df = stream_df.withColumn("block", block_id)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in keyed_df.dtypes)
    return (
        keyed_df.mapInPandas(lambda batches: map(reducer, batches), schema)
        .groupBy("block")
        .applyInPandasWithState(
            update_state,
            f"{schema}, sign BIGINT",
            "rows BINARY",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
