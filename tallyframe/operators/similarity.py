"""Cosine similarity between two small sets of high-dimensional sparse vectors.

Joining the entries on their coordinate would emit every pair that shares one. Instead, the
coordinates are sharded, each task multiplies its block of the two matrices, and Spark sums the
partial products, whose size depends only on the number of vectors.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_DENSE_CELLS = 2**22


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    encoded = values.combine_chunks().dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def _compute_dot_products(
    row_idx: np.ndarray, col_idx: np.ndarray, values: np.ndarray, num_left: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return dot products and overlap counts between the first `num_left` columns and the rest.

    The sparse matrix is densified one chunk of rows at a time to bound memory usage.
    """
    num_rows = row_idx.max() + 1
    num_cols = col_idx.max() + 1
    products, overlap_counts = np.zeros((2, num_left, num_cols - num_left))
    chunk_rows = max(_MAX_DENSE_CELLS // num_cols, 1)
    for start in range(0, num_rows, chunk_rows):
        in_chunk = (start <= row_idx) & (row_idx < start + chunk_rows)
        chunk = np.zeros((min(chunk_rows, num_rows - start), num_cols))
        chunk[row_idx[in_chunk] - start, col_idx[in_chunk]] = values[in_chunk]
        nonzero_mask = (chunk != 0).astype(np.float32)
        products += chunk[:, :num_left].T @ chunk[:, num_left:]
        overlap_counts += nonzero_mask[:, :num_left].T @ nonzero_mask[:, num_left:]
    return products, overlap_counts


def _compute_partial_products(entries: pa.Table) -> pa.Table:
    """Compute left-right dot products for a shard; rows with a null side hold squared norms."""
    row_idx, _ = _dictionary_encode(entries["coordinate"])
    name_idx, names = _dictionary_encode(entries["vector"])
    # A name may occur on both sides. Offsetting right-side ids separates them and sorts them last.
    vector_ids = np.where(
        entries["is_left"].to_numpy(), name_idx, name_idx + len(names)
    )
    unique_ids, col_idx = np.unique(vector_ids, return_inverse=True)
    values = entries["value"].to_numpy()
    num_left = np.count_nonzero(unique_ids < len(names))
    products, overlap_counts = _compute_dot_products(row_idx, col_idx, values, num_left)

    labels = names.take(unique_ids % len(names))
    squared_norms = np.bincount(col_idx, values**2)
    left_idx, right_idx = np.nonzero(overlap_counts)
    pairs = {
        "left": labels.take(left_idx),
        "right": labels.take(right_idx + num_left),
        "product": products[left_idx, right_idx],
        "shared": overlap_counts[left_idx, right_idx].astype(np.int64),
    }
    left_squared_norms = {
        "left": labels[:num_left],
        "product": squared_norms[:num_left],
    }
    right_squared_norms = {
        "right": labels[num_left:],
        "product": squared_norms[num_left:],
    }
    tables = [
        pa.table(columns)
        for columns in (pairs, left_squared_norms, right_squared_norms)
    ]
    return pa.concat_tables(tables, promote_options="default")


def compute_cosine_similarities(
    entries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `similarity` per group for each `left`/`right` vector pair with `shared` coordinates.

    `entries` has one row per non-zero element: the group columns, `is_left`, a string `vector`
    name, a string `coordinate`, a double `value`, and a `shard` that co-locates equal coordinates.
    """

    def multiply_shard(key: tuple[pa.Scalar, ...], shard_entries: pa.Table) -> pa.Table:
        products = _compute_partial_products(shard_entries)
        for name, value in zip(group_cols, key):
            products = products.append_column(name, pa.repeat(value, len(products)))
        return products

    def l2_norm(side: str, other_side: str) -> Column:
        squared_norm = F.when(F.col(other_side).isNull(), F.col("product"))
        return F.sqrt(F.max(squared_norm).over(Window.partitionBy(*group_cols, side)))

    key_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in entries.select(*group_cols).dtypes
    )
    return (
        entries.groupBy(*group_cols, "shard")
        .applyInArrow(
            multiply_shard,
            f"left STRING, right STRING, product DOUBLE, shared BIGINT, {key_ddl}",
        )
        .groupBy(*group_cols, "left", "right")
        .agg(F.sum("product").alias("product"), F.sum("shared").alias("shared"))
        .withColumn("right_length", l2_norm("right", "left"))
        .withColumn("lengths", F.col("right_length") * l2_norm("left", "right"))
        .filter("shared > 0")
        .selectExpr(
            *group_cols,
            "`left`",
            "`right`",
            "shared",
            "product / lengths AS similarity",
        )
    )
