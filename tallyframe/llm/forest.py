"""An LSH forest over MinHash signatures, stored as sorted rows instead of explicit trees.

Each tree labels a set with a few of its MinHash values. Sorting by label makes the sets with the
longest common prefixes adjacent, so a tree node is a contiguous run of rows. The rows are range
partitioned, so a large bucket of near duplicates is spread across tasks without causing skew.

In an oversized bucket (`crowd`), any number of dissimilar sets may sort between two similar ones.
Similar neighbours therefore only form partial components (`chain`), and all sets in the bucket
that belong to different components are then compared by their sketches. Near duplicates already
form a single component and skip this comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.llm.arrays import (
    matrix_to_binary_column,
    flatten_binary,
    matrix_to_list_column,
    list_column_to_matrix,
    mix64,
)
from tallyframe.llm.components import connected_components, find_component_roots
from tallyframe.llm.tiles import compare_in_tiles
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.workspace import materialize

# Each traversal row populates `node` and exactly one of the other three columns.
_TRAVERSAL_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "neighbour": pa.int64(),
        "crowd": pa.binary(),
        "label": pa.binary(),
    }
)
# Prune neighbours whose estimated similarity is this many standard errors below the threshold.
_PRUNING_STD_ERRORS = 5
_SKETCHES_PER_BLOCK = 1000


def _build_traversal_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    nulls = {
        field.name: pa.nulls(len(columns["node"]), field.type)
        for field in _TRAVERSAL_SCHEMA
    }
    return pa.record_batch(nulls | columns)


def _extract_neighbour_pairs(traversal: DataFrame) -> DataFrame:
    return (
        traversal.where("neighbour IS NOT NULL").select("node", "neighbour").distinct()
    )


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters and candidate pair generation.

    The probability that two sets of similarity `s` share no prefix of length `min_depth` in any
    tree is `(1 - s**min_depth) ** trees`: three in a million at 0.8 by default, and far less at
    higher similarities. A region is the shallowest node at that depth or deeper with at most
    `region_size` sets. An oversized bucket (`crowd`) is a node at `min_depth` with more than that.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 8
    region_size: int = 4

    def __post_init__(self):
        if self.hash_count % 64 or not 0 < self.trees <= 256:
            raise ValueError(
                "use 1 to 256 trees, and make trees * max_depth a multiple of 64"
            )
        if not 0 < self.min_depth <= self.max_depth or self.region_size < 2:
            raise ValueError(
                "min_depth must be from 1 to max_depth, and region_size at least 2"
            )

    @property
    def hash_count(self) -> int:
        """The number of MinHash values in a signature."""
        return self.trees * self.max_depth

    @property
    def _label_bytes(self) -> int:
        return 1 + 2 * self.max_depth

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Compute each set's `labels` for all trees and a `sketch` of two bits per MinHash value."""
        num_sets = len(offsets) - 1
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        seeds = mix64(mix64(np.arange(1, self.hash_count + 2, dtype=np.uint64)))
        mixer, *multipliers = seeds.astype(np.uint32) | np.uint32(1)
        signatures = np.zeros((num_sets, self.hash_count), ">u2")
        min_hashes = np.array(
            [np.minimum.reduceat(values * m, starts) for m in multipliers]
        )
        signatures[non_empty] = (min_hashes.T * mixer) >> 16
        labels = np.empty((num_sets, self.trees, self._label_bytes), np.uint8)
        labels[:, :, 0] = np.arange(self.trees)
        labels[:, :, 1:] = signatures.view(np.uint8).reshape(num_sets, self.trees, -1)
        bits = np.packbits(np.hstack([signatures & 1, signatures & 2]) > 0, axis=1)
        return {
            "labels": matrix_to_binary_column(labels.reshape(num_sets, -1)),
            "sketch": matrix_to_list_column(bits.view(np.int64)),
        }

    def _common_depths(self, labels: np.ndarray, distance: int) -> np.ndarray:
        """Return the common prefix length of each label and the one `distance` rows after it."""
        equal = labels[:-distance] == labels[distance:]
        return np.where(
            equal.all(axis=1), self.max_depth, (equal.argmin(axis=1) - 1) // 2
        )

    def _pairs(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Pair each row with the next row in its bucket and with the other rows in its region."""
        labels = flatten_binary(batch["label"])[0].reshape(-1, self._label_bytes)
        nodes = batch["node"].to_numpy()
        region_depths = np.full(len(nodes), self.min_depth)
        overflow_depths = self._common_depths(labels, self.region_size)
        for shift in range(self.region_size + 1):
            depths_view = region_depths[shift : shift + len(overflow_depths)]
            np.maximum(depths_view, overflow_depths + 1, out=depths_view)
        for distance in range(1, self.region_size):
            # Also pair adjacent rows across regions to keep an oversized bucket connected.
            required_depth = (
                region_depths[:-distance] if distance > 1 else self.min_depth
            )
            indices = np.flatnonzero(
                self._common_depths(labels, distance) >= required_depth
            )
            low, high = np.sort([nodes[indices], nodes[indices + distance]], axis=0)
            yield _build_traversal_batch(node=low, neighbour=high)

    def _crowded(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the rows in oversized buckets, with their common prefix as the `crowd` key."""
        labels = flatten_binary(batch["label"])[0].reshape(-1, self._label_bytes)
        starts = np.flatnonzero(
            self._common_depths(labels, self.region_size) >= self.min_depth
        )
        indices = np.unique(starts[:, None] + np.arange(self.region_size + 1))
        prefixes = matrix_to_binary_column(labels[indices, : 1 + 2 * self.min_depth])
        return _build_traversal_batch(node=batch["node"].take(indices), crowd=prefixes)

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a sorted partition's pairs and oversized buckets, then its labelled boundary rows."""
        head = tail = None
        for batch in batches:
            rows = batch if tail is None else pa.concat_batches([tail, batch])
            yield from self._pairs(rows)
            yield self._crowded(rows)
            if head is None or len(head) < self.region_size:
                head = rows[: self.region_size]
            tail = rows[-self.region_size :]
        for boundary in () if head is None else (head, tail):
            yield _build_traversal_batch(node=boundary["node"], label=boundary["label"])

    def _walked(self, sets: DataFrame) -> DataFrame:
        """Return each `node` with a `neighbour` or `crowd` from any tree; may contain duplicates."""
        label = f"substring(labels, tree * {self._label_bytes} + 1, {self._label_bytes}) AS label"
        traversal = materialize(
            sets.selectExpr(
                "node", "labels", f"explode(sequence(0, {self.trees - 1})) AS tree"
            )
            .selectExpr("node", label)
            .repartitionByRange("label", "node")
            .sortWithinPartitions("label", "node")
            .mapInArrow(self._walk, from_arrow_schema(_TRAVERSAL_SCHEMA))
        )
        boundary_traversal = (
            traversal.where("label IS NOT NULL")
            .select("node", "label")
            .distinct()
            .repartition(F.substring("label", 1, 1 + 2 * self.min_depth))
            .sortWithinPartitions("label", "node")
            .mapInArrow(self._walk, from_arrow_schema(_TRAVERSAL_SCHEMA))
        )
        return traversal.unionByName(materialize(boundary_traversal))

    def neighbours(self, sets: DataFrame) -> DataFrame:
        """Return the distinct (`node`, `neighbour`) pairs that are close in at least one tree."""
        return _extract_neighbour_pairs(self._walked(sets))

    def _estimated_similarity(self) -> Column:
        num_words = self.hash_count // 64
        mismatches_sql = " + ".join(
            f"bit_count((one[{i}] ^ other[{i}]) | (one[{i + num_words}] ^ other[{i + num_words}]))"
            for i in range(num_words)
        )
        # Correct for collisions: different values share the same two bits with probability 1/4.
        return 1 - F.expr(mismatches_sql) / (0.75 * self.hash_count)

    def _bridge(self, tile: pa.Table, least: float) -> pa.Table:
        """Return spanning edges between components with similar sets on opposite sides of a tile."""
        is_left = tile["is_left"].to_numpy()
        num_words = self.hash_count // 64
        sketches = list_column_to_matrix(tile["sketch"]).view(np.uint64)
        lhs = sketches[is_left].T[:, :, None]
        rhs = sketches[~is_left].T.copy()
        mismatches = np.zeros((is_left.sum(), (~is_left).sum()), np.int32)
        for i in range(num_words):
            mismatches += np.bitwise_count(
                (lhs[i] ^ rhs[i]) | (lhs[i + num_words] ^ rhs[i + num_words])
            )
        left, right = np.nonzero(mismatches <= (1 - least) * 0.75 * self.hash_count)
        components, indices = np.unique(tile["chain"].to_numpy(), return_inverse=True)
        root_indices = find_component_roots(
            len(components), indices[is_left][left], indices[~is_left][right]
        )
        roots = components[root_indices]
        return pa.table({"node": roots, "neighbour": components}).filter(
            roots != components
        )

    def _bridges(
        self, buckets: DataFrame, similar_pairs: DataFrame, least: float
    ) -> DataFrame:
        """Return edges between components of `similar_pairs` with similar sets in the same bucket."""
        components = connected_components(similar_pairs.select("node", "neighbour"))
        members = materialize(
            buckets.join(components, "node", "left").selectExpr(
                "crowd", "node", "sketch", "coalesce(root, node) AS chain"
            )
        )
        disconnected_buckets = (
            members.groupBy("crowd", "chain")
            .count()
            .groupBy("crowd")
            .agg(
                F.expr("max(struct(count, chain)).chain AS longest"),
                F.count("*").alias("chains"),
            )
            .where("chains > 1")
        )
        # A bucket's largest component needs no internal comparisons, so it goes on one side only.
        is_left = (
            "explode(if(chain = longest, array(false), array(false, true))) AS is_left"
        )
        members_to_compare = members.join(
            broadcast_if_small(disconnected_buckets), "crowd"
        )
        return compare_in_tiles(
            members_to_compare.selectExpr(*members.columns, is_left),
            ["crowd"],
            load=F.lit(1 / _SKETCHES_PER_BLOCK),
            compare=partial(self._bridge, least=least),
            schema="node BIGINT, neighbour BIGINT",
        )

    def candidates(self, sets: DataFrame, threshold: float) -> DataFrame:
        """Return edges connecting all sets that share a `min_depth` prefix and may meet `threshold`.

        Edges between neighbours have an estimated `similarity`; it is null for edges that bridge
        two components. `sets` must have a unique `node` and the columns returned by `sign`, and is
        scanned several times.
        """
        mismatch_rate = 0.75 * (1 - threshold)
        std_error = sqrt(mismatch_rate * (1 - mismatch_rate) / self.hash_count) / 0.75
        min_similarity = threshold - _PRUNING_STD_ERRORS * std_error
        traversal = self._walked(sets)
        similar_pairs = materialize(
            _extract_neighbour_pairs(traversal)
            .join(sets.selectExpr("node", "sketch AS one"), "node")
            .join(sets.selectExpr("node AS neighbour", "sketch AS other"), "neighbour")
            .select(
                "node", "neighbour", self._estimated_similarity().alias("similarity")
            )
            .where(F.col("similarity") >= min_similarity)
        )
        buckets = (
            traversal.where("crowd IS NOT NULL").select("crowd", "node").distinct()
        )
        bridge_edges = self._bridges(
            buckets.join(sets.select("node", "sketch"), "node"),
            similar_pairs,
            min_similarity,
        )
        return similar_pairs.unionByName(bridge_edges, allowMissingColumns=True)
