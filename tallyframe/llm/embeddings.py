"""Group embeddings by cosine similarity using product quantisation and exact reranking.

Identical vectors are deduplicated into one node. Each node is stored in one inverted list as a
short code, and probes every list whose cell is close enough to contain a neighbour. Distances to
the codes come from lookup tables; pruning allows for each code's quantisation error, so it drops no
true neighbour. The remaining candidates are checked by exact cosine similarity. Tasks return edge
counts and a spanning forest, never the pairs themselves. Within the core of a dense cluster of near
duplicates every pair is an edge, so those are counted without a search.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import (
    matrix_to_binary_column,
    sizes_to_offsets,
    flatten_binary,
    to_list_column,
    list_column_to_matrix,
)
from tallyframe.llm.components import find_component_roots, with_component_ids
from tallyframe.llm.cores import (
    LIST_KEY,
    compute_large_list_centroids,
    resolve_dense_cores,
)
from tallyframe.llm.learning import bounded_sample
from tallyframe.llm.quantiser import Quantiser
from tallyframe.llm.rows import digest, join_lookup
from tallyframe.llm.sharing import share
from tallyframe.llm.tiles import compare_in_tiles
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.workspace import materialize

_INDEX_BATCH_SIZE = 128
_SAMPLES_PER_CENTROID = 16
# Exceeds the rounding error of distances summed in single precision.
_ROUNDING_TOLERANCE = 1e-3


def _with_dedup_key(vectors: DataFrame, scope: Column | str) -> DataFrame:
    """Add a deduplication `key` from the scope and vector, or null if either is invalid."""
    is_valid = F.expr("""scope IS NOT NULL AND exists(vector, x -> x != 0)
           AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))""")
    return (
        vectors.select("vec_id", scope, "embedding")
        .toDF("vec_id", "scope", "vector")
        .withColumn(
            "key", F.when(is_valid, digest(F.to_json(F.struct("scope", "vector"))))
        )
    )


def _distinct_vectors(keyed: DataFrame) -> DataFrame:
    """Return one `node` per key. Nodes are only compared within a `space` (scope and dimension)."""
    space = digest(F.to_json(F.struct("scope", F.size("vector")))).alias("space")
    return materialize(
        keyed.filter("key IS NOT NULL")
        .groupBy("key", space)
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_quantiser(
    nodes: DataFrame, list_size: int, subspaces: int, sample_values: int
) -> Quantiser:
    """Fit a quantiser for the vector count and dimension of the largest space."""
    spaces = nodes.groupBy("space", F.size("vector").alias("width")).count()
    largest = spaces.orderBy(F.desc("count"), "space").first()
    dim = largest["width"]
    same_dim_nodes = nodes.filter(F.size("vector") == dim).select("key", "vector")
    sample = bounded_sample(
        same_dim_nodes, "key", max(sample_values // dim, 1)
    ).toArrow()
    num_centroids = ceil(
        min(sqrt(largest["count"] / list_size), len(sample) / _SAMPLES_PER_CENTROID)
    )
    return Quantiser.fit(
        _l2_normalize(list_column_to_matrix(sample["vector"])), num_centroids, subspaces
    )


def _build_index_entries(
    nodes: pa.RecordBatch, quantiser: Quantiser, reach: float
) -> pa.RecordBatch:
    """Add each node's `home` list, its `code` and quantisation `error`, and the lists it `probes`."""
    vectors = _l2_normalize(list_column_to_matrix(nodes["vector"]))
    home_lists, probe_rows, probe_lists = quantiser.assign(vectors, reach)
    codes, errors = quantiser.encode(vectors, home_lists)
    # Search for a pair that spans two lists only from the lower-numbered list.
    is_forward = probe_lists >= home_lists[probe_rows]
    probes = to_list_column(
        probe_lists[is_forward], sizes_to_offsets(np.bincount(probe_rows[is_forward]))
    )
    index_columns = {
        "home": home_lists,
        "probes": probes,
        "code": matrix_to_binary_column(codes),
        "error": errors,
    }
    return pa.record_batch(dict(zip(nodes.schema.names, nodes.columns)) | index_columns)


def _index_batches(
    batches: Iterator[pa.RecordBatch], quantiser: Broadcast, reach: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            nodes = batch.filter(dims == dim)
            for start in range(0, len(nodes), _INDEX_BATCH_SIZE):
                yield _build_index_entries(
                    nodes[start : start + _INDEX_BATCH_SIZE], quantiser.value, reach
                )


def _search_tile(tile: pa.Table, quantiser: Broadcast, min_cosine: float) -> pa.Table:
    """Return the neighbouring row count (`reached`) and `root` of each matched node in a tile."""
    queries = tile.filter(tile["is_left"])
    members = tile.filter(pc.invert(tile["is_left"]))
    combined = pa.concat_tables([members, queries])
    vectors = _l2_normalize(list_column_to_matrix(combined["vector"]))
    member_vectors, query_vectors = np.split(vectors, [len(members)])
    codes = flatten_binary(members["code"].combine_chunks())[0].reshape(
        len(members), -1
    )
    list_no = tile["list_no"][0].as_py()
    distances = quantiser.value.distances(codes, list_no, query_vectors)
    max_distances = (
        members["error"].to_numpy() + sqrt(2 - 2 * min_cosine) + _ROUNDING_TOLERANCE
    )
    # Pairs within this list appear twice; keep the one where the smaller node is the query.
    is_smaller = queries["node"].to_numpy() < members["node"].to_numpy()[:, None]
    is_candidate = (distances <= max_distances[:, None]) & (
        is_smaller | (queries["home"].to_numpy() != list_no)
    )

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    is_match = is_candidate[np.ix_(rows, columns)] & (
        member_vectors[rows] @ query_vectors[columns].T >= min_cosine
    )
    left, right = np.nonzero(is_match)
    left, right = rows[left], columns[right] + len(members)
    copies = combined["copies"].to_numpy()
    degrees = sum(
        np.bincount(a, copies[b], len(combined))
        for a, b in ((left, right), (right, left))
    )
    roots = combined["node"].take(find_component_roots(len(combined), left, right))
    result = pa.table(
        {"node": combined["node"], "root": roots, "reached": degrees.astype(np.int64)}
    )
    return result.filter(degrees > 0)


def _assign_to_lists(nodes: DataFrame, quantiser: Broadcast, reach: float) -> DataFrame:
    """Emit a left row for each `list_no` that a node probes, and a right row for its home list."""
    build_index = partial(_index_batches, quantiser=quantiser, reach=reach)
    entries = nodes.drop("first_id", "key")
    index_ddl = "home BIGINT, probes ARRAY<BIGINT>, code BINARY, error DOUBLE"
    indexed = materialize(
        entries.mapInArrow(build_index, f"{entries.schema.toDDL()}, {index_ddl}")
    )
    assignments_sql = """inline(array_append(transform(probes, p -> struct(p AS list_no, true AS is_left)),
                                    struct(home AS list_no, false AS is_left)))"""
    return indexed.selectExpr("* EXCEPT (probes)", assignments_sql)


def _search_neighbours(
    nodes: DataFrame,
    quantiser: Quantiser,
    min_cosine: float,
    probe_reach: float,
    block_size: int,
) -> DataFrame:
    quantiser_bc = share(nodes.sparkSession, quantiser)
    link_distance = sqrt(2 - 2 * min_cosine)
    compare = partial(
        compare_in_tiles,
        load=F.lit(1 / block_size),
        compare=partial(_search_tile, quantiser=quantiser_bc, min_cosine=min_cosine),
        schema="node BIGINT, root BIGINT, reached BIGINT",
    )
    assignments = _assign_to_lists(nodes, quantiser_bc, probe_reach * link_distance)
    centroids = compute_large_list_centroids(assignments, min_members=block_size)
    if centroids is None:
        return compare(assignments, LIST_KEY)
    core_edges, remaining = resolve_dense_cores(assignments, centroids, link_distance)
    return compare(remaining, [*LIST_KEY, "from_core"]).unionByName(core_edges)


def group_similar_vectors(
    vectors: DataFrame,
    scope: Column | str = "label",
    min_cosine: float = 0.98,
    probe_reach: float = 0.5,
    list_size: int = 256,
    subspaces: int = 16,
    sample_values: int = 2**21,
    block_size: int = 1000,
) -> DataFrame:
    """Group (`vec_id`, `embedding`) rows in a `scope` by cosine similarity of at least `min_cosine`.

    For each input row, returns only `vec_id`, `n_links` (the number of directly matching rows),
    `component_id` (the smallest id in its component, null if all are null) and `kept` (whether that
    is the row's own id). Duplicate rows count as separate copies. A row matches nothing if its
    scope is null or its vector is null, empty, zero, or contains a null or non-finite value.
    Vectors of different dimensions never match.

    There are no false positives. A list is probed if its cell may lie within `probe_reach` times
    the maximum match distance: 1 guarantees full recall, and 0.5 can only miss pairs aligned almost
    perpendicular to a cell boundary, which is rare in high dimensions. The index is fitted on a
    sample of at most `sample_values` scalars, targets `list_size` vectors per list and scope, and
    covers every row. `block_size` is the number of vectors per side of a comparison.
    """
    keyed = _with_dedup_key(vectors, scope)
    nodes = _distinct_vectors(keyed)
    if nodes.isEmpty():
        matches = nodes.selectExpr("node", "node AS root", "0L AS reached")
    else:
        quantiser = _fit_quantiser(nodes, list_size, subspaces, sample_values)
        matches = materialize(
            _search_neighbours(nodes, quantiser, min_cosine, probe_reach, block_size)
        )
    groups = (
        with_component_ids(nodes.drop("vector"), matches.select("node", "root"))
        .join(
            matches.groupBy("node").agg(F.sum("reached").alias("reached")),
            "node",
            "left",
        )
        .selectExpr(
            "key", "copies - 1 + coalesce(reached, 0) AS n_links", "component_id"
        )
        .filter("n_links > 0")
    )
    return (
        join_lookup(
            keyed.select("vec_id", "key"), F.col("key"), broadcast_if_small(groups)
        )
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .fillna({"n_links": 0})
        .selectExpr(
            "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
        )
    )
