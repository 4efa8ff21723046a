"""Near-duplicate detection using LSH forest candidates verified against full shingle sets.

Documents with identical sets collapse into one node. Connected components of the candidate pairs
form candidate groups (the `family` column), and only their texts are re-read to verify edges.

A small group is verified in one task. A large one is partitioned into blocks, with its most central
member, the anchor, replicated to each. Members that reach the anchor within their block are already
connected, so the cost for a cluster of near-duplicates is linear in its size. Unmatched members
(the `stray` column) are compared with every block that could contain a match, so no edge between
two components is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyframe.llm.arrays import iter_chunks, offsets_to_parent_indices
from tallyframe.llm.components import (
    connected_components,
    find_component_roots,
    with_component_ids,
)
from tallyframe.llm.forest import Forest
from tallyframe.llm.rows import join_lookup, row_key, text_bytes, temp_column_name
from tallyframe.llm.shingles import count_pairwise_overlaps, shingle_sets
from tallyframe.llm.tiles import compare_in_tiles
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.workspace import materialize

BLOCK_SIZE = 200

# When sizing blocks, a set counts as one member per this many shingles, with a minimum of one.
_SHINGLES_PER_MEMBER = 500


def _compute_signatures(docs: DataFrame, width: int, forest: Forest) -> DataFrame:
    """Return each row's `key`, unique `node` id, and shingle set size, digest and signature."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, offsets = shingle_sets(chunk["text"], width)
            digests = [
                xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            set_cols = {
                "n_shingles": np.diff(offsets),
                "set_digest": pa.array(digests, pa.binary()),
            }
            yield pa.record_batch(
                {"key": chunk["key"], **set_cols, **forest.sign(shingles, offsets)}
            )

    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    schema = f"""key {texts.schema["key"].dataType.simpleString()}, n_shingles BIGINT,
                 set_digest BINARY, labels BINARY, sketch ARRAY<BIGINT>"""
    signatures = texts.mapInArrow(hash_batches, schema)
    return materialize(signatures.withColumn("node", F.monotonically_increasing_id()))


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets to one `node` each, with their row count and smallest doc id."""
    return materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles")
        .agg(
            F.min("node").alias("node"),
            F.min("key.doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("key", "labels", "sketch")),
        )
    )


def _candidate_group_members(
    docs: DataFrame, sets: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the `text`, group id (`family`) and `is_anchor` flag of each node with candidates."""
    components = connected_components(candidates.select("node", "neighbour"))
    # A high exponent lets a few very similar candidates outweigh many weakly similar ones.
    centrality = (
        candidates.selectExpr("explode(array(node, neighbour)) AS node", "similarity")
        .groupBy("node")
        .agg(F.expr("sum(pow(similarity, 8)) AS closeness"))
    )
    members = materialize(
        sets.select("node", "key", "n_shingles")
        .join(components.withColumnRenamed("root", "family"), "node")
        .join(centrality, "node")
    )
    anchors = members.groupBy("family").agg(
        F.expr("max(struct(closeness, node)).node AS node")
    )
    flagged_members = members.join(
        anchors.selectExpr("node", "true AS anchors"), "node", "left"
    ).selectExpr(
        "key", "node", "family", "n_shingles", "anchors IS NOT NULL AS is_anchor"
    )
    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    return materialize(
        texts.join(broadcast_if_small(flagged_members), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )


def _verify_tile(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return each member's component `root` in a tile and whether it reaches the right side."""
    shingles, offsets = shingle_sets(tile["text"].combine_chunks(), width)
    overlaps = count_pairwise_overlaps(shingles, offsets).astype(np.int64)
    sizes = np.diff(offsets)
    union_sizes = sizes[:, None] + sizes - overlaps
    adjacency = np.triu(
        overlaps * threshold.denominator >= union_sizes * threshold.numerator, 1
    )
    roots = find_component_roots(len(sizes), *np.nonzero(adjacency))
    reaches_right = np.isin(roots, roots[~tile["is_left"].to_numpy()])
    result_cols = {"root": tile["node"].take(roots), "reaches_right": reaches_right}
    return pa.table(
        {name: tile[name] for name in ("family", "tile", "node")} | result_cols
    )


def _count_exclusive_shingles(members: DataFrame, width: int) -> DataFrame:
    """Count the shingles exclusive to each node within its candidate group, as `private`."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, offsets = shingle_sets(chunk["text"], width)
            parent_rows = chunk.select(["family", "node"]).take(
                offsets_to_parent_indices(offsets)
            )
            yield parent_rows.append_column(
                "shingle", pa.array(shingles.view(np.int64))
            )

    return (
        members.select("family", "node", "text")
        .mapInArrow(explode_shingles, "family BIGINT, node BIGINT, shingle BIGINT")
        .groupBy("family", "shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )


def _build_unmatched_searches(
    members: DataFrame, unmatched: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Put unmatched members on the left of each `search` and their possible matches on the right.

    Exclusive shingles bound the Jaccard similarity. For threshold `t`, a set whose exclusive
    fraction exceeds `1 - t` has no match, and in any matching pair at least one set is `tight`:
    its exclusive fraction is at most `(1 - t) / (1 + t)`. Pages that only share a template are
    therefore pruned without any comparison.
    """
    unmatched_groups = broadcast_if_small(unmatched.select("family").distinct())
    group_members = members.join(unmatched_groups, "family", "left_semi")
    num, denom = threshold.as_integer_ratio()
    sides_sql = """filter(array(struct('tight' AS search, true AS is_left, stray AND tight AS joins),
                            struct('tight' AS search, false AS is_left, true AS joins),
                            struct('loose' AS search, true AS is_left, stray AND !tight AS joins),
                            struct('loose' AS search, false AS is_left, !stray AND tight AS joins)),
                      side -> side.joins)"""
    return materialize(
        group_members.join(
            _count_exclusive_shingles(group_members, width), "node", "left"
        )
        .join(unmatched.selectExpr("node", "true AS stray"), "node", "left")
        .fillna({"private": 0, "stray": False})
        .filter(f"private * {denom} <= n_shingles * {denom - num}")
        .withColumn(
            "tight", F.expr(f"private * {denom + num} <= n_shingles * {denom - num}")
        )
        .selectExpr("family", "node", "n_shingles", "text", f"inline({sides_sql})")
    )


def _verify_edges(
    members: DataFrame, width: int, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return enough edges, verified on full sets, to connect all matching members of each group."""
    verify = partial(
        compare_in_tiles,
        load=F.greatest(F.col("n_shingles") / _SHINGLES_PER_MEMBER, F.lit(1))
        / block_size,
        compare=partial(_verify_tile, width=width, threshold=threshold),
        schema="family BIGINT, tile BIGINT, node BIGINT, root BIGINT, reaches_right BOOLEAN",
    )
    edges = materialize(
        verify(members.withColumn("is_left", ~F.col("is_anchor")), ["family"])
    )
    multi_tile_groups = broadcast_if_small(
        edges.filter("tile > 0").select("family").distinct()
    )
    unmatched = edges.filter("NOT reaches_right").join(
        multi_tile_groups, "family", "left_semi"
    )
    if not unmatched.isEmpty():
        searches = _build_unmatched_searches(members, unmatched, width, threshold)
        edges = edges.unionByName(verify(searches, ["family", "search"]))
    return edges.select("node", "root")


def _assign_duplicate_groups(
    docs: DataFrame, width: int, threshold: float, forest: Forest, block_size: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles`, `component_id` and the `root` node of its group."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    signatures = _compute_signatures(docs, width, forest)
    sets = _distinct_sets(signatures)
    members = _candidate_group_members(
        docs, sets, materialize(forest.candidates(sets, threshold))
    )
    exact_threshold = Fraction(threshold).limit_denominator()
    edges = _verify_edges(members, width, exact_threshold, block_size)
    groups = (
        with_component_ids(
            sets.select("set_digest", "node", "first_id", "copies"), edges
        )
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("set_digest AS key", "coalesce(root, node) AS root", "component_id")
    )
    return join_lookup(
        signatures, F.col("set_digest"), broadcast_if_small(groups)
    ).selectExpr(
        "key",
        "n_shingles",
        "root",
        "coalesce(component_id, key.doc_id) AS component_id",
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: Forest = Forest(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text with fewer than `shingle_words`
    words yields one shingle. A null or blank text yields none and matches nothing.

    Returns one row per input row, with only `doc_id`, `n_shingles`, `component_id` (the smallest
    id in the connected component, null if all are null) and `kept` (whether that is the row's own
    id). Duplicate rows get identical results. For a lower threshold, use a forest with a smaller
    `min_depth`. `block_size` is the number of texts per side of a comparison and does not affect
    the result.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, threshold, forest, block_size
    ).selectExpr(
        "key.doc_id AS doc_id",
        "n_shingles",
        "component_id",
        "key.doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: Forest = Forest(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept; null ids sort last, and a hash of the text breaks ties.
    Identical rows are deduplicated too. Texts without words belong to no group and are all kept.
    """
    assignments = _assign_duplicate_groups(
        docs, shingle_words, threshold, forest, block_size
    )
    key_counts = materialize(
        assignments.filter("root IS NOT NULL").groupBy("root", "key").count()
    )
    first_row = F.expr("min(struct(key.doc_id IS NULL AS no_id, key, count)) AS winner")
    canonical_keys = materialize(
        key_counts.groupBy("root").agg(first_row).select("winner.*")
    )
    # If a canonical row has exact duplicates, drop every copy and then add one back.
    keys_to_drop = key_counts.join(
        canonical_keys.filter("count = 1"), "key", "left_anti"
    )
    keys_to_restore = canonical_keys.filter("count > 1")

    key_col = temp_column_name(docs)
    keyed_docs = docs.withColumn(key_col, row_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(keys_to_drop.select("key").toDF(key_col)),
        key_col,
        "left_anti",
    )
    if not keys_to_restore.isEmpty():
        copies = keyed_docs.join(
            broadcast_if_small(keys_to_restore.select("key").toDF(key_col)),
            key_col,
            "left_semi",
        )
        deduplicated = deduplicated.union(copies.dropDuplicates(["doc_id", "text"]))
    return deduplicated.drop(key_col)
