"""Exact substring deduplication: remove long repeated substrings using prefix-free parsing.

1. Parse all texts into phrases and aggregate them into a corpus-wide dictionary. A substring that
   contains a singleton phrase (one that occurs only once) cannot repeat, which prunes most text.
2. Order the remaining substrings by minimizer, a hash that equal substrings share. Consecutive
   substrings usually have the same minimizer, so they are shuffled together as one run of text.
3. Process the runs in blocks, which are now highly repetitive. Sort each block's substrings using
   the suffix arrays of its dictionary and parse. Adjacent equal substrings are repeats.
4. A block's first and last minimizers may continue in other blocks. Match their distinct substrings
   by 128-bit fingerprint, so even a passage in a third of all texts causes no task skew.

The same pass can also find shared passages by word count rather than byte length; see `passages`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyframe.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_column,
    sizes_to_offsets,
    run_start_mask,
    iter_chunks,
    flatten_binary,
    to_list_column,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
)
from tallyframe.llm.passages import (
    MINIMIZER_WORDS,
    match_windows,
    find_candidate_windows,
)
from tallyframe.llm.phrases import (
    TRIGGER_BYTES,
    rolling_hashes,
    sort_substrings,
    find_triggers,
)
from tallyframe.llm.rows import digest, join_lookup, text_bytes, temp_column_name
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.workspace import materialize

_MINIMIZER_BYTES = 32
# Shorter phrases mostly recur by chance, so counting them would prune little.
_MIN_PHRASE_BYTES = 24
# Small enough for the per-position hashes to fit in the CPU cache.
_HASH_CHUNK_BYTES = 2**17


def _select_informative_phrases(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end trigger positions of each phrase long enough to count."""
    triggers, text_indices = find_triggers(hashes, offsets)
    is_informative = (np.diff(text_indices) == 0) & (
        np.diff(triggers) + TRIGGER_BYTES >= _MIN_PHRASE_BYTES
    )
    return triggers[:-1][is_informative], triggers[1:][is_informative]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _HASH_CHUNK_BYTES):
        data, offsets = flatten_binary(chunk["text"])
        hashes = rolling_hashes(data)
        start_triggers, end_triggers = _select_informative_phrases(hashes, offsets)
        prefix_sums = np.cumsum(mix64(hashes)).view(np.int64)
        phrases = to_list_column(
            prefix_sums[end_triggers] - prefix_sums[start_triggers],
            np.searchsorted(start_triggers, offsets),
        )
        yield pa.record_batch({"key": chunk["key"], "phrases": phrases})


def _find_singleton_phrases(texts: DataFrame) -> DataFrame:
    """Return, for each text, the indices of its phrases that occur only once in the corpus.

    Phrases are counted by hash. A collision only leaves more text to be sorted.
    """
    return (
        texts.mapInArrow(_parse, "key BINARY, phrases ARRAY<BIGINT>")
        .select("key", F.posexplode("phrases").alias("phrase_no", "phrase"))
        .groupBy("phrase")
        .agg(
            F.count("*").alias("uses"),
            *(F.first(c).alias(c) for c in ("key", "phrase_no")),
        )
        .filter("uses = 1")
        .repartition("key")
        .groupBy("key")
        .agg(F.collect_list("phrase_no").alias("lone"))
    )


def _singleton_spans(
    chunk: pa.RecordBatch, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start and end offsets of the chunk's singleton phrases."""
    _, offsets = flatten_binary(chunk["text"])
    start_triggers, end_triggers = _select_informative_phrases(hashes, offsets)
    text_indices = pc.list_parent_indices(chunk["lone"]).to_numpy()
    singletons = np.sort(
        np.searchsorted(start_triggers, offsets)[text_indices]
        + chunk["lone"].flatten().to_numpy()
    )
    return start_triggers[singletons], end_triggers[singletons] + TRIGGER_BYTES


def _find_candidate_repeats(
    offsets: np.ndarray, singleton_spans: tuple[np.ndarray, np.ndarray], length: int
) -> np.ndarray:
    """Return the starts of substrings that lie within one text and contain no singleton phrase."""
    singleton_starts, singleton_ends = singleton_spans
    excluded_starts = np.concatenate([singleton_ends, offsets[1:] + 1]) - length
    excluded_ends = np.concatenate([singleton_starts + 1, offsets[1:]])
    non_empty = excluded_starts < excluded_ends
    starts = np.append(0, np.sort(excluded_ends[non_empty])[:-1])
    return concat_ranges(
        starts, np.maximum(np.sort(excluded_starts[non_empty]) - starts, 0)
    )


def _minimizers(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the minimizer (smallest byte n-gram hash) of the substring at each position."""
    width = TRIGGER_BYTES
    while width < _MINIMIZER_BYTES:
        hashes = (hashes[:-width] ^ (hashes[width:] >> np.uint64(1))) * GOLDEN_RATIO_64
        width *= 2
    while width < length:
        step = min(width - _MINIMIZER_BYTES + 1, length - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _merge_into_runs(
    chunk: pa.RecordBatch, substrings: tuple[np.ndarray, ...], max_run_length: int
) -> pa.RecordBatch:
    """Merge substrings (position, minimizer, start, end) into runs of up to `max_run_length`."""
    data, offsets = flatten_binary(chunk["text"])
    positions, minimizers, starts, ends = substrings
    indices = np.arange(len(positions))
    is_run_start = run_start_mask(minimizers) | run_start_mask(positions - indices)
    # Periodic text keeps the same minimizer indefinitely, so split long runs as well.
    index_in_run = indices - np.maximum.accumulate(indices * is_run_start)
    first_indices = np.flatnonzero(index_in_run % max_run_length == 0)
    last_indices = first_indices + np.diff(first_indices, append=len(positions)) - 1
    starts, sizes = starts[first_indices], ends[last_indices] - starts[first_indices]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "minimizer": mix64(minimizers[first_indices]).view(np.int64),
            "key": chunk["key"].take(text_indices),
            "start": starts - offsets[text_indices],
            "text": to_binary_column(
                data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
            ),
            "copied": chunk["copied"].take(text_indices),
        }
    )


def _with_by_words_flag(batch: pa.RecordBatch, by_words: bool) -> pa.RecordBatch:
    return batch.append_column("by_words", pa.repeat(by_words, len(batch)))


def _iter_candidate_runs(
    batches: Iterator[pa.RecordBatch], length: int, words: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield candidate repeats, merging adjacent substrings that share a minimizer."""
    for chunk in iter_chunks(batches, _HASH_CHUNK_BYTES):
        data, offsets = flatten_binary(chunk["text"])
        hashes = rolling_hashes(data)
        singleton_spans = _singleton_spans(chunk, hashes)
        starts = _find_candidate_repeats(offsets, singleton_spans, length)
        substrings = (
            starts,
            _minimizers(hashes, length)[starts],
            starts,
            starts + length,
        )
        yield _with_by_words_flag(
            _merge_into_runs(chunk, substrings, length), by_words=False
        )
        if words:
            windows = find_candidate_windows(
                chunk["text"], hashes, singleton_spans, words
            )
            yield _with_by_words_flag(
                _merge_into_runs(chunk, windows, words), by_words=True
            )


def _sort_block(block: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans that repeat within a block, then fingerprints for cross-block matching."""
    data, offsets = flatten_binary(block["text"])
    parent_indices = offsets_to_parent_indices(offsets)
    shifts = block["start"].to_numpy() - offsets[:-1]

    def build_spans(
        first_positions: np.ndarray, last_positions: np.ndarray, fingerprints: pa.Array
    ) -> pa.RecordBatch:
        row_indices = parent_indices[first_positions]
        span_columns = {
            "start": first_positions + shifts[row_indices],
            "end": last_positions + shifts[row_indices] + length,
        }
        return pa.record_batch(
            {
                "key": block["key"].take(row_indices),
                **span_columns,
                "fingerprint": fingerprints,
            }
        )

    positions, equals_next = sort_substrings(data, offsets, length)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[positions[:-1][equals_next] + 1] = is_repeat[
        positions[1:][equals_next] + 1
    ] = True
    edges = np.flatnonzero(is_repeat[1:] != is_repeat[:-1])
    yield build_spans(
        edges[::2], edges[1::2] - 1, pa.nulls(len(edges) // 2, pa.binary())
    )

    minimizers = block["minimizer"].to_numpy()
    on_boundary = (minimizers == minimizers[0]) | (minimizers == minimizers[-1])
    representatives = positions[np.append(True, ~equals_next)]
    representatives = representatives[on_boundary[parent_indices[representatives]]]
    fingerprints = [
        xxh3_128_digest(data[start : start + length])
        for start in representatives.tolist()
    ]
    yield build_spans(
        representatives, representatives, pa.array(fingerprints, pa.binary())
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, words: int | None, block_bytes: int
) -> DataFrame:
    """Find spans of repeated substrings in distinct texts, given their singleton phrases (`lone`).

    Spans flagged `by_words` cover shared windows of `words` words instead.
    """

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_chunks(batches, block_bytes):
            split_index = block["by_words"].false_count
            if split_index > 0:
                yield from (
                    _with_by_words_flag(spans, False)
                    for spans in _sort_block(block[:split_index], length)
                )
            if split_index < len(block):
                yield from (
                    _with_by_words_flag(spans, True)
                    for spans in match_windows(block[split_index:], words)
                )

    sort_keys = ("minimizer", "key", "start")
    run_schema = "minimizer BIGINT, key BINARY, start BIGINT, text BINARY, copied BOOLEAN, by_words BOOLEAN"
    span_schema = (
        "key BINARY, start BIGINT, end BIGINT, fingerprint BINARY, by_words BOOLEAN"
    )
    block_spans = materialize(
        texts.mapInArrow(
            partial(_iter_candidate_runs, length=length, words=words), run_schema
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions("by_words", *sort_keys)
        .mapInArrow(sort_blocks, span_schema)
    )
    candidates = block_spans.filter("fingerprint IS NOT NULL")
    join_keys = ["fingerprint", "by_words"]
    is_repeated = F.expr("if(by_words, min(key) != max(key), count(*) > 1)").alias(
        "recurs"
    )
    repeated_fingerprints = (
        candidates.groupBy(join_keys)
        .agg(is_repeated)
        .filter("recurs")
        .select(join_keys)
    )
    cross_block_spans = candidates.join(
        materialize(repeated_fingerprints), join_keys, "left_semi"
    )
    return (
        block_spans.filter("fingerprint IS NULL")
        .unionByName(cross_block_spans)
        .drop("fingerprint")
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per text and span type."""
    window = Window.partitionBy("key", "by_words").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    by_words = F.col("by_words")
    merged_span = F.struct("start", "end")
    return (
        spans.repartition("key")
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run_no", F.count_if("after_gap").over(window))
        .groupBy("key", "by_words", "run_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.when(~by_words, merged_span))).alias("spans"),
            F.sort_array(F.collect_list(F.when(by_words, merged_span))).alias(
                "shared_passages"
            ),
        )
    )


def _remove_spans(docs: DataFrame) -> DataFrame:
    bytes_col = temp_column_name(docs)
    fragments_col = "kept_bytes"
    fragments_expr = f"""zip_with(concat(array(0L), spans.end), concat(spans.start, array(n_bytes)),
                        (a, b) -> string(substring({bytes_col}, int(a) + 1, int(b - a))))"""
    valid_utf8_expr = (
        f"transform({fragments_col}, piece -> btrim(make_valid_utf8(piece), '\\uFFFD'))"
    )
    output_columns = {
        "text": F.expr(f"if(size(spans) = 0, text, array_join({valid_utf8_expr}, ''))"),
        "kept_bytes": F.expr(f"binary(array_join({fragments_col}, ''))"),
        "n_removed": F.expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)"
        ),
    }
    return (
        docs.withColumns(
            {bytes_col: text_bytes(), "spans": F.coalesce("spans", F.array())}
        )
        .withColumn("n_bytes", F.octet_length(bytes_col).cast("bigint"))
        .withColumn(fragments_col, F.expr(fragments_expr))
        .withColumns(output_columns)
        .drop(bytes_col)
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    block_bytes: int = 2**19,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Texts are compared as UTF-8. Occurrences may be in the same text and may overlap. All of them
    are removed, and repeats are detected on the input only. Duplicate texts and rows therefore
    lose all their text, unless it is shorter than `min_bytes`. Null text stays null.

    Adds `n_bytes`, `n_removed`, `spans` (the maximal removed ranges, as `start` and `end` byte
    offsets) and `kept_bytes`. `text` is replaced by the remaining text, minus any partial
    characters left at span boundaries. `block_bytes` sets how much text is sorted at once and does
    not affect the result.

    Setting `report_words` also adds `shared_passages`, in the same format as `spans`: the maximal
    ranges covered by windows of that many words that also occur, byte for byte, in another row.
    Words are delimited by ASCII whitespace. A shared passage may be too short to be removed, and
    reporting it does not remove it.
    """
    if min_bytes < _MINIMIZER_BYTES:
        raise ValueError(f"min_bytes must be at least {_MINIMIZER_BYTES}")
    if report_words is not None and report_words < MINIMIZER_WORDS:
        raise ValueError(f"report_words must be at least {MINIMIZER_WORDS}")
    key = digest(text_bytes())
    min_text_bytes = min(min_bytes, 2 * report_words - 1) if report_words else min_bytes
    texts = docs.filter(F.octet_length("text") >= min_text_bytes).select(
        key.alias("key"), text_bytes().alias("text")
    )
    duplicate_text_spans = (
        texts.groupBy("key", F.octet_length("text").cast("bigint").alias("end"))
        .count()
        .filter(f"count > 1 AND end >= {min_bytes}")
        .selectExpr("key", "0L AS start", "end", "false AS by_words")
    )
    distinct_texts = (
        texts.groupBy("key")
        .agg(F.first("text").alias("text"), (F.count("*") > 1).alias("copied"))
        .join(_find_singleton_phrases(texts), "key", "left")
    )
    spans = _find_repeated_spans(
        distinct_texts, min_bytes, report_words, block_bytes
    ).unionByName(duplicate_text_spans)
    merged_spans = (
        _merged(spans) if report_words else _merged(spans).drop("shared_passages")
    )
    cleaned = _remove_spans(join_lookup(docs, key, broadcast_if_small(merged_spans)))
    if report_words:
        return cleaned.withColumn(
            "shared_passages", F.coalesce("shared_passages", F.array())
        )
    return cleaned
