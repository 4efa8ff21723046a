"""Detect benchmark passages in documents using a prefix-filtered set similarity join.

Benchmark items are split into windows, each represented as a set of word shingles with their
offsets. If a document span must contain `needed` of a window's `m` shingles, it contains at least
one of any `m - needed + 1` of them. Only that many, the rarest in the corpus, enter the join, which
avoids fan-out on common phrases. Candidates that pass the length and position filters are verified
against the actual words.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.key_filter import apply_bloom_filter
from tallyframe.llm.rows import digest, join_lookup, row_key
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.workspace import materialize

# Matches runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split each item into sliding windows of `words`; identical windows share a `window_id`."""
    windows = f"""transform(sequence(1, greatest(size(words) - {window_words} + 1, 1)),
                            first -> slice(words, first, {window_words}))"""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    return (
        benchmark.select(item_id, _words())
        .select("item_id", F.explode(F.expr(windows)).alias("words"))
        .filter("size(words) > 0")
        .withColumn("window_id", digest(F.concat_ws(" ", "words")))
    )


def _hash_shingles(df: DataFrame, key_column: str, widths: list[int]) -> DataFrame:
    """Return the hash and start `position` of every `width`-word shingle in each row."""
    shifted = [
        f"slice(words, {offset + 1}, size(words))" for offset in range(max(widths))
    ]
    shingles = [
        F.struct(
            F.lit(width).alias("width"),
            F.xxhash64(*(F.col("run")[str(i)] for i in range(width))).alias("shingle"),
        )
        for width in widths
    ]
    ngrams_sql = f"posexplode(arrays_zip({', '.join(shifted)})) AS (position, run)"
    return (
        df.withColumn("length", F.size("words"))
        .selectExpr(key_column, "length", ngrams_sql)
        .select(key_column, "length", "position", F.inline(F.array(*shingles)))
        .filter("position + width <= length")
    )


def _find_shingle_hits(
    texts: DataFrame, window_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Find every occurrence of a benchmark shingle in the corpus.

    Even if the benchmark is too large to broadcast, a Bloom filter drops most shingles in the scan.
    """
    benchmark_shingles = window_shingles.select("shingle").distinct()
    corpus_shingles = _hash_shingles(texts.select("key", _words()), "key", widths).drop(
        "width"
    )
    prefiltered = apply_bloom_filter(corpus_shingles, "shingle", benchmark_shingles)
    return prefiltered.join(
        broadcast_if_small(benchmark_shingles), "shingle", "left_semi"
    ).distinct()


def _select_prefix_shingles(
    window_shingles: DataFrame, hits: DataFrame, containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that every match includes at least one."""
    frequencies = broadcast_if_small(hits.groupBy("shingle").count())
    by_frequency = Window.partitionBy("window_id").orderBy(
        F.asc_nulls_first("count"), "position"
    )
    shingle_count = F.col("length") - F.col("width") + 1
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn(
            "needed", F.ceil(F.lit(containment).cast("decimal(7,6)") * shingle_count)
        )
        .withColumn("rank_no", F.row_number().over(by_frequency))
        .filter(F.col("rank_no") <= shingle_count - F.col("needed") + 1)
        .filter("count IS NOT NULL")
        .selectExpr(
            "shingle",
            "window_id",
            "width",
            "needed",
            "position AS offset",
            "length AS span",
        )
    )


def _find_candidate_windows(
    hits: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Find each `start` where a window fits in the document and has enough shingle hits nearby."""
    nearby_frame = (
        Window.partitionBy("key")
        .orderBy("position")
        .rangeBetween(-window_words, window_words)
    )
    return (
        hits.withColumn("nearby", F.count("*").over(nearby_frame))
        .join(broadcast_if_small(prefixes), "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("start >= 0 AND start + span <= length AND nearby >= needed")
        .select("key", "window_id", "start", "width", "needed")
        .distinct()
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Verify candidates against the actual words, re-tokenising only the candidate documents."""
    candidate_struct = F.struct("window_id", "start", "width", "needed", "words")
    candidates_by_doc = (
        candidates.join(broadcast_if_small(windows), "window_id")
        .groupBy("key")
        .agg(F.collect_list(candidate_struct).alias("claims"))
    )
    candidate_docs = (
        texts.join(
            broadcast_if_small(candidates.select("key").distinct()), "key", "left_semi"
        )
        .dropDuplicates(["key"])
        .select("key", _words())
    )
    overlap = """filter(sequence(1, size(c.words) - c.width + 1),
                       i -> slice(words, c.start + i, c.width) = slice(c.words, i, c.width))"""
    return (
        candidate_docs.join(candidates_by_doc, "key")
        .selectExpr("key", f"inline(filter(claims, c -> size({overlap}) >= c.needed))")
        .selectExpr(
            "key", "window_id", "sequence(start, start + size(words) - 1) AS covered"
        )
    )


def _aggregate_matches(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    matched_words = (
        matches.select("key", F.explode("covered").alias("word_no"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("word_no")).alias("hit_words"))
    )
    matched_items = (
        matches.select("key", "window_id")
        .distinct()
        .join(broadcast_if_small(item_windows.drop("words").distinct()), "window_id")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return matched_words.join(matched_items, "key")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    containment: float = 1.0,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches a document span of equal length with at least a `containment` fraction of its shingles
    at the same offsets: 1 requires an exact match, and lower values tolerate word substitutions.

    Adds `n_words`, `hit_words` (zero-based word indices), `item_ids` (sorted strings) and
    `contaminated`. Null and empty texts have no words in either input. `benchmark` has `item_id`
    and `text`; rows sharing an id form one item, and a null id is reported as the empty string. An
    empty benchmark flags nothing. Documents with null ids and duplicate rows are handled normally.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    windows = item_windows.drop("item_id").dropDuplicates(["window_id"])
    distinct_widths = item_windows.selectExpr(
        f"least(size(words), {shingle_words})"
    ).distinct()
    widths = sorted(width for (width,) in distinct_widths.collect()) or [shingle_words]
    window_shingles = materialize(
        _hash_shingles(windows, "window_id", widths).filter(
            f"width = least(length, {shingle_words})"
        )
    )

    texts = docs.select(row_key().alias("key"), "text")
    hits = materialize(_find_shingle_hits(texts, window_shingles, widths))
    prefixes = _select_prefix_shingles(window_shingles, hits, containment)
    candidates = materialize(_find_candidate_windows(hits, prefixes, window_words))
    matches = materialize(_verify_candidates(texts, candidates, windows))

    annotated = join_lookup(
        docs, row_key(), broadcast_if_small(_aggregate_matches(matches, item_windows))
    )
    return annotated.withColumns(
        {
            "n_words": F.coalesce(
                F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
            ).cast("bigint"),
            "contaminated": F.col("hit_words").isNotNull(),
            "hit_words": F.coalesce("hit_words", F.array().cast("array<int>")),
            "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
        }
    )
