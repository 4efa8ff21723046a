"""Remove boilerplate lines that appear on many sites, such as menus, notices and footers.

A line that one site repeats on all its pages may be real content, so the threshold applies to the
number of distinct sites. HyperLogLog sketches classify nearly all lines in one aggregation, where
even a line on a third of all pages shuffles only one small sketch per task. Only lines whose
estimate is too close to the threshold to trust are counted exactly.
"""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.rows import digest, join_lookup, row_key, temp_column_name
from tallyframe.operators.skew import broadcast_or_salted_join
from tallyframe.workspace import materialize

_TRIM_CHARS = " \t\r\f\v"
# Estimates within this many standard errors of the threshold are replaced by exact counts.
_SKETCH_MARGIN_STD_ERRORS = 6


def explode_lines(docs: DataFrame, site: Column) -> DataFrame:
    """Return the document `key`, `line_no`, and hashed `site` and `line` of each non-blank line."""
    site_hash = F.when(site.isNotNull(), F.xxhash64(site))
    # Compute the key in a separate projection to avoid rehashing the whole text for every line.
    keyed = docs.select(row_key().alias("key"), site_hash.alias("site"), "text")
    lines = keyed.selectExpr(
        "key", "site", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    trimmed = F.btrim("line", F.lit(_TRIM_CHARS))
    return lines.filter(trimmed != "").withColumn("line", digest(trimmed))


def _join_occurrences(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    return broadcast_or_salted_join(
        occurrences, lines, ["line"], unit=occurrences.columns
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each `line` on at least `min_sites` sites, with a `sites` count and `exact` flag."""
    margin = ceil(_SKETCH_MARGIN_STD_ERRORS * 1.04 / sqrt(2**sketch_bits) * min_sites)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = occurrences.groupBy("line").agg(estimate.alias("sites"))
    candidates = materialize(estimates.filter(F.col("sites") >= min_sites - margin))
    above_margin = F.col("sites") > min_sites + margin
    borderline = candidates.filter(~above_margin).select("line")
    confirmed = (
        _join_occurrences(borderline, occurrences)
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"), F.lit(True).alias("exact"))
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates.filter(above_margin)
        .withColumn("exact", F.lit(False))
        .unionByName(confirmed)
    )


def _strip_removed_lines(docs: DataFrame) -> DataFrame:
    temp_name = temp_column_name(docs)
    lines = F.col(temp_name)
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    retained = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    cleaned_text = F.array_join(
        F.transform(retained, lambda line_no: lines[line_no]), "\n"
    )
    output_columns = {
        "text": F.when(F.size(removed) > 0, cleaned_text).otherwise(F.col("text")),
        "removed_lines": removed,
        "n_lines": F.when(F.col("text") != "", F.size(lines))
        .otherwise(0)
        .cast("bigint"),
        "n_removed": F.size(removed).cast("bigint"),
    }
    return (
        docs.withColumn(temp_name, F.split("text", "\n"))
        .withColumns(output_columns)
        .drop(temp_name)
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove from `text` every line that occurs on at least `min_sites` distinct sites.

    Adds `n_lines`, `n_removed` and `removed_lines` (zero-based line indices). Lines are split on
    line feeds and compared after trimming whitespace. Blank lines are kept, null text stays null,
    and text containing only boilerplate becomes empty. A null site is not counted, but its
    documents are still cleaned. Duplicate rows do not increase the site count, and each gets the
    same result. Sketches have `2**sketch_bits` registers.
    """
    site = F.col(site) if isinstance(site, str) else site
    occurrences = materialize(explode_lines(docs, site))
    boilerplate = find_boilerplate_lines(occurrences, min_sites, sketch_bits).select(
        "line"
    )
    removals = (
        _join_occurrences(boilerplate, occurrences)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )
    # Most documents have removals, too many to broadcast. A hash join avoids sorting the texts.
    annotated = join_lookup(docs, row_key(), materialize(removals).hint("shuffle_hash"))
    return _strip_removed_lines(annotated)
