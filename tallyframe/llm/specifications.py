"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

They favour obvious correctness over speed, and use all-pairs comparison where that is simplest.
"""

BOILERPLATE_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core
    FROM documents WHERE text != ''
), judged AS (
    SELECT *, core != '' AND count(DISTINCT source) OVER (PARTITION BY core) >= 10 AS removed
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS kept
    FROM judged GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(kept, text) AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, {_PLAIN_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + width)) AS word_no
    FROM runs JOIN windows USING (width, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 1], ' ') FOR i IN
                   generate_series(1, greatest(len(words) - 1, least(len(words), 1)))]) AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY 1) USING (doc_id)
"""

SIMILAR_EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""
