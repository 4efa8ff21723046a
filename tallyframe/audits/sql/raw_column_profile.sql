WITH cells AS (
    SELECT column_name, cell,
           TRY_CAST(regexp_extract(cell, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INTEGER) AS n
    FROM ballot_rows UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, (SELECT count(*) FROM ballot_rows) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length,
       count(cell) - count(n) AS non_integer_count, min(n) AS min_integer, max(n) AS max_integer
FROM (SELECT column_name FROM (DESCRIBE ballot_rows)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
