-- uses: countable_lines
WITH dated AS (
    SELECT *, min(received_at) OVER bulletin AS first_at, max(received_at) OVER bulletin AS last_at
    FROM countable_lines
    WINDOW bulletin AS (PARTITION BY sg_uf, nr_zona, nr_secao, nr_turno)
), compared AS (
    SELECT * EXCLUDE (qt_votos, received_at),
           max(qt_votos) FILTER (received_at = first_at) AS first_votes,
           max(qt_votos) FILTER (received_at = last_at) AS last_votes
    FROM dated
    GROUP BY ALL
)
SELECT *, coalesce(last_votes, 0) - coalesce(first_votes, 0) AS difference
FROM compared
WHERE first_votes IS DISTINCT FROM last_votes
