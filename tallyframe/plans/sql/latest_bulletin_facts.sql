-- uses: countable_lines
WITH last_sendings AS (
    SELECT * FROM countable_lines
    QUALIFY rank() OVER (
        PARTITION BY sg_uf, nr_zona, nr_secao, nr_turno ORDER BY received_at DESC NULLS LAST) = 1
)
SELECT * REPLACE (max(qt_votos) AS qt_votos)
FROM last_sendings
GROUP BY ALL
