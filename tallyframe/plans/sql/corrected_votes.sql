-- uses: countable_lines, deciding_corrections
WITH original AS (
    SELECT * EXCLUDE (qt_votos, received_at), sum(qt_votos)::BIGINT AS counted
    FROM countable_lines
    GROUP BY ALL
)
SELECT sg_uf, nr_zona, nr_secao, nr_turno, cd_cargo_pergunta, nr_votavel,
       if(change_kind = 'set', qt_votos, counted) AS votes,
       CASE WHEN change_kind IS NULL THEN 'kept' WHEN counted IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin
FROM original
FULL JOIN deciding_corrections
    USING (sg_uf, nr_zona, nr_secao, nr_turno, cd_cargo_pergunta, nr_votavel)
WHERE change_kind IS DISTINCT FROM 'remove'
