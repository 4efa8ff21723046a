-- uses: latest_bulletin_facts, deciding_corrections
WITH reported AS (
    SELECT * RENAME (qt_votos AS counted) FROM latest_bulletin_facts
), sums AS (
    SELECT nr_turno, sg_uf, nr_votavel,
           sum(if(change_kind = 'set', qt_votos, counted))::BIGINT AS votes
    FROM reported
    FULL JOIN deciding_corrections
        USING (sg_uf, nr_zona, nr_secao, nr_turno, cd_cargo_pergunta, nr_votavel)
    WHERE cd_cargo_pergunta = 1 AND change_kind IS DISTINCT FROM 'remove'
    GROUP BY ALL
), shares AS (
    SELECT *, (votes / nullif(sum(votes) OVER place, 0) * 100)::VARCHAR::DECIMAL(5, 2) AS pct
    FROM sums
    WHERE nr_votavel IN (SELECT nr_votavel FROM sums WHERE nr_turno = 2)
    WINDOW place AS (PARTITION BY nr_turno, sg_uf)
)
SELECT sg_uf, nr_votavel, a.votes AS votes_1t, b.votes AS votes_2t,
       a.pct AS pct_1t, b.pct AS pct_2t, b.pct - a.pct AS pct_diff, b.votes - a.votes AS votes_diff
FROM shares a JOIN shares b USING (sg_uf, nr_votavel)
WHERE a.nr_turno = 1 AND b.nr_turno = 2
