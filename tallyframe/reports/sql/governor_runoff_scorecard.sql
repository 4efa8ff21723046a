-- uses: typed_ballots
WITH sums AS (
    SELECT nr_turno, sg_uf, nm_votavel, sum(qt_votos)::BIGINT AS votes
    FROM typed_ballots
    WHERE cd_cargo_pergunta = 3 AND nr_turno IN (1, 2)
    GROUP BY ALL
), second_round AS (
    SELECT * FROM sums WHERE nr_turno = 2
), counted AS (
    SELECT * FROM sums SEMI JOIN second_round USING (sg_uf, nm_votavel) WHERE nr_turno = 1
    UNION ALL
    SELECT * FROM second_round
), shares AS (
    SELECT *, TRY_CAST(votes AS INTEGER) AS tally,
           TRY_CAST((TRY_CAST(votes AS INTEGER)::DOUBLE / nullif(sum(votes) OVER place, 0)
                     * 100)::VARCHAR AS DECIMAL(5, 2)) AS pct
    FROM counted
    WINDOW place AS (PARTITION BY nr_turno, sg_uf)
)
SELECT sg_uf, nm_votavel, a.tally AS votes_1t, b.tally AS votes_2t,
       a.pct AS pct_1t, b.pct AS pct_2t, b.pct - a.pct AS pct_diff,
       TRY_CAST(b.tally::BIGINT - a.tally AS INTEGER) AS votes_diff
FROM shares a JOIN shares b USING (sg_uf, nm_votavel)
WHERE a.nr_turno = 1 AND b.nr_turno = 2
