-- uses: deputy_votes
WITH sums AS (
    SELECT sg_uf, nm_municipio, cd_cargo_pergunta, nr_partido, sum(qt_votos)::BIGINT AS votes
    FROM deputy_votes
    WHERE nm_municipio IS NOT NULL AND nr_partido IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * votes / sum(votes) OVER contest AS pct,
       rank() OVER (contest ORDER BY votes DESC)::INTEGER AS rank_no,
       pow(sum(votes) OVER contest, 2) / sum(pow(votes, 2)) OVER contest AS effective_parties
FROM sums
WINDOW contest AS (PARTITION BY sg_uf, nm_municipio, cd_cargo_pergunta)
