-- uses: typed_ballots
WITH sums AS (
    SELECT nr_turno, sg_uf, nr_votavel, nm_municipio, sum(qt_votos)::BIGINT AS votes
    FROM typed_ballots
    WHERE cd_cargo_pergunta = 1 AND qt_votos >= 0 AND ds_tipo_votavel = 'Nominal'
    GROUP BY ALL
), gains AS (
    SELECT sg_uf, nr_votavel, nm_municipio, a.votes AS votes_1t, b.votes AS votes_2t,
           b.votes - a.votes AS votes_diff
    FROM sums a JOIN sums b USING (sg_uf, nr_votavel, nm_municipio)
    WHERE a.nr_turno = 1 AND b.nr_turno = 2
)
SELECT sg_uf, nr_votavel,
       row_number() OVER (finalist ORDER BY votes_diff DESC, nm_municipio)::INTEGER AS rank_no,
       nm_municipio, votes_1t, votes_2t, votes_diff,
       (sum(votes_diff) OVER finalist)::BIGINT AS state_diff
FROM gains
WINDOW finalist AS (PARTITION BY sg_uf, nr_votavel)
QUALIFY rank_no <= 5
