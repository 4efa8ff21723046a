-- uses: deputy_votes
SELECT sg_uf, cd_cargo_pergunta, nr_votavel, sum(qt_votos)::BIGINT AS votes_estimate,
       sum(sum(qt_votos)) OVER (PARTITION BY sg_uf, cd_cargo_pergunta)::BIGINT AS race_votes
FROM deputy_votes
WHERE ds_tipo_votavel = 'Nominal' AND nr_votavel IS NOT NULL
GROUP BY sg_uf, cd_cargo_pergunta, nr_votavel
QUALIFY 50 * votes_estimate >= race_votes
