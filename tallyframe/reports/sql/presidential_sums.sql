-- uses: typed_ballots
SELECT nr_turno, sg_uf, nm_votavel, count(*) AS row_count, sum(qt_votos)::BIGINT AS votes
FROM typed_ballots
WHERE cd_cargo_pergunta = 1 AND nr_turno IN (1, 2)
GROUP BY ALL
