-- uses: typed_ballots
SELECT DISTINCT nm_votavel
FROM typed_ballots
WHERE cd_cargo_pergunta = 1 AND nr_turno = 2
