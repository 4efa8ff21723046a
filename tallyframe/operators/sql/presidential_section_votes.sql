-- uses: typed_ballots
-- Presidential rows that give a ballot number some votes in a known section.
SELECT *
FROM typed_ballots
WHERE cd_cargo_pergunta = 1 AND nr_turno IN (1, 2) AND qt_votos > 0
  AND COLUMNS(['sg_uf', 'nr_zona', 'nr_secao', 'nr_votavel']) IS NOT NULL
