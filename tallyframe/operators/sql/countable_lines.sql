-- uses: typed_ballots
SELECT sg_uf, nr_zona, nr_secao, nr_turno, cd_cargo_pergunta, nr_votavel, qt_votos, received_at
FROM typed_ballots
WHERE cd_cargo_pergunta >= 0 AND nr_turno >= 0 AND qt_votos >= 0
  AND COLUMNS(['sg_uf', 'nr_zona', 'nr_secao', 'nr_votavel']) IS NOT NULL
