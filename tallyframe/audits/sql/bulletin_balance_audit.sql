-- uses: typed_ballots
SELECT sg_uf, nr_zona, nr_secao, nr_turno, cd_cargo_pergunta, sum(qt_votos)::BIGINT AS votes,
       max(qt_aptos) AS eligible, max(qt_comparecimento) AS turnout,
       max(qt_abstencoes) AS abstained,
       votes != turnout AS votes_off, turnout::BIGINT + abstained != eligible AS electorate_off,
       count(DISTINCT (qt_aptos, qt_comparecimento, qt_abstencoes)) > 1 AS counters_vary
FROM typed_ballots
WHERE cd_cargo_pergunta >= 0 AND nr_turno >= 0 AND qt_votos >= 0
  AND qt_aptos >= 0 AND qt_comparecimento >= 0 AND qt_abstencoes >= 0
  AND COLUMNS(['sg_uf', 'nr_zona', 'nr_secao']) IS NOT NULL
GROUP BY sg_uf, nr_zona, nr_secao, nr_turno, cd_cargo_pergunta
HAVING votes_off OR electorate_off OR counters_vary
