-- uses: typed_ballots
WITH used AS (
    SELECT * FROM typed_ballots
    WHERE cd_cargo_pergunta >= 0 AND nr_turno >= 0 AND qt_votos >= 0 AND ds_tipo_votavel = 'Nominal'
      AND COLUMNS(['sg_uf', 'nr_votavel', 'nm_votavel']) IS NOT NULL
)
SELECT sg_uf, nm_votavel, count(DISTINCT (cd_cargo_pergunta, nr_votavel)) AS candidacies,
       list_sort(list(DISTINCT cd_cargo_pergunta)) AS offices, sum(qt_votos)::BIGINT AS votes,
       nm_votavel IN (SELECT nm_votavel FROM used WHERE nr_turno = 2) AS in_runoff
FROM used
GROUP BY sg_uf, nm_votavel
HAVING candidacies > 1
