-- uses: typed_ballots
-- First-round rows of the deputy races that carry votes for a candidate or a party list.
SELECT *
FROM typed_ballots
WHERE cd_cargo_pergunta IN (6, 7) AND nr_turno = 1 AND qt_votos > 0 AND sg_uf IS NOT NULL
  AND ds_tipo_votavel IN ('Nominal', 'Legenda')
