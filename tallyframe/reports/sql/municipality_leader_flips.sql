-- uses: typed_ballots
WITH sums AS (
    SELECT sg_uf, nm_municipio, nr_turno, nr_votavel, sum(qt_votos)::BIGINT AS votes
    FROM typed_ballots
    WHERE cd_cargo_pergunta = 1 AND qt_votos > 0 AND ds_tipo_votavel = 'Nominal'
      AND nr_votavel IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT sg_uf, nm_municipio, nr_turno,
           first(nr_votavel ORDER BY votes DESC, nr_votavel) AS leader,
           max(votes) - coalesce(list(votes ORDER BY votes DESC)[2], 0) AS margin
    FROM sums
    GROUP BY ALL
)
SELECT sg_uf, nm_municipio, a.leader AS leader_1t, b.leader AS leader_2t,
       a.margin AS margin_1t, b.margin AS margin_2t, a.leader != b.leader AS flipped
FROM leaders a JOIN leaders b USING (sg_uf, nm_municipio)
WHERE a.nr_turno = 1 AND b.nr_turno = 2
