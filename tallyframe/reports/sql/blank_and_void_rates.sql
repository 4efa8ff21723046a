-- uses: typed_ballots
WITH rates AS (
    SELECT sg_uf, nr_turno, cd_cargo_pergunta,
           sum(if(ds_tipo_votavel = 'Nominal', qt_votos, 0))::BIGINT AS nominal_votes,
           sum(if(ds_tipo_votavel = 'Legenda', qt_votos, 0))::BIGINT AS list_votes,
           sum(if(ds_tipo_votavel = 'Branco', qt_votos, 0))::BIGINT AS blank_votes,
           sum(if(ds_tipo_votavel = 'Nulo', qt_votos, 0))::BIGINT AS void_votes,
           sum(if(ds_tipo_votavel IN ('Nominal', 'Legenda', 'Branco', 'Nulo'), 0, qt_votos))::BIGINT
               AS other_votes,
           100 * (blank_votes + void_votes) / nullif(sum(qt_votos), 0) AS spoilt_pct
    FROM typed_ballots
    WHERE cd_cargo_pergunta >= 0 AND nr_turno >= 0 AND qt_votos >= 0 AND sg_uf IS NOT NULL
    GROUP BY sg_uf, nr_turno, cd_cargo_pergunta
)
SELECT rates.*, rates.spoilt_pct - president.spoilt_pct AS excess_pct
FROM rates
LEFT JOIN (FROM rates WHERE cd_cargo_pergunta = 1) president USING (sg_uf, nr_turno)
