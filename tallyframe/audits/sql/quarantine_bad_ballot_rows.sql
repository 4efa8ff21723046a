-- uses: typed_ballots
SELECT sg_uf,
       CASE WHEN (sg_uf != '' AND nm_municipio != '' AND nr_zona != '' AND nr_secao != ''
                  AND nm_votavel != '') IS NOT TRUE THEN 'missing_key'
            WHEN (nr_turno IN (1, 2)) IS NOT TRUE THEN 'bad_round'
            WHEN (cd_cargo_pergunta IN (1, 3, 5, 6, 7)) IS NOT TRUE THEN 'bad_office'
            WHEN (qt_aptos >= 0 AND qt_comparecimento >= 0 AND qt_abstencoes >= 0 AND qt_votos >= 0
                  AND qt_eleitores_biometria_nh >= 0) IS NOT TRUE THEN 'bad_counter'
            ELSE 'accepted'
       END AS verdict,
       count(*) AS row_count, coalesce(sum(qt_votos) FILTER (qt_votos >= 0), 0)::BIGINT AS votes
FROM typed_ballots
GROUP BY ALL
