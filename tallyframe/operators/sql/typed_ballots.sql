-- Bulletin rows with office, round and counters read as integers, and the arrival time parsed.
SELECT
    * EXCLUDE (cd_cargo_pergunta, nr_turno, qt_aptos, qt_comparecimento,
               qt_abstencoes, qt_votos, qt_eleitores_biometria_nh),
    TRY_CAST(regexp_extract(COLUMNS('^(cd_cargo_pergunta|nr_turno|qt_.*)$'),
                            '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INTEGER),
    CASE WHEN regexp_full_match(dt_bu_recebido, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
          AND dt_bu_recebido NOT LIKE '%/0000%'
         THEN timezone('UTC', try_strptime(dt_bu_recebido, '%d/%m/%Y %H:%M:%S'))
    END AS received_at
FROM ballot_rows
