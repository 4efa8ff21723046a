WITH typed AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(cd|qt)_')),
           TRY_CAST(regexp_extract(COLUMNS('^(cd|qt)_.*'),
                                   '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INTEGER)
    FROM ballot_rows
)
SELECT ano_eleicao, nr_turno, sg_uf, nm_municipio, nr_zona, nr_secao, nr_partido, sg_partido,
       qt_aptos, qt_comparecimento, qt_abstencoes, nm_votavel, qt_votos, qt_eleitores_biometria_nh
FROM typed
WHERE cd_cargo_pergunta = 1
