-- uses: typed_ballots
WITH used AS (
    SELECT coalesce(macro_area, 'OTHER') AS macro_area, sg_uf, nm_municipio, nr_turno, nr_votavel,
           qt_votos
    FROM typed_ballots LEFT JOIN federal_units USING (sg_uf)
    WHERE cd_cargo_pergunta = 1 AND nr_turno IN (1, 2) AND qt_votos >= 0
      AND sg_uf IS NOT NULL AND nm_municipio IS NOT NULL AND nr_votavel IS NOT NULL
), levels AS (
    SELECT 'municipality' AS geo_level, * FROM used
    UNION ALL BY NAME
    SELECT 'state' AS geo_level, * EXCLUDE (nm_municipio) FROM used
    UNION ALL BY NAME
    SELECT 'area' AS geo_level, * EXCLUDE (sg_uf, nm_municipio) FROM used
    UNION ALL BY NAME
    SELECT 'nation' AS geo_level, * EXCLUDE (macro_area, sg_uf, nm_municipio) FROM used
), sums AS (
    SELECT * EXCLUDE (qt_votos), sum(qt_votos)::BIGINT AS votes FROM levels GROUP BY ALL
)
SELECT *, 100 * votes / nullif(sum(votes) OVER place, 0) AS pct
FROM sums
WINDOW place AS (PARTITION BY geo_level, macro_area, sg_uf, nm_municipio, nr_turno)
