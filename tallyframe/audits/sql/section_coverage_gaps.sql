-- uses: typed_ballots
WITH reported AS (
    SELECT sg_uf, nr_zona, nr_secao, nr_turno, count(*) AS row_count
    FROM typed_ballots
    WHERE cd_cargo_pergunta = 1 AND nr_turno IN (1, 2)
      AND COLUMNS(['sg_uf', 'nr_zona', 'nr_secao']) IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT *, unnest([1, 2]) AS nr_turno FROM polling_sections
)
SELECT sg_uf, nr_zona, nr_secao, nr_turno, 'missing' AS gap, section_id, registered, 0 AS row_count
FROM expected ANTI JOIN reported USING (sg_uf, nr_zona, nr_secao, nr_turno)
UNION ALL
SELECT sg_uf, nr_zona, nr_secao, nr_turno, 'unregistered', NULL, NULL, row_count
FROM reported ANTI JOIN polling_sections USING (sg_uf, nr_zona, nr_secao)
