-- uses: typed_ballots, deciding_corrections
WITH valid AS (
    SELECT * FROM typed_ballots
    WHERE cd_cargo_pergunta IN (1, 3, 5) AND nr_turno IN (1, 2) AND ds_tipo_votavel = 'Nominal'
      AND sg_uf IS NOT NULL AND nr_votavel IS NOT NULL
), sides AS (
    SELECT 'before' AS side, * FROM valid
    UNION ALL BY NAME
    SELECT 'after' AS side, * FROM valid ANTI JOIN deciding_corrections
        USING (sg_uf, nr_zona, nr_secao, nr_turno, cd_cargo_pergunta, nr_votavel)
    UNION ALL BY NAME
    SELECT 'after' AS side, * FROM deciding_corrections
    WHERE change_kind = 'set' AND nr_votavel NOT IN ('95', '96')
), sums AS (
    SELECT side, cd_cargo_pergunta, if(cd_cargo_pergunta = 1, 'ALL', sg_uf) AS constituency,
           nr_turno, nr_votavel, sum(qt_votos)::BIGINT AS total
    FROM sides
    WHERE qt_votos > 0
    GROUP BY side, cd_cargo_pergunta, constituency, nr_turno, nr_votavel
    QUALIFY bool_or(side = 'before') OVER (
        PARTITION BY cd_cargo_pergunta, constituency, nr_turno, nr_votavel)
), leaders AS (
    SELECT *, total - lead(total, 1, 0) OVER race AS margin
    FROM sums
    WINDOW race AS (
        PARTITION BY side, cd_cargo_pergunta, constituency, nr_turno
        ORDER BY total DESC, nr_votavel)
    QUALIFY row_number() OVER race = 1
)
SELECT cd_cargo_pergunta, constituency, nr_turno,
       a.nr_votavel AS leader_before, b.nr_votavel AS leader_after,
       a.margin AS margin_before, b.margin AS margin_after,
       a.nr_votavel IS DISTINCT FROM b.nr_votavel AS overturned
FROM (FROM leaders WHERE side = 'before') a
FULL JOIN (FROM leaders WHERE side = 'after') b USING (cd_cargo_pergunta, constituency, nr_turno)
