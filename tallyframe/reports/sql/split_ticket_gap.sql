-- uses: typed_ballots
WITH sums AS (
    SELECT sg_uf, nr_zona, nr_secao, nr_partido,
           sum(if(cd_cargo_pergunta = 1, qt_votos, 0)) AS president,
           sum(if(cd_cargo_pergunta = 3, qt_votos, 0)) AS governor
    FROM typed_ballots
    WHERE cd_cargo_pergunta IN (1, 3) AND nr_turno = 1 AND qt_votos > 0
      AND ds_tipo_votavel = 'Nominal'
      AND COLUMNS(['sg_uf', 'nr_zona', 'nr_secao', 'nr_partido']) IS NOT NULL
    GROUP BY ALL
), kept AS (
    SELECT sg_uf, nr_zona, nr_secao FROM sums
    GROUP BY ALL HAVING sum(president) > 0 AND sum(governor) > 0
), filled AS (
    SELECT sg_uf, nr_partido, coalesce(president, 0) AS p, coalesce(governor, 0) AS g
    FROM kept
    JOIN (SELECT DISTINCT sg_uf, nr_partido FROM sums) USING (sg_uf)
    LEFT JOIN sums USING (sg_uf, nr_zona, nr_secao, nr_partido)
)
SELECT sg_uf, nr_partido, count(*) AS section_count, sum(p)::BIGINT AS president_votes,
       sum(g)::BIGINT AS governor_votes, sum(abs(p - g))::BIGINT AS gap_votes,
       if(min(p) < max(p) AND min(g) < max(g), corr(p, g), NULL) AS correlation
FROM filled
GROUP BY ALL
HAVING sum(p) > 0 AND sum(g) > 0
