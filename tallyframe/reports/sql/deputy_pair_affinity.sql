-- uses: deputy_votes
WITH entries AS (
    SELECT sg_uf, cd_cargo_pergunta, nr_votavel, nr_zona, nr_secao, sum(qt_votos)::DOUBLE AS votes
    FROM deputy_votes
    WHERE ds_tipo_votavel = 'Nominal' AND COLUMNS(['nr_zona', 'nr_secao', 'nr_votavel']) IS NOT NULL
    GROUP BY ALL
), vectors AS (
    SELECT *,
           sqrt(sum(votes * votes) OVER (PARTITION BY sg_uf, cd_cargo_pergunta, nr_votavel)) AS norm
    FROM entries
), pairs AS (
    SELECT sg_uf, f.nr_votavel AS federal_number, s.nr_votavel AS state_number,
           count(*) AS shared_sections, sum(f.votes * s.votes) / max(f.norm * s.norm) AS similarity
    FROM vectors f JOIN vectors s USING (sg_uf, nr_zona, nr_secao)
    WHERE f.cd_cargo_pergunta = 6 AND s.cd_cargo_pergunta = 7
    GROUP BY ALL
)
SELECT sg_uf, federal_number,
       row_number() OVER (
           PARTITION BY sg_uf, federal_number ORDER BY round(similarity, 9) DESC, state_number
       )::INTEGER AS rank_no,
       state_number, shared_sections, similarity
FROM pairs
QUALIFY rank_no <= 3
