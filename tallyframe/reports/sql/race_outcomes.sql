-- uses: typed_ballots
WITH sums AS (
    SELECT cd_cargo_pergunta, if(cd_cargo_pergunta = 1, 'ALL', sg_uf) AS constituency, nr_turno,
           nr_votavel, sum(qt_votos)::BIGINT AS votes
    FROM typed_ballots
    WHERE cd_cargo_pergunta IN (1, 3, 5) AND nr_turno IN (1, 2) AND qt_votos > 0
      AND ds_tipo_votavel = 'Nominal' AND sg_uf IS NOT NULL AND nr_votavel IS NOT NULL
    GROUP BY ALL
)
SELECT cd_cargo_pergunta, constituency, nr_turno,
       list(nr_votavel ORDER BY votes DESC, nr_votavel)[1] AS leader,
       max(votes) AS leader_votes,
       list(nr_votavel ORDER BY votes DESC, nr_votavel)[2] AS runner_up,
       coalesce(list(votes ORDER BY votes DESC)[2], 0) AS runner_up_votes,
       sum(votes)::BIGINT AS valid_votes,
       100 * leader_votes / valid_votes AS leader_pct,
       nr_turno = 1 AND cd_cargo_pergunta IN (1, 3) AND 2 * leader_votes <= valid_votes
           AS needs_runoff
FROM sums
GROUP BY cd_cargo_pergunta, constituency, nr_turno
