-- uses: typed_ballots
WITH numbers AS (
    SELECT cd_cargo_pergunta, sg_uf, nr_votavel, count(*) AS row_count,
           sum(qt_votos)::BIGINT AS votes
    FROM typed_ballots
    WHERE cd_cargo_pergunta >= 0 AND qt_votos >= 0 AND ds_tipo_votavel = 'Nominal'
      AND sg_uf IS NOT NULL AND nr_votavel IS NOT NULL
    GROUP BY ALL
), looked_up AS (
    SELECT *, (
        SELECT bool_or(standing IS NOT DISTINCT FROM 'valid') FROM candidates c
        WHERE c.cd_cargo_pergunta = n.cd_cargo_pergunta AND c.nr_votavel = n.nr_votavel
          AND (c.sg_uf = n.sg_uf OR c.sg_uf IS NULL)
    ) AS any_valid
    FROM numbers n
)
SELECT cd_cargo_pergunta, sg_uf, nr_votavel,
       if(any_valid IS NULL, 'unregistered', 'not_valid') AS finding, row_count, votes
FROM looked_up
WHERE any_valid IS NOT TRUE
