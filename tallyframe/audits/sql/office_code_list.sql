-- uses: typed_ballots
SELECT cd_cargo_pergunta, ds_cargo_pergunta, count(*) AS row_count,
       count(*) FILTER (nr_turno = 2) AS round2_rows, count(DISTINCT sg_uf) AS state_count
FROM typed_ballots
GROUP BY ALL
