WITH copies AS (
    SELECT sg_uf, n,
           TRY_CAST(regexp_extract(COLUMNS(['nr_turno', 'cd_cargo_pergunta', 'qt_votos']),
                                   '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INTEGER)
    FROM (SELECT *, count(*) AS n FROM ballot_rows GROUP BY ALL)
)
SELECT sg_uf, nr_turno, cd_cargo_pergunta, sum(n)::BIGINT AS row_count,
       row_count - count(*) AS surplus_rows, coalesce(sum(n * qt_votos), 0)::BIGINT AS votes,
       (votes - coalesce(sum(qt_votos), 0))::BIGINT AS surplus_votes
FROM copies
GROUP BY sg_uf, nr_turno, cd_cargo_pergunta
