-- uses: typed_ballots
WITH digits AS (
    SELECT sg_uf, nr_turno, cd_cargo_pergunta, count(*) AS observations,
           list(right(qt_votos::VARCHAR, 1)::INTEGER) AS seen
    FROM typed_ballots
    WHERE cd_cargo_pergunta >= 0 AND nr_turno >= 0 AND qt_votos >= 100
      AND ds_tipo_votavel = 'Nominal' AND sg_uf IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT * EXCLUDE (seen),
           [len([d FOR d IN seen IF d = digit]) FOR digit IN range(10)] AS digit_counts
    FROM digits
), tested AS (
    SELECT *, list_sum([pow(n - observations / 10, 2) / (observations / 10) FOR n IN digit_counts])
        AS chi_square
    FROM counted
)
SELECT *, observations >= 50 AND chi_square > 16.919 AS suspicious
FROM tested
