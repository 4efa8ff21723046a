-- uses: deputy_votes
WITH places AS (
    SELECT sg_uf, cd_cargo_pergunta, nr_votavel, nm_municipio, sum(qt_votos) AS local_votes
    FROM deputy_votes
    WHERE ds_tipo_votavel = 'Nominal' AND nm_municipio IS NOT NULL AND nr_votavel IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, sum(local_votes) OVER candidate AS total,
           row_number() OVER (candidate ORDER BY local_votes DESC, nm_municipio) AS place,
           sum(local_votes) OVER (candidate ORDER BY local_votes DESC, nm_municipio) AS so_far
    FROM places
    WINDOW candidate AS (PARTITION BY sg_uf, cd_cargo_pergunta, nr_votavel)
)
SELECT sg_uf, cd_cargo_pergunta, nr_votavel, max(total)::BIGINT AS votes,
       count(*) AS municipality_count, arg_min(nm_municipio, place) AS top_municipality,
       max(100 * local_votes / total) AS top_pct, sum(pow(local_votes / total, 2)) AS concentration,
       min(place) FILTER (2 * so_far >= total) AS municipalities_for_half
FROM ranked
GROUP BY ALL
