-- uses: presidential_section_votes
WITH used AS (
    SELECT * FROM presidential_section_votes WHERE nr_turno = 2 AND ds_tipo_votavel = 'Nominal'
), winner AS (
    SELECT nr_votavel FROM used GROUP BY nr_votavel ORDER BY sum(qt_votos) DESC, nr_votavel LIMIT 1
), boxes AS (
    SELECT section_id, x_m::BIGINT AS x, y_m::BIGINT AS y, sum(qt_votos) AS votes,
           sum(if(nr_votavel = (FROM winner), qt_votos, 0)) AS won
    FROM used JOIN polling_sections USING (sg_uf, nr_zona, nr_secao)
    WHERE x_m IS NOT NULL AND y_m IS NOT NULL
    GROUP BY ALL
), around AS (
    SELECT a.section_id, count(*) AS neighbours, 100 * sum(b.won) / sum(b.votes) AS neighbour_pct
    FROM boxes a JOIN boxes b ON b.x BETWEEN a.x - 1000 AND a.x + 1000
    WHERE a.section_id != b.section_id AND pow(a.x - b.x, 2) + pow(a.y - b.y, 2) <= 1000000
    GROUP BY ALL
)
SELECT section_id, coalesce(neighbours, 0) AS neighbours, 100 * won / votes AS own_pct,
       neighbour_pct, own_pct - neighbour_pct AS gap
FROM boxes LEFT JOIN around USING (section_id)
