-- uses: presidential_section_votes
WITH profiled AS (
    SELECT section_id, urban, nr_turno, nr_votavel, qt_votos,
           CASE WHEN registered > 0
                THEN TRY_CAST(floor(graduates::BIGINT * 10 / registered) * 10 AS INTEGER)
           END AS graduate_band
    FROM presidential_section_votes JOIN polling_sections USING (sg_uf, nr_zona, nr_secao)
    QUALIFY count(DISTINCT nr_turno) OVER (PARTITION BY section_id) = 2
), pooled AS (
    SELECT *, count(DISTINCT section_id) OVER (PARTITION BY urban, graduate_band) AS section_count,
           sum(qt_votos) OVER (PARTITION BY urban, graduate_band, nr_turno) AS total
    FROM profiled
)
SELECT urban, graduate_band, nr_votavel, section_count,
       sum(qt_votos::DOUBLE * 100 / total) FILTER (nr_turno = 1) AS pct_1t,
       sum(qt_votos::DOUBLE * 100 / total) FILTER (nr_turno = 2) AS pct_2t,
       pct_2t - pct_1t AS pct_diff
FROM pooled
GROUP BY urban, graduate_band, nr_votavel, section_count
HAVING count(DISTINCT nr_turno) = 2
