-- uses: presidential_section_votes
WITH used AS (
    SELECT * FROM presidential_section_votes WHERE nm_municipio IS NOT NULL
), front_runner AS (
    SELECT nr_votavel FROM used WHERE nr_turno = 1
    GROUP BY nr_votavel ORDER BY sum(qt_votos) DESC, nr_votavel LIMIT 1
), shares AS (
    SELECT sg_uf, nm_municipio, nr_zona, nr_secao, nr_turno,
           100 * sum(if(nr_votavel = (FROM front_runner), qt_votos, 0)) / sum(qt_votos) AS pct
    FROM used
    GROUP BY ALL
), swings AS (
    SELECT sg_uf, nm_municipio, nr_zona, nr_secao, b.pct - a.pct AS swing,
           median(b.pct - a.pct) OVER town AS median_swing
    FROM shares a JOIN shares b USING (sg_uf, nm_municipio, nr_zona, nr_secao)
    WHERE a.nr_turno = 1 AND b.nr_turno = 2
    WINDOW town AS (PARTITION BY sg_uf, nm_municipio)
    QUALIFY count(*) OVER town >= 10
), spreads AS (
    SELECT *, median(abs(swing - median_swing)) OVER (PARTITION BY sg_uf, nm_municipio) AS mad
    FROM swings
)
SELECT *, 0.6745 * (swing - median_swing) / nullif(mad, 0) AS score,
       coalesce(abs(score) > 3.5, false) AS outlier
FROM spreads
