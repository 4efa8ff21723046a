-- uses: presidential_section_votes
WITH front_runner AS (
    SELECT nr_votavel FROM presidential_section_votes WHERE nr_turno = 1
    GROUP BY nr_votavel ORDER BY sum(qt_votos) DESC, nr_votavel LIMIT 1
), bulletins AS (
    SELECT sg_uf, nr_zona, nr_secao, nr_turno, sum(qt_votos) AS votes,
           100 * sum(if(nr_votavel = (FROM front_runner), qt_votos, 0)) / sum(qt_votos) AS pct
    FROM presidential_section_votes
    GROUP BY ALL
), sections AS (
    SELECT sg_uf, a.pct AS pct_1t, b.pct AS pct_2t,
           a.votes / sum(a.votes) OVER state AS weight_1t,
           b.votes / sum(b.votes) OVER state AS weight_2t
    FROM bulletins a JOIN bulletins b USING (sg_uf, nr_zona, nr_secao)
    WHERE a.nr_turno = 1 AND b.nr_turno = 2
    WINDOW state AS (PARTITION BY sg_uf)
)
SELECT sg_uf, count(*) AS section_count,
       sum(weight_2t * pct_2t - weight_1t * pct_1t) AS swing,
       sum((weight_1t + weight_2t) / 2 * (pct_2t - pct_1t)) AS preference_effect,
       sum((pct_1t + pct_2t) / 2 * (weight_2t - weight_1t)) AS turnout_effect
FROM sections
GROUP BY sg_uf
