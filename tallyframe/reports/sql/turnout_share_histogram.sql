-- uses: presidential_section_votes
WITH used AS (
    SELECT * FROM presidential_section_votes WHERE qt_aptos > 0 AND qt_comparecimento > 0
), front_runner AS (
    SELECT nr_votavel FROM used WHERE nr_turno = 1
    GROUP BY nr_votavel ORDER BY sum(qt_votos) DESC, nr_votavel LIMIT 1
), sections AS (
    SELECT nr_turno, sum(if(nr_votavel = (FROM front_runner), qt_votos, 0)) AS won,
           least(100 * max(qt_comparecimento)::BIGINT // max(qt_aptos), 100) AS turnout_bin,
           sum(qt_votos) AS votes
    FROM used
    GROUP BY nr_turno, sg_uf, nr_zona, nr_secao
)
SELECT nr_turno, turnout_bin::INTEGER AS turnout_bin, (100 * won // votes)::INTEGER AS share_bin,
       count(*) AS section_count, sum(won)::BIGINT AS front_runner_votes
FROM sections
GROUP BY ALL
