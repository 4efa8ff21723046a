-- uses: current_votes
SELECT sg_uf, nr_turno, nr_votavel, sum(votes)::BIGINT AS votes,
       count(DISTINCT section_id) AS section_count
FROM current_votes
GROUP BY ALL
