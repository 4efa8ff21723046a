-- uses: current_votes
SELECT section_id, nr_votavel, a.votes AS votes_1t, b.votes AS votes_2t,
       b.votes - a.votes AS votes_diff, greatest(a.received_at, b.received_at) AS paired_at
FROM current_votes a JOIN current_votes b USING (section_id, nr_votavel)
WHERE a.nr_turno = 1 AND b.nr_turno = 2
