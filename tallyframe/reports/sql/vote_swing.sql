-- uses: tally_round1, tally_round2
SELECT sg_uf, nm_votavel, votes_1t, votes_2t,
       TRY_CAST(votes_2t::BIGINT - votes_1t AS INTEGER) AS votes_diff
FROM tally_round1 JOIN tally_round2 USING (sg_uf, nm_votavel)
