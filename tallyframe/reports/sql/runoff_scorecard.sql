-- uses: vote_swing, share_swing
SELECT sg_uf, nm_votavel, votes_1t, votes_2t, pct_1t, pct_2t, pct_diff, votes_diff
FROM vote_swing JOIN share_swing USING (sg_uf, nm_votavel)
