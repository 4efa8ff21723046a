-- uses: presidential_facts, runoff_scorecard
SELECT 'facts' AS table_name, 14 AS column_count, count(*) AS row_count FROM presidential_facts
UNION ALL SELECT 'runoff_choices', 1, count(*) FROM runoff_choices
UNION ALL SELECT 'tally_round1', 3, count(*) FROM tally_round1
UNION ALL SELECT 'tally_round2', 3, count(*) FROM tally_round2
UNION ALL SELECT 'share_round1', 3, count(*) FROM share_round1
UNION ALL SELECT 'share_round2', 3, count(*) FROM share_round2
UNION ALL SELECT 'vote_swing', 5, count(*) FROM vote_swing
UNION ALL SELECT 'share_swing', 5, count(*) FROM share_swing
UNION ALL SELECT 'scorecard', 8, count(*) FROM runoff_scorecard
