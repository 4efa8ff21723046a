-- uses: presidential_sums, runoff_choices
WITH flagged AS (
    SELECT *, coalesce(nm_votavel IN (FROM runoff_choices), false) AS in_runoff
    FROM presidential_sums
)
SELECT sg_uf,
       coalesce(sum(votes) FILTER (nr_turno = 1 AND in_runoff), 0)::BIGINT AS runoff_votes_1t,
       coalesce(sum(votes) FILTER (nr_turno = 1 AND NOT in_runoff), 0)::BIGINT
           AS eliminated_votes_1t,
       coalesce(sum(votes) FILTER (nr_turno = 2), 0)::BIGINT AS total_votes_2t,
       count(nm_votavel) FILTER (nr_turno = 1 AND NOT in_runoff) AS eliminated_choices
FROM flagged
GROUP BY sg_uf
