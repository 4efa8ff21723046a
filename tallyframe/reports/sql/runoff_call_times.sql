WITH members AS (
    SELECT unnest([sg_uf, 'ALL']) AS constituency, section_id, registered FROM polling_sections
), electorates AS (
    SELECT constituency, sum(registered) AS voters FROM members GROUP BY ALL
), firsts AS (
    SELECT constituency, registered, received_at, entries
    FROM bulletin_feed JOIN members USING (section_id)
    WHERE nr_turno = 2
    QUALIFY row_number() OVER (
        PARTITION BY constituency, section_id ORDER BY received_at, message_id) = 1
), instants AS (
    SELECT constituency, received_at,
           sum(sum(registered)) OVER (PARTITION BY constituency ORDER BY received_at) AS heard
    FROM firsts
    GROUP BY constituency, received_at
), added AS (
    SELECT constituency, received_at, entry.nr_votavel AS number, sum(entry.qt_votos) AS votes
    FROM (SELECT *, unnest(entries) AS entry FROM firsts)
    WHERE entry.qt_votos > 0 AND entry.nr_votavel NOT IN ('95', '96')
    GROUP BY ALL
), totals AS (
    SELECT *, sum(coalesce(votes, 0)) OVER (
        PARTITION BY constituency, number ORDER BY received_at) AS total
    FROM instants
    JOIN (SELECT DISTINCT constituency, number FROM added) USING (constituency)
    LEFT JOIN added USING (constituency, received_at, number)
), standings AS (
    SELECT constituency, received_at AS called_at, arg_max(number, total) AS winner,
           (max(total) - coalesce(list(total ORDER BY total DESC)[2], 0))::BIGINT AS margin,
           max(voters - heard)::BIGINT AS outstanding_voters
    FROM totals JOIN electorates USING (constituency)
    GROUP BY ALL
), calls AS (
    SELECT * FROM standings
    WHERE margin > 0 AND margin > outstanding_voters
    QUALIFY called_at = min(called_at) OVER (PARTITION BY constituency)
)
SELECT constituency, called_at, winner, margin, outstanding_voters
FROM electorates LEFT JOIN calls USING (constituency)
