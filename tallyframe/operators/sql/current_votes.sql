-- uses: current_messages
-- The votes per ballot number in each current message.
SELECT section_id, nr_turno, sg_uf, received_at, entry.nr_votavel AS nr_votavel,
       sum(entry.qt_votos)::BIGINT AS votes
FROM (SELECT *, unnest(entries) AS entry FROM current_messages)
WHERE entry.nr_votavel IS NOT NULL AND entry.qt_votos >= 0
GROUP BY ALL
