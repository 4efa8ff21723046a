WITH reports AS (
    SELECT section_id, nr_turno, min(received_at) AS reported_at FROM bulletin_feed GROUP BY ALL
)
SELECT sg_uf, nm_municipio, nr_turno, count(*) AS section_count, count(reported_at) AS reported,
       coalesce(sum(registered) FILTER (reported_at IS NULL), 0)::BIGINT AS outstanding_voters,
       if(reported = section_count, max(reported_at), NULL) AS completed_at
FROM (SELECT *, unnest([1, 2]) AS nr_turno FROM polling_sections)
LEFT JOIN reports USING (section_id, nr_turno)
GROUP BY sg_uf, nm_municipio, nr_turno
