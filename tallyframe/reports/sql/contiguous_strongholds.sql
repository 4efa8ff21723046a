-- uses: presidential_section_votes
WITH RECURSIVE boxes AS (
    SELECT section_id, x_m::BIGINT AS x, y_m::BIGINT AS y, nr_votavel AS leader
    FROM presidential_section_votes JOIN polling_sections USING (sg_uf, nr_zona, nr_secao)
    WHERE nr_turno = 2 AND ds_tipo_votavel = 'Nominal' AND x_m IS NOT NULL AND y_m IS NOT NULL
    GROUP BY section_id, x_m, y_m, nr_votavel
    QUALIFY row_number() OVER (PARTITION BY section_id ORDER BY sum(qt_votos) DESC, nr_votavel) = 1
), links AS MATERIALIZED (
    SELECT a.section_id AS here, b.section_id AS there
    FROM boxes a JOIN boxes b ON b.x BETWEEN a.x - 1000 AND a.x + 1000
    WHERE a.leader = b.leader AND pow(a.x - b.x, 2) + pow(a.y - b.y, 2) <= 1000000
), reached AS (
    -- The smallest section of a stronghold is among those with no smaller neighbour.
    SELECT here AS origin, here AS section_id FROM links GROUP BY here HAVING min(there) = here
    UNION
    SELECT origin, there FROM reached JOIN links ON here = section_id
)
SELECT section_id, leader, min(origin) AS stronghold_id,
       count(*) OVER (PARTITION BY min(origin)) AS stronghold_size
FROM boxes JOIN reached USING (section_id)
GROUP BY section_id, leader
