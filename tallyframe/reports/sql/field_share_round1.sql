-- uses: presidential_sums
-- Going through text rounds the shortest decimal form of the double, half-up.
SELECT sg_uf, nm_votavel,
       TRY_CAST((TRY_CAST(votes AS INTEGER)::DOUBLE / nullif(sum(votes) OVER place, 0)
                 * 100)::VARCHAR AS DECIMAL(5, 2)) AS pct_1t
FROM presidential_sums
WHERE nr_turno = 1 AND sg_uf IS NOT NULL
WINDOW place AS (PARTITION BY sg_uf)
