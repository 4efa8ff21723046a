-- uses: presidential_sums, runoff_choices
SELECT sg_uf, nm_votavel, nr_turno, row_count, votes
FROM presidential_sums JOIN runoff_choices USING (nm_votavel)
WHERE sg_uf IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY sg_uf, nm_votavel) = 1
